"""Tokens of every prefix of a text under a byte-pair vocabulary that marks word ends.

The last token of an encoding is the only one that ends there and that the merges keep apart from the last token of what
stands before it. The encoding of each prefix therefore follows from those of shorter ones, and no prefix is encoded anew.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from kpiforge.llm.vocabularies import EncodedStretches

WORD_END = "</w>"
# The split pattern keeps these together where an apostrophe begins a piece.
CONTRACTIONS = frozenset("'s 't 're 've 'm 'll 'd".split())
_NEVER = float("inf")


class PrefixTokens:
    """Counts tokens at every prefix of a stretch of text, for a ``tokenizers`` file at ``path``."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {"".join(pair): pair for pair in merges}
        self.tokens = frozenset(spec["model"]["vocab"])
        self.longest = max(map(len, self.tokens))
        # Lengths of the tokens that end with up to three given symbols, inside a word and at its end.
        self.inner, self.final = defaultdict(set), defaultdict(set)
        for token in self.tokens:
            plain = token.removesuffix(WORD_END)
            (self.inner if plain == token else self.final)[plain[-3:]].add(len(plain))
        self.sizes: dict[str, tuple[list[int], list[int]]] = {}
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.closers = frozenset(content[-1] for content in self.special)
        self.library = Tokenizer.from_file(path)
        self.chars: dict[str, tuple[str, str]] = {}
        self.borders: dict[tuple[str, str], bool] = {}
        self.text = ""
        # After each symbol: the last token of the unfinished piece, and how many tokens it has.
        self.last, self.inside = [""], [0]
        # After each normalised character: symbols so far, where the piece began, its kind, tokens before it, its latest
        # symbols, tokens in all.
        self.states = [(0, 0, "", 0, "", 0)]
        # After each given character: the latest state, characters that the next may still change, the state before those,
        # tokens in all. The states of the first ``firm`` characters still stand.
        self.at = [(0, "", 0, 0)]
        self.firm = 0

    def _char(self, char: str) -> tuple[str, str]:
        """Kind of a normalised character (how it joins its like into pieces), and its byte symbols."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        symbols = "".join(piece for piece, _ in split(char))
        joins = [kind for kind, like in (("letter", "a"), ("symbol", "!")) if symbols and len(split(like + char)) == 1]
        return joins[0] if joins else "number" if symbols else "blank", symbols

    def _sizes(self, end: str) -> tuple[list[int], list[int]]:
        """Lengths that tokens before ``end`` can have, where ``end`` is the last three symbols of a piece or all of fewer."""
        ends = [end[i:] for i in range(len(end))]
        return tuple(sorted(set().union(*(lengths.get(e, ()) for e in ends))) for lengths in (self.inner, self.final))

    def _apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two neighbouring tokens.

        On either side of the border stand ever larger parts of the two, each until a merge uses it up. Of equal merges the
        leftmost comes first.
        """
        a, a_until = left, _NEVER
        while a:
            b, b_until = right, _NEVER
            while b:
                rank = self.ranks.get((a, b), _NEVER)
                if rank < a_until and rank <= b_until:
                    return False
                pair = self.parts.get(b)
                b, b_until = (pair[0], self.ranks[pair]) if pair else ("", 0)
            pair = self.parts.get(a)
            a, a_until = (pair[1], self.ranks[pair]) if pair else ("", 0)
        return True

    def counts(self, text: str) -> list[int]:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on, as the library counts each of them alone.

        What the text before had at its beginning isn't computed again, so give texts in sorted order.
        """
        tokens, borders, sizes = self.tokens, self.borders, self.sizes
        last, inside, states, at = self.last, self.inside, self.states, self.at

        def ending(lengths: list[int], tail: str, mark: str, n: int, start: int) -> tuple[str, int]:
            """The last token of symbols ``start`` to ``n``, and how many tokens they are."""
            for size in lengths:
                token = tail[-size:] + mark
                if token in tokens:
                    if n - size == start:
                        return token, 1
                    if n - size > start:
                        border = last[n - size], token
                        if border not in borders:
                            borders[border] = self._apart(*border)
                        if borders[border]:
                            return token, inside[n - size] + 1
            raise ValueError(f"no token of the vocabulary ends {tail!r}")

        def add(kind: str, symbols: str, start: int, before: int, tail: str) -> None:
            n = states[-1][0]
            total = before
            for symbol in symbols:
                n += 1
                tail = (tail + symbol)[-self.longest:]
                end = tail[-3:]
                if end not in sizes:
                    sizes[end] = self._sizes(end)
                token, count = ending(sizes[end][0], tail, "", n, start)
                last.append(token)
                inside.append(count)
            if symbols:
                total += ending(sizes[end][1], tail, WORD_END, n, start)[1]
            states.append((n, start, kind, before, tail, total))

        def back_to(state: int) -> None:
            while self.firm >= len(at) or at[self.firm][0] > state:
                self.firm = min(self.firm, len(at)) - 1
            del states[state + 1:]
            del last[states[-1][0] + 1:], inside[states[-1][0] + 1:]

        def push(char: str) -> None:
            if char not in self.chars:
                self.chars[char] = self._char(char)
            kind, symbols = self.chars[char]
            n, start, latest, before, tail, total = states[-1]
            if char in "stmdel" and n - start == 1:
                whole, first = tail + char, len(states) - 1
                if latest == "letter" and states[-2][4] == "'":
                    whole, first = "'" + whole, first - 1
                if whole in CONTRACTIONS:
                    return add("contraction", whole, n, states[first - 1][5], "")
            if kind == latest and kind in ("letter", "symbol"):
                add(kind, symbols, start, before, tail)
            else:
                add(kind, symbols, n, total, "")

        same = min(self.firm, len(os.path.commonprefix([self.text, text])))
        del at[same + 1:]
        state, pending, base, _ = at[-1]
        back_to(state)
        self.text, self.firm = text, len(text)
        normal = self.library.normalizer.normalize_str
        for i, char in enumerate(text[same:], same + 1):
            special = char in self.closers and next((s for s in self.special if text.endswith(s, 0, i)), None)
            if special:
                back_to(at[i - len(special)][0])
                n, *_, total = states[-1]
                states.append((n, n, "special", total, "", total + 1))
                pending, base = "", len(states) - 1
            elif char.isascii():
                pending, base = char, len(states) - 1
                push(char.lower())
            else:
                joined, alone = normal(pending + char), normal(char)
                if not unicodedata.combining(char) and joined == normal(pending) + alone:
                    pending, base, joined = char, len(states) - 1, alone
                else:
                    pending += char
                    back_to(base)
                for part in joined:
                    push(part)
            at.append((len(states) - 1, pending, base, states[-1][5]))
        return [total for *_, total in at[1:]]


@lru_cache(maxsize=4)
def prefix_stretches(path: str) -> EncodedStretches:
    """Stretches with their token counts at every prefix in place of ids, once per worker process and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    counter = PrefixTokens(path)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts: list[list[int]] = [[]] * len(texts)
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            counts[i] = counter.counts(texts[i].rstrip(" \t\n\v\f\r"))
        sizes = np.fromiter(map(len, counts), np.int64, len(counts))
        return np.fromiter((n for row in counts for n in row), np.uint32, int(sizes.sum())), sizes

    return EncodedStretches(encode)
