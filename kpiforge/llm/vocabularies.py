"""Token ids of whole texts from public vocabularies, encoding each distinct stretch of text once per worker.

Byte-pair merges never cross certain places in a text (white space for word vocabularies, the blank before a word
for byte-level ones). Texts are cut there, equal stretches share one encoding, and the ids are put together again;
the result is the one that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from kpiforge.llm.words import span_hashes

# Distinct stretches that a worker remembers; beyond it the table starts afresh.
REMEMBERED = 4_000_000
# Libraries return large objects; so many stretches are encoded before they are reduced to plain ids.
ENCODED_AT_ONCE = 16_384
# How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file below ``folder`` (by default the folder in ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class EncodedStretches:
    """Ids of distinct stretches: those of row ``i`` are ``ids[at[i]:at[i + 1]]``."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        """``encode`` gives the ids of all texts in a row and the number of ids of each."""
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def rows_of(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of each stretch ``data[starts[i]:ends[i]]``; new ones are encoded now."""
        if len(self.keys) > REMEMBERED:
            self._clear()
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            parts = [self.encode(texts[i : i + ENCODED_AT_ONCE]) for i in range(0, len(texts), ENCODED_AT_ONCE)]
            flat, sizes = (np.concatenate(part) for part in zip(*parts))
            rows = np.arange(len(self.at) - 1, len(self.at) - 1 + len(new))
            self.ids = np.concatenate([self.ids, flat])
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])
            where = np.searchsorted(self.keys, keys[new])
            self.keys, self.rows = np.insert(self.keys, where, keys[new]), np.insert(self.rows, where, rows)
        return self.rows[np.searchsorted(self.keys, keys)][back]

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.at[rows + 1] - self.at[rows]

    def last(self, rows: np.ndarray) -> np.ndarray:
        """The last id of each row; no stretch may be without ids."""
        return self.ids[self.at[rows + 1] - 1].astype(np.int64)

    def joined(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the given rows, one after the other."""
        sizes = self.sizes(rows)
        ends = np.cumsum(sizes)
        steps = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.at[rows] - ends + sizes, sizes)
        return self.ids[steps]


def _in_a_row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((x for ids in lists for x in ids), np.uint32, int(sizes.sum())), sizes


@lru_cache(maxsize=4)
def rank_stretches(path: str) -> EncodedStretches:
    """Stretches encoded from a file of byte-level merge ranks; the end-of-text mark takes the id after the last."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)], dtype=np.int64)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Stretches that begin with a blank and a printable character keep their pieces when strung together.
        order = np.array([not (t[0] == " " and "!" <= t[1:2] <= "~") or "<|" in t for t in texts])
        strung = [t for t, alone in zip(texts, order) if not alone]
        ids = np.array(encoding.encode_ordinary("".join(strung)), dtype=np.uint32)
        ends = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum([len(t.encode()) for t in strung]), side="right")
        alone_ids, alone_sizes = _in_a_row(
            [encoding.encode(t, allowed_special="all") for t, alone in zip(texts, order) if alone])
        sizes = np.empty(len(texts), dtype=np.int64)
        sizes[order], sizes[~order] = alone_sizes, np.diff(ends, prepend=0)
        flat = np.empty(int(sizes.sum()), dtype=np.uint32)
        by_token = np.repeat(order, sizes)
        flat[by_token], flat[~by_token] = alone_ids, ids
        return flat, sizes

    return EncodedStretches(encode)


@lru_cache(maxsize=4)
def piece_stretches(path: str) -> tuple[EncodedStretches, np.ndarray]:
    """Stretches encoded by a ``sentencepiece`` model, and for each id whether it is a fallback byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    return EncodedStretches(lambda texts: _in_a_row(model.encode(texts, num_threads=1))), is_byte


def byte_level_ids(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text under a byte-level vocabulary (a file of ranks), and the offsets between texts.

    A text is cut before a blank that a printable ASCII character follows, or that stands between such a character
    and a letter beyond ASCII: the vocabulary's split pattern always starts a new piece there. Texts that hold a
    ``<|`` (it may open a special token, which splits differently) stay whole.
    """
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        solid = _SOLID[data]
        cut[1:-1] = (data[1:-1] == 0x20) & (solid[2:] | (solid[:-2] & (data[2:] >= 0x80)))
    bars = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))) if len(data) else np.zeros(0, np.int64)
    for doc in np.unique(np.searchsorted(offsets, bars, side="right") - 1):
        cut[offsets[doc] : offsets[doc + 1]] = False
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    table = rank_stretches(path)
    rows = table.rows_of(span_hashes(data, starts), data, starts, np.append(starts[1:], len(data)))
    before = np.append(0, np.cumsum(table.sizes(rows)))
    return table.joined(rows), before[np.searchsorted(starts, offsets)]
