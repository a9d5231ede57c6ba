"""Exact token counts at every prefix of a text, for length, truncation and budget questions.

The stored counts answer later questions without encoding the text again, wherever the text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.prefix_tokens import prefix_stretches
from kpiforge.llm.words import Words, slabs, split_words

_BLANK, _LETTER, _DIGIT, _SYMBOL, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[:128] = [_LETTER if chr(i).isalpha() else _DIGIT if chr(i).isdigit() else _SYMBOL for i in range(128)]
_KINDS[[0x20, *range(0x09, 0x0E)]] = _BLANK


def _stretches(words: Words) -> np.ndarray:
    """Where words begin, and the places in them that no token spans wherever the text ends.

    These lie between ASCII characters of different kinds, but not after an apostrophe (it may begin a contraction), nor in a
    word that holds the beginning of a special token.
    """
    data = words.data
    kinds = _KINDS[data]
    cut = np.zeros(len(data), dtype=bool)
    before, after = kinds[:-1], kinds[1:]
    cut[1:] = ((before != after) | (after == _DIGIT)) & (before != _BLANK) & (after != _BLANK) & (before != _OTHER) & (after != _OTHER)
    cut[1:] &= data[:-1] != ord("'")
    for bar in np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))):
        word = np.searchsorted(words.starts, bar, side="right")
        cut[words.starts[word - 1] : words.starts[word] if word < len(words.starts) else len(data)] = False
    cut[words.starts] = True
    return np.flatnonzero(cut)


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its token count at every prefix.

    ``tokenizer`` is the path of a ``tokenizers`` file of byte-pair merges that mark word ends and never hold white space; it
    must be readable on every executor. No begin, end or other special tokens are added; their strings inside a text count as
    the library counts them.

    Returns the id, ``n_bytes`` (UTF-8), ``n_chars``, ``n_tokens`` and ``prefix_tokens``: its element ``i``, counted from 1, is
    the number of tokens of the first ``i`` characters alone. A longer prefix may have fewer tokens, where a word becomes
    complete. A null or empty text has no tokens and an empty array. Repeated ids give repeated rows; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_stretches(tokenizer)
        for batch in slabs(batches):
            words = split_words(batch.column("text"))
            starts = _stretches(words)
            hashes = replace(words, starts=starts).hashes()
            rows = table.rows_of(hashes, words.data, starts, np.append(starts[1:], len(words.data)))
            totals = np.append(0, np.cumsum(table.last(rows)))
            # Over the whole slab; then each text's own count is what it adds to the texts before. White space adds nothing.
            solid = table.joined(rows) + np.repeat(totals[:-1], table.sizes(rows))
            chars = (words.data & 0xC0) != 0x80
            running = np.append(0, solid)[np.cumsum((_KINDS[words.data] != _BLANK)[chars])]
            char_at = np.append(0, np.cumsum(chars))[words.offsets]
            before = totals[np.searchsorted(starts, words.offsets)]
            own = (running - np.repeat(before[:-1], np.diff(char_at))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.offsets)), pa.array(np.diff(char_at)), pa.array(np.diff(before)),
                 pa.ListArray.from_arrays(pa.array(char_at.astype(np.int32)), pa.array(own))],
                ["id", "n_bytes", "n_chars", "n_tokens", "prefix_tokens"])

    counted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        count, f"id {kind}, n_bytes long, n_chars long, n_tokens long, prefix_tokens array<int>")
    return counted.withColumnRenamed("id", id_column)


def chars_within(budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fitting = F.transform("prefix_tokens", lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.when(F.col("n_tokens") <= budget, F.col("n_chars")).otherwise(F.coalesce(F.array_max(fitting), F.lit(0)))


def tokens_within(chars: int) -> Column:
    """Tokens of the first ``chars`` characters, or of the whole text if it has fewer."""
    return F.when(F.col("n_chars") <= chars, F.col("n_tokens")).otherwise(F.get("prefix_tokens", F.lit(chars - 1)) if chars > 0 else 0)


def document_token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Token count of each document, whether it exceeds ``limit``, and how many characters fit into it."""
    counts = prefix_token_counts(docs, tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                         chars_within(limit).cast("long").alias("chars_within_limit"))
