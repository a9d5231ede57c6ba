"""Document quality by tokenizer fertility, after a few plain counts.

Ordinary text of a language breaks into pieces of a typical length under a public vocabulary. Noise, broken encodings
and endless repeats show as very short pieces, many single fallback bytes or few distinct tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.vocabularies import piece_stretches
from kpiforge.llm.words import LINE_CODES, mix, slabs, span_hashes, split_words, window_hashes

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Band:
    """What is accepted: characters per token, share of fallback bytes, and bits of entropy over a text's tokens."""

    min_chars_per_token: float = 1.3
    max_chars_per_token: float = 12.0
    max_byte_share: float = 0.25
    min_entropy: float = 4.0


#: By language; any other language, or none, has the band of the empty name. The floors are set on 1,707 labelled documents,
#: so that at most 1 % of the good ones have fewer characters per token and 0.5 % a lower entropy.
BANDS = {"en": Band(2.11, min_entropy=5.77), "de": Band(2.11, min_entropy=5.8),
         "fr": Band(1.87, min_entropy=5.75), "es": Band(1.83, min_entropy=5.8), "": Band()}

_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
             "chars_per_token": "double", "byte_share": "double", "token_entropy": "double", "base_failed": "boolean",
             "kept": "boolean"}


def _per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of set marks between neighbouring edges."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[edges])


def _log_counts(keys: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the sum of ``c * log2(c)`` over its tokens' counts; keys hold text and token."""
    distinct, counts = np.unique(keys, return_counts=True)
    return np.bincount((distinct >> np.uint64(32)).astype(np.int64), counts * np.log2(counts), minlength=texts)


def measure(texts: pa.Array, languages: list[str | None], model: str, bands: dict[str, Band]) -> dict[str, np.ndarray]:
    """All measures and the verdict for a slab of texts."""
    words = split_words(texts)
    n, ends, hashes, n_words = len(texts), words.ends(), words.hashes(), words.counts
    text_of_word = np.repeat(np.arange(n), n_words)
    letters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    word_chars = np.bincount(text_of_word, letters[ends] - letters[words.starts], minlength=n).astype(np.int64)

    begins = words.data == 0x0A
    begins = np.append(False, begins[:-1]) if len(begins) else begins
    begins[words.offsets[:-1][words.offsets[:-1] < len(begins)]] = True
    lines = np.flatnonzero(begins)
    worded = np.unique(np.searchsorted(lines, words.starts, side="right") - 1)
    text_of_line = np.searchsorted(words.offsets, lines[worded], side="right") - 1
    line_keys = mix(span_hashes(words.data, lines, LINE_CODES)[worded] + text_of_line.astype(np.uint64))
    firsts = np.unique(line_keys, return_index=True)[1]
    n_dup_lines = np.bincount(text_of_line, minlength=n) - np.bincount(text_of_line[firsts], minlength=n)

    triples = window_hashes(hashes, 3)
    inside = np.flatnonzero(text_of_word[: len(triples)] == text_of_word[2:]) if len(triples) else np.zeros(0, np.int64)
    keys = mix(triples[inside] + text_of_word[inside].astype(np.uint64))
    _, back, seen = np.unique(keys, return_inverse=True, return_counts=True)
    twice = inside[(seen > 1)[back]]
    repeated = np.zeros(len(hashes), bool)
    for step in range(3):
        repeated[twice + step] = True
    n_repeat_words = _per_text(repeated, words.first)

    table, is_byte = piece_stretches(model)
    rows = table.rows_of(hashes, words.data, words.starts, ends)
    ids, sizes = table.joined(rows), table.sizes(rows)
    text_of_token = np.repeat(text_of_word, sizes)
    n_tokens = np.bincount(text_of_token, minlength=n)
    some = np.maximum(n_tokens, 1)
    chars_per_token = word_chars / some
    byte_share = np.bincount(text_of_token, is_byte[ids], minlength=n) / some
    entropy = np.log2(some) - _log_counts(text_of_token.astype(np.uint64) << np.uint64(32) | ids, n) / some

    base_failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
    band = [bands.get(language or "", bands[""]) for language in languages]
    accepted = ((chars_per_token >= [b.min_chars_per_token for b in band])
                & (chars_per_token <= [b.max_chars_per_token for b in band])
                & (byte_share <= [b.max_byte_share for b in band]) & (entropy >= [b.min_entropy for b in band]))
    return dict(zip(_MEASURES, (n_words, word_chars, _per_text(_SYMBOL[words.data], words.offsets), n_dup_lines,
                                n_repeat_words, chars_per_token, byte_share, entropy, base_failed, ~base_failed & accepted)))


def document_quality(docs: DataFrame, model: str, bands: dict[str, Band] | None = None) -> DataFrame:
    """Measures and verdict per document: ``doc_id``, counts, fertility, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. ``model`` is a ``sentencepiece`` file with
    byte fallback, readable on every executor. A null or empty text has no words and fails; repeated rows are judged
    each on its own.
    """
    bands = bands or BANDS
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            found = measure(batch.column("text"), batch.column("lang").to_pylist(), model, bands)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        judge, ", ".join([f"doc_id {kind}", *(f"{name} {kind}" for name, kind in _MEASURES.items())]))


def keep_good_documents(docs: DataFrame, model: str, bands: dict[str, Band] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    bands = bands or BANDS
    text, language = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, docs_columns[text]):
            found = measure(batch.column(text), batch.column(language).to_pylist(), model, bands)
            yield batch.filter(pa.array(found["kept"]))

    docs_columns = docs.columns
    return docs.mapInArrow(keep, docs.schema)
