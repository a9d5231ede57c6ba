"""Words of whole Arrow text columns as 64-bit hashes, computed with array operations.

A word is a run of bytes outside ``\\x20`` and ``\\x09-\\x0D``. Texts are handled in slabs of about a megabyte, so
memory follows the slab and the longest single text, never the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1_000_000
_WORDS_AT_ONCE = 65_536
_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_ALL_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
# For lines: the line feed that may end a span doesn't count.
LINE_CODES = _ALL_BYTES * (np.arange(256) != 0x0A)
_CODES = _ALL_BYTES * _WORD_BYTE
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse modulo 2**64, grown to the longest stretch seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)


_POWERS = _PowerTable()


@dataclass
class Words:
    """The words of a slab of texts. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def ends(self) -> np.ndarray:
        """End byte of each word, exclusive."""
        inside = _WORD_BYTE[self.data]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        last[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(last) + 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One hash per word; with ``fold_case`` A-Z count as a-z."""
        return span_hashes(self.data, self.starts, _FOLDED if fold_case else _CODES)


def span_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """Polynomial hash of each span from one start to the next; bytes whose code is 0 don't count."""
    codes = _ALL_BYTES if codes is None else codes
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(out), _WORDS_AT_ONCE):
        at = starts[i : i + _WORDS_AT_ONCE]
        end = starts[i + len(at)] if i + len(at) < len(starts) else len(data)
        _POWERS.reach(int(end - at[0]))
        terms = codes[data[at[0] : end]] * _POWERS.up[: end - at[0]]
        out[i : i + len(at)] = np.add.reduceat(terms, at - at[0]) * _POWERS.down[at - at[0]]
    return mix(out)


def split_words(texts: pa.Array) -> Words:
    """Find the words of a string column; a null text has none."""
    data, offsets = text_bytes(texts)
    inside = _WORD_BYTE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    doc_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[doc_starts] = inside[doc_starts]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets between them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    if not len(at):
        at = np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data and data.size else np.zeros(0, np.uint8)
    return raw, at - at[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp polynomial hash of every run of ``size`` words.

    Hashes of doubled lengths are joined (``H(a + b) = H(a) * base**len(b) + H(b)``), which gives the rolling
    hash's value without a loop over positions.
    """
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    whole, done, part, length = None, 0, words, 1
    while True:
        if size & length:
            if whole is None:
                whole = part
            else:
                n = len(part) - done
                whole = whole[:n] * np.uint64(pow(_BASE, length, 2**64)) + part[done : done + n]
            done += length
        length *= 2
        if length > size:
            return mix(whole[: len(words) - size + 1])
        half = length // 2
        part = part[:-half] * np.uint64(pow(_BASE, half, 2**64)) + part[half:]


def slabs(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # workers live on between tasks
