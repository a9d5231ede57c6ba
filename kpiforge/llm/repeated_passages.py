"""Removal of passages that repeat word for word anywhere in a corpus.

Every window of ``size`` consecutive words gets a 64-bit Rabin-Karp hash. The hashes are dealt out by their leading
bytes, so that equal ones meet in one place and are counted there; one bit per window tells its document whether it
repeats. Repeated windows that touch or overlap merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import slabs, split_words, window_hashes

# Text whose window hashes travel together: more of it means fewer, longer rows and more memory in a worker.
BLOCK_BYTES = 16_000_000
_DEALT = "block long, dealt_to long, bits binary, ids array<long>, windows array<long>"


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int64()))


def _deal(size: int, lead: int):
    """Send each window hash to its range of values, without the ``lead`` bytes that name the range.

    Another row per block keeps the ranges in the order of the windows, the documents and their window counts; it
    travels under a key of its own, below zero.
    """
    kind = np.dtype(f"<u{lead}")

    def rows(block: int, ids: list, hashes: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(hashes)
        ranges = (flat >> np.uint64(64 - 8 * lead)).astype(kind)
        order = np.argsort(ranges, kind="stable")
        present, first = np.unique(ranges[order], return_index=True)
        rest = flat[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 - lead]
        sent = [part.tobytes() for part in np.split(rest, first[1:])] if len(flat) else []
        none = [np.zeros(0, np.int64)] * len(sent)
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * (len(sent) + 1)), pa.array([*present.tolist(), -block - 1], pa.int64()),
             pa.array([*sent, ranges.tobytes()], pa.binary()), _lists([*none, ids]),
             _lists([*none, np.array([len(h) for h in hashes])])],
            ["block", "dealt_to", "bits", "ids", "windows"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, hashes, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in slabs(batches):
            words = split_words(batch.column("text"))
            all_words = words.hashes()
            ids += batch.column("doc_id").to_pylist()
            hashes += [window_hashes(all_words[a:b], size) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
            held += len(words.data)
            if held >= BLOCK_BYTES:
                yield rows(block, ids, hashes)
                block, ids, hashes, held = block + 1, [], [], 0
        if ids:
            yield rows(block, ids, hashes)

    return deal


def _count(lead: int):
    """Replace the hashes of a range by one bit each: set if the hash occurs more than once in the range."""

    def count(table: pa.Table) -> pa.Table:
        if table.column("dealt_to")[0].as_py() < 0:
            return table
        sent = table.column("bits").to_pylist()
        sizes = [len(x) // (8 - lead) for x in sent]
        hashes = np.zeros((sum(sizes), 8), np.uint8)
        hashes[:, : 8 - lead] = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, 8 - lead)
        _, back, seen = np.unique(hashes.view("<u8").reshape(-1), return_inverse=True, return_counts=True)
        repeated = np.split((seen > 1)[back], np.cumsum(sizes)[:-1])
        bits = pa.array([np.packbits(x).tobytes() for x in repeated], pa.binary())
        return table.set_column(table.schema.get_field_index("bits"), "bits", pa.chunked_array([bits]))

    return count


def _merge(size: int, lead: int):
    """Bring a block's bits back into the order of its windows and merge them into word intervals per document."""
    kind = np.dtype(f"<u{lead}")

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("dealt_to")  # the row with the order comes first, then the ranges in rising order
        bits = table.column("bits").to_pylist()
        ranges = np.frombuffer(bits[0], kind)
        sizes = np.unique(ranges, return_counts=True)[1]
        repeated = np.zeros(len(ranges), bool)
        if len(ranges):
            flags = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits[1:], sizes.tolist())]
            repeated[np.argsort(ranges, kind="stable")] = np.concatenate(flags)
        at, out = 0, []
        for doc, n in zip(table.column("ids")[0].as_py(), table.column("windows")[0].as_py()):
            hits, at = np.flatnonzero(repeated[at : at + n]), at + n
            if len(hits):
                gaps = np.flatnonzero(np.diff(hits) > size)
                out.append((doc, hits[np.append(0, gaps + 1)], hits[np.append(gaps, len(hits) - 1)] + size))
        return pa.table({"doc_id": pa.array([x[0] for x in out], pa.int64()), "starts": _lists([x[1] for x in out]),
                         "ends": _lists([x[2] for x in out])})

    return merge


def repeated_intervals(docs: DataFrame, size: int = 35, lead: int | None = None) -> DataFrame:
    """The maximal runs of words covered by windows that occur more than once: ``doc_id, starts, ends``.

    ``lead`` is the number of leading hash bytes that name a range: 1 gives 256 ranges, 2 gives 65,536. By default it
    follows the session's shuffle partitions, which should grow with the corpus.
    """
    if lead is None:
        lead = 1 if int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= 256 else 2
    counted = (docs.select("doc_id", "text").mapInArrow(_deal(size, lead), _DEALT)
               .groupBy("dealt_to").applyInArrow(_count(lead), _DEALT))
    return counted.groupBy("block").applyInArrow(_merge(size, lead), "doc_id long, starts array<long>, ends array<long>")


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a ``size``-word window found anywhere else, in the same document or another.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Windows are judged on the given texts,
    and every copy goes, the first included. A null or empty text has no words. Equal repeated rows count as copies
    of each other; rows with the same id must be equal. A row without an id counts for others but is never cut.

    Returns ``doc_id, n_words, n_removed, kept_text`` (the words left, joined by one blank).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            n_words, n_removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for text, starts, ends in zip(texts, batch.column("starts").to_pylist(), batch.column("ends").to_pylist()):
                words = (text or b"").split()
                n_words.append(len(words))
                for a, b in zip(reversed(starts or []), reversed(ends or [])):
                    del words[a:b]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    intervals = repeated_intervals(docs, size).dropDuplicates(["doc_id"])
    return (docs.select("doc_id", "text").join(intervals, "doc_id", "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))
