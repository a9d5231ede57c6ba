"""Importance resampling of documents towards a target distribution.

A split pattern, which needs no training, cuts lower-cased text into words with their offsets. Pairs of offsets mark every
run of one to three words; the run's CRC picks a bucket. The buckets' shares in the target texts and in the corpus give
each bucket a gain, a document's weight is the sum of its runs' gains, and random noise from a hash of its id turns the
highest scores into a sample without replacement in which a document's chance follows its weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from kpiforge.llm.ordering import in_order, running
from kpiforge.llm.words import slabs
from kpiforge.session import checkpointed

LONGEST_RUN = 3
# Bytes of a text that are split at once.
BLOCK_BYTES = 1_000_000
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAPS = re.compile(_NO_WORD.encode())


def run_buckets(texts: pa.Array, buckets: int, block: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """Bucket of every run of one to three words, for each text; none for a null text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. Long texts are split in blocks that
    begin with the last words of the block before.
    """
    split = pre_tokenizers.Split(Regex(_NO_WORD), "removed")
    for text in texts:
        line = _GAPS.sub(b" ", (text.as_py() or "").encode().lower())
        found, begin, done, seen = [np.zeros(0, np.uint32)], 0, 0, 0
        while done < len(line):
            end = line.find(b" ", done + block)
            done = len(line) if end < 0 else end
            part = line[begin:done]
            # Read as one byte a character, so that offsets count bytes; no byte beyond ASCII separates words.
            offsets = [at for _, at in split.pre_tokenize_str(part.decode("latin-1"))]
            if len(offsets) == seen:
                continue
            starts, ends = zip(*offsets)
            for more in range(LONGEST_RUN):
                spans = map(slice, starts[max(seen - more, 0) :], ends[max(seen, more) :])
                found.append(np.fromiter(map(crc32, map(part.__getitem__, spans)), np.uint32))
            seen = min(len(offsets), LONGEST_RUN - 1)
            begin += starts[-seen]
        yield np.concatenate(found) % buckets


def _bucketed(rows: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """``columns``, ``n_words``, ``n_features`` and ``buckets`` (16-bit, little-endian) of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            found = list(run_buckets(batch.column("text"), buckets))
            sizes = np.array([len(x) for x in found], dtype=np.int64)
            # n words have n + (n - 1) + (n - 2) runs.
            n_words = np.where(sizes < 3, (sizes + 1) // 2, sizes // 3 + 1)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(n_words), pa.array(sizes),
                 pa.array([x.astype("<u2").tobytes() for x in found], pa.binary())],
                [*columns, "n_words", "n_features", "buckets"])

    kept = "".join(f"{field.name} {field.dataType.simpleString()}, " for field in rows.select(*columns).schema)
    return rows.select(*columns, "text").mapInArrow(cut, f"{kept}n_words long, n_features long, buckets binary")


def _histogram(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """Number of runs in each bucket. Each partition gives one row a bucket at most, and so does the sum."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), "<u2"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    rows = bucketed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a run of each bucket is in the target, with one run added to each."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resampling_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
                     seed: int = 42) -> DataFrame:
    """Score every document by its likeness to the texts of ``target`` and draw ``percent`` of those with enough words.

    ``docs`` has an integer ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored. A null text has no
    words. Rows with a repeated id are scored and drawn each on its own; a null id draws its noise as an empty one. An
    empty target makes no text likelier than another. ``buckets`` is 65,536 at most.

    Returns ``doc_id, n_features, weight, score, rank``: ranks count from 1 by falling score, ties by rising id; a document
    that isn't drawn has no rank.
    """
    bucketed = checkpointed(_bucketed(docs, ["doc_id"], buckets))
    gains = bucket_gains(_histogram(bucketed, buckets), _histogram(_bucketed(target, [], buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(runs.as_buffer(), "<u2")].sum()) for runs in batch.column("buckets")]
            yield batch.drop_columns(["buckets"]).append_column("weight", pa.array(weights, pa.int64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = bucketed.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + noise))

    eligible = scored.filter(F.col("n_words") >= min_words).withColumns({"below": -F.col("score"), "rank": F.lit(1).cast("long")})
    ranked = running(in_order(eligible, ["below", "doc_id"]).withColumn("all", F.lit(0)), ["rank"], ["all"], ["below", "doc_id"])
    drawn = F.col("rank") <= F.floor(F.col("rank_total") * percent / 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(drawn, F.col("rank")).alias("rank"))
            .union(scored.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long"))))
