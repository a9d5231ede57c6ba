"""Learned document quality: a kernel classifier over plain statistics of a text.

Random cosine features turn ridge regression into regression with a Gaussian kernel, at a cost that doesn't depend on the
number of labelled documents: each partition adds up its part of the normal equations, and only their sum reaches the
driver. The sums are kept by fold, so that leaving one out costs nothing but another small solution; the scores that
documents get without their own fold are calibrated to probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import mix, slabs, split_words, window_hashes
from kpiforge.session import checkpointed

_BYTES = np.arange(256)
#: Kinds of bytes whose share of a text counts.
_KINDS = [np.isin(_BYTES, list(chars)) for chars in (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", b"()[]{}\"'/\\_=+~^@`-",
                                                      b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n")] + [_BYTES >= 0x80]
N_STATISTICS = len(_KINDS) + 8
FOLDS = 4
# Scores are rounded to so many steps for calibration, which bounds its rows.
SCORE_STEPS = 1000


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of figures for each text; a null text counts as an empty one."""
    words = split_words(texts)
    n, hashes, counts = len(texts), words.hashes(fold_case=True), words.counts
    some, owner = np.maximum(counts, 1), np.repeat(np.arange(n), counts)
    n_bytes = np.maximum(np.diff(words.offsets), 1)
    lengths = words.ends() - words.starts

    def share(marks: np.ndarray) -> np.ndarray:
        return np.bincount(owner, marks, minlength=n) / some

    def distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, first, seen = np.unique(mix(keys + owners.astype(np.uint64)), return_index=True, return_counts=True)
        return owners[first], seen, np.bincount(owners[first], minlength=n)

    word_owner, seen, n_distinct = distinct(hashes, owner)
    most = np.zeros(n)
    np.maximum.at(most, word_owner, seen)
    entropy = np.log2(some) - np.bincount(word_owner, seen * np.log2(seen), minlength=n) / some
    triples = window_hashes(hashes, 3)
    inside = owner[: len(triples)] == owner[2:] if len(triples) else np.zeros(0, bool)
    n_triples = distinct(triples[inside], owner[: len(triples)][inside])[2]
    kinds = [np.diff(np.append(0, np.cumsum(kind[words.data]))[words.offsets]) / n_bytes for kind in _KINDS]
    return np.column_stack([
        *[np.sqrt(kind) for kind in kinds], np.log1p(counts), np.log1p(share(lengths)), share(lengths <= 3), share(lengths >= 12),
        n_distinct / np.sqrt(some), most / some, entropy, n_triples / np.maximum(counts - 2, 1)])


@dataclass(frozen=True)
class Kernel:
    """Random cosine features of standardised statistics; ``width`` is that of the Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    features: int
    width: float

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        turns = rng.normal(0, 1 / self.width, (len(self.centre), self.features))
        shifts = rng.uniform(0, 2 * np.pi, self.features)
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        return np.cos(scaled @ turns + shifts) * np.sqrt(2 / self.features)


def _matrix(batch: pa.RecordBatch, column: str = "statistics") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, N_STATISTICS)


def normal_equations(labelled: DataFrame, kernel: Kernel) -> np.ndarray:
    """Sums of products of all features, a constant and the label, by fold: ``FOLDS`` square matrices."""
    size = kernel.features + 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack([kernel(_matrix(batch)), np.ones(batch.num_rows), batch.column("label").to_numpy()])
            fold = batch.column("fold").to_numpy()
            for i in range(FOLDS):
                sums[i] += rows[fold == i].T @ rows[fold == i]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.reshape(-1))], ["cell", "value"])

    cells = (labelled.select("statistics", "label", "fold").mapInArrow(add_up, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    sums = np.zeros(FOLDS * size * size)
    sums[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return sums.reshape(FOLDS, size, size)


def ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of all features and, last, of the constant, which bears no penalty."""
    penalties = np.full(len(sums) - 1, penalty)
    penalties[-1] = 1e-9
    return np.linalg.solve(sums[:-1, :-1] + np.diag(penalties), sums[:-1, -1])


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, features: int = 256, width: float = 6.0,
                   penalty: float = 0.1) -> DataFrame:
    """Probability that each document is good, learned from ``labels(doc_id, label)`` with labels 0 and 1.

    ``docs`` has ``doc_id`` and ``text``; nothing but the text's statistics enters a score, and other columns are ignored. A null
    text counts as an empty one and repeated rows get equal scores. Labels that are null or name no document are ignored.
    Without labels of both kinds every score is the share of good ones, or 0.5 if there are none.

    Returns ``doc_id, score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            rows = text_statistics(batch.column("text"))
            at = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * N_STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(rows.reshape(-1)))], ["doc_id", "statistics"])

    described = checkpointed(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, statistics array<double>"))
    labelled = checkpointed(described.join(labels.filter("label IS NOT NULL AND doc_id IS NOT NULL"), "doc_id").select(
        "statistics", F.col("label").cast("double").alias("label"),
        F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")))
    columns = [F.get("statistics", F.lit(i)) for i in range(N_STATISTICS)]
    share, *moments = labelled.agg(F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if share in (None, 0.0, 1.0):
        score = F.lit(0.5 if share is None else share)
        return described.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
    centre, spread = np.array(moments).reshape(2, N_STATISTICS)
    kernel = Kernel(centre, np.maximum(spread, 1e-6), features, width)
    sums = normal_equations(labelled, kernel)
    whole = ridge(sums.sum(axis=0), penalty)
    without = np.stack([ridge(sums.sum(axis=0) - part, penalty) for part in sums])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = without[batch.column("fold").to_numpy()]
            raw = np.einsum("ij,ij->i", kernel(_matrix(batch)), weights[:, :-1]) + weights[:, -1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(np.clip(raw, -1, 2) * SCORE_STEPS) / SCORE_STEPS), batch.column("label")], ["raw", "label"])

    steps = (labelled.mapInArrow(left_out, "raw double, label double").groupBy("raw")
             .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(steps)
    at, share_good = curve.boundaries.toArray(), curve.predictions.toArray()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = kernel(_matrix(batch)) @ whole[:-1] + whole[-1]
            # One part in a hundred keeps the order of documents on the same step of the curve.
            scores = 0.99 * np.interp(raw, at, share_good) + 0.01 * np.clip((raw + 1) / 3, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return described.mapInArrow(score, f"doc_id {kind}, score double, predicted int")
