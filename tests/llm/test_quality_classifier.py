"""Learned quality: figures of single texts, the sums behind the fit, and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import quality_classifier as qc
from kpiforge.llm.jobs import learned_quality


def test_statistics_of_single_texts(texts):
    given = list(texts.values())
    together = qc.text_statistics(pa.array(given))
    assert together.shape == (len(given), qc.N_STATISTICS) and np.isfinite(together).all()
    for text, row in zip(given, together):
        assert np.allclose(qc.text_statistics(pa.array([text], pa.string()))[0], row)
    one = dict(zip(range(qc.N_STATISTICS), qc.text_statistics(pa.array(["The cat the DOG# a"]))[0]))
    first_word = len(qc._KINDS)
    assert one[0] == pytest.approx((1 / 18) ** 0.5) and one[first_word] == pytest.approx(np.log(6))
    assert one[first_word + 4] == pytest.approx(4 / 5**0.5) and one[first_word + 5] == pytest.approx(2 / 5)


def test_equations_are_summed_over_partitions(spark):
    rng = np.random.default_rng(0)
    rows = [(rng.normal(size=qc.N_STATISTICS).tolist(), float(i % 3 == 0), i % qc.FOLDS) for i in range(50)]
    labelled = spark.createDataFrame(rows, "statistics array<double>, label double, fold int").repartition(3)
    kernel = qc.Kernel(np.zeros(qc.N_STATISTICS), np.ones(qc.N_STATISTICS), 8, 2.0)
    sums = qc.normal_equations(labelled, kernel)
    for fold in range(qc.FOLDS):
        own = [row for row in rows if row[2] == fold]
        matrix = np.column_stack([kernel(np.array([row[0] for row in own])), np.ones(len(own)), [row[1] for row in own]])
        assert np.allclose(sums[fold], matrix.T @ matrix)


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    found = qc.Kernel(np.zeros(5), np.ones(5), 20_000, 3.0)(points)
    squares = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.abs(found @ found.T - np.exp(-squares / 18)).max() < 0.05


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    scored = learned_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("held_out").collect()
    good, bad = ([row.score for row in scored if row.quality == label] for label in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([row.predicted == row.quality for row in scored]) > 0.95
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored)


def test_few_labels_and_odd_rows(spark, docs, texts, no_docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"), F.lit("x").alias("score"))
    assert qc.quality_scores(docs.union(docs), labels).count() == 2 * len(texts)
    assert {row.score for row in qc.quality_scores(docs, labels.filter("doc_id > 99")).collect()} == {0.5}
    assert {(row.score, row.predicted) for row in qc.quality_scores(docs, labels.filter("label = 0")).collect()} == {(0.0, 0)}
    assert qc.quality_scores(no_docs, labels).count() == 0
