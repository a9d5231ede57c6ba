"""Importance resampling against a plain version in Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiforge.llm.ordering import running
from kpiforge.llm.resampling import resampling_ranks, run_buckets
from tests.llm.conftest import FOLD

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    found = WORDS.findall((text or "").translate(FOLD))
    return [crc32(" ".join(found[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("block", [1, 7, 1_000_000])
def test_runs_of_long_texts_are_whole(texts, block):
    given = [*texts.values(), "a", "a b", "Ä-b  C.", "..", "\x00x\x7fy", "ＡÉ É"]
    for text, found in zip(given, run_buckets(pa.array(given), 10_000, block)):
        assert Counter(found.tolist()) == Counter(runs(text))


def expected(docs, target, percent, min_words):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(runs(text))
    for text in target:
        wanted.update(runs(text))
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc, text in docs:
        own = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in own)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(own), weight, score, None])
    long_enough = {doc for doc, text in docs if len(WORDS.findall((text or "").translate(FOLD))) >= min_words}
    ranked = sorted((row for row in rows if row[0] in long_enough), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(ranked[: len(ranked) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_scores_and_ranks(spark, docs, texts, no_docs):
    target = [texts[6], None, "é ü ß x9x3"]
    wanted = spark.createDataFrame([(text, 1) for text in target], "text string, doc_id int")
    got = resampling_ranks(docs, wanted, percent=40, min_words=4)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(list(texts.items()), target, 40, 4)
    assert resampling_ranks(no_docs, wanted).count() == 0
    assert resampling_ranks(docs, wanted.limit(0), percent=100, min_words=0).filter("rank is null").count() == 0


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    ranks = resampling_ranks(rows, rows, percent=100, min_words=1).collect()
    assert sorted(row.rank or 0 for row in ranks) == [0, 1, 2, 3]


def test_running_values_over_slots(spark):
    rng = np.random.default_rng(3)
    given = [(int(rng.integers(0, 3)), i, int(rng.integers(0, 9))) for i in range(300)]
    rows = spark.createDataFrame(given, "q long, i long, v long")
    got = running(rows.withColumn("slot", F.floor(F.col("i") / 50)), ["v"], ["q"], ["i"]).collect()
    for row in got:
        own = [v for q, i, v in given if q == row.q]
        assert (row.v, row.v_total) == (sum(v for q, i, v in given if q == row.q and i <= row.i), sum(own))
