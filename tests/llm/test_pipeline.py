"""Each stage of the corpus pipeline on small tables whose columns carry names that operators use."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ["n_lines", "all_lines", "staying", "kept_text", "kept", "component_id", "carried", "n_hit", "words", "n_words"]
COMMON = "this line of licence text stands in several documents"
LEAK = "seven brown foxes count eleven grey stones beside the old river mill"


WORDS = """garden river teacher window morning letter market story bridge winter summer doctor village paper opened crossed
watched painted visited followed carried remembered answered described because although never often under between green
heavy quiet early bright narrow honest hungry simple modern people children money question number country company problem
system program weather history kitchen library science language picture animal forest island engine station journey holiday
dinner coffee butter orange yellow purple silver golden wooden little second third every other after before while during
against toward without again almost always perhaps together alone outside inside above below""".split()


def prose(seed):
    """Text made up for the test: English words in an order of their own."""
    return " ".join(np.random.default_rng(seed).permutation(WORDS))


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([("b1", LEAK)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = {i: f"{prose(i)}\n{COMMON}\nend {i}" for i in range(1, 6)}
    texts |= {6: texts[5] + " more", 7: f"{prose(7)} {LEAK} {prose(8)}", 8: None, 9: "", 10: "% & " * 60}
    rows = [(f"own {i}", i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "first string, doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in CLASHING})


@pytest.mark.parametrize("stage, gone", [("quality rules", {8, 9, 10}), ("line dedup", set()), ("near duplicates", {6}),
                                         ("benchmark decontamination", {7})])
def test_filtering_stages(spark, corpus, base_dir, stage, gone):
    run = dict(pipeline.STAGES)[stage]
    got = run(spark, corpus, base_dir)
    assert got.columns == corpus.columns
    before, after = ({row.doc_id: row for row in docs.collect()} for docs in (corpus, got))
    assert set(before) - set(after) == gone
    for doc, row in after.items():
        assert all(row[name] == f"{name} {doc}" for name in CLASHING) and row.n_chars == len(row.text or "")
        assert (COMMON in (row.text or "")) == (doc == 6 if stage == "line dedup" else COMMON in (before[doc].text or ""))
    assert run(spark, corpus.limit(0), base_dir).count() == 0


def test_packing_stage(spark, corpus, base_dir):
    pack = dict(pipeline.STAGES)["packing"]
    assert {row.doc_id for row in pack(spark, corpus, base_dir).collect()} == set(range(1, 11))
    assert pack(spark, corpus.limit(0), base_dir).count() == 0
