"""Line, passage and near-duplicate removal against brute-force versions."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kpiforge.llm.line_dedup import LineRuns, drop_shared_lines
from kpiforge.llm.near_duplicates import near_duplicate_groups
from kpiforge.llm.repeated_passages import remove_repeated_passages
from kpiforge.session import new_run_dir
from tests.llm.conftest import FOLD, words


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("max_frequent", [1000, 0])
def test_shared_lines(docs, texts, max_frequent, monkeypatch):
    monkeypatch.setattr("kpiforge.llm.line_dedup.MAX_FREQUENT", max_frequent)

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(FOLD)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(drop_shared_lines(docs, batches=6, carry=("source",)))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].kept_text, got[i].n_lines, got[i].n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert any(row.n_dropped for row in got.values())


def test_runs_merge_by_level(spark):
    runs = LineRuns(spark, new_run_dir(spark, "test-runs"), fan_in=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, 1, 1), (batch, batch, 2)], "doc_id long, hash long, check long"))
    assert sorted(level for level, _ in runs.runs) == [0, 2]
    old = spark.createDataFrame([(3, 1, 1), (4, 1, 1), (0, 9, 9)], "doc_id long, hash long, check long")
    assert {row.doc_id for row in runs.without_known(old).collect()} == {4, 0}


@pytest.mark.parametrize("lead", [1, 2])
def test_repeated_passages(docs, texts, lead, monkeypatch):
    size = 7
    seen = Counter(tuple(w[i : i + size]) for w in map(words, texts.values()) for i in range(len(w) - size + 1))
    monkeypatch.setattr("kpiforge.llm.repeated_passages.repeated_intervals",
                        lambda d, n, f=remove_repeated_passages.__globals__["repeated_intervals"]: f(d, n, lead))
    got = by_id(remove_repeated_passages(docs, size))
    for i, text in texts.items():
        w = words(text)
        gone = {j for s in range(len(w) - size + 1) if seen[tuple(w[s : s + size])] > 1 for j in range(s, s + size)}
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_near_duplicates(docs, texts, percent):
    sets = {}
    for i, text in texts.items():
        w = words(text, fold=True)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_duplicate_groups(docs, 5, percent))
    assert {i: (row.component_id, row.n_shingles, row.kept) for i, row in got.items()} == {
        i: (g, len(sets[i]), g == i) for i, g in group.items()}


@pytest.mark.parametrize("block", [500, 40])
def test_near_duplicates_within_a_template(spark, block, monkeypatch):
    """Made-up documents on one template share 84.8 % of their shingles, and each has one near copy at 85.6 %."""
    monkeypatch.setattr("kpiforge.llm.near_duplicates.BLOCK", block)
    template = " ".join(f"t{i}" for i in range(182))
    texts = {i: " ".join(f"own{i}x{j}" for j in range(15)) + f" {template} end{i % 200}" for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(near_duplicate_groups(docs, 5, 85))
    assert {i: row.component_id for i, row in got.items()} == {i: i % 200 for i in texts}


def test_empty_tables(no_docs):
    for result in (drop_shared_lines(no_docs), remove_repeated_passages(no_docs), near_duplicate_groups(no_docs)):
        assert result.count() == 0
