"""The prefix trie of conversations against a plain version in Python."""

import hashlib

import numpy as np
import pytest

from kpiforge.llm.conversation_trie import conversation_trie, split_component


def trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for prefix, members in nodes.items():
        under = [p for p in nodes if p[: len(prefix)] == prefix]
        children = [p for p in under if len(p) == len(prefix) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes) for p in under)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        rows.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), len(children), leaves,
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def made_up():
    """Chat turns made up for the test: branches, a long chain, many equal conversations and a wide fork."""
    rng = np.random.default_rng(1)
    found = {i: [("user", "é" * int(x)) for x in rng.integers(1, 4, rng.integers(0, 7))] for i in range(40)}
    found |= {100 + i: [("user", "same")] * 3 for i in range(20)} | {200: [("user", f"step {i}") for i in range(60)]}
    found |= {201: found[200][:30] + [("user", "other")], 9: [("assistant", ""), ("", "x")]}
    return found | {300 + i: [("user", "fork"), ("user", str(i))] for i in range(30)}


@pytest.mark.parametrize("task_nodes", [10_000, 12])
def test_trie_equals_plain_version(spark, task_nodes):
    given = made_up()
    rows = [(conv, place * 3, role or None, text or None, -1) for conv, turns in given.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(conv,) for conv in [*given, None]], "conv_id long")
    got = conversation_trie(turns, ids, task_nodes)
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:2]) == trie(given)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 1, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    a, b = ("user", "a"), ("user", "b")
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=lambda row: row[:2]) == trie({1: [a, b], 2: [a, b, b]})
    assert conversation_trie(turns.filter("conv_id = 7")).count() == 0


def test_split_component_sums_subtrees():
    rng = np.random.default_rng(2)
    for _ in range(30):
        n = int(rng.integers(1, 40))
        parents = [-1 if rng.random() < 0.1 else int(rng.integers(max(0, i - 3), i)) if i else -1 for i in range(n)]
        values = rng.integers(0, 9, (n, 2))
        sums, weights = values.copy(), np.ones(n, int)
        for i in reversed(range(n)):
            if parents[i] >= 0:
                sums[parents[i]] += sums[i]
                weights[parents[i]] += weights[i]
        assert split_component(parents, weights.tolist(), values.tolist()) == sums.tolist()
