"""Name suggestions against edit distances between all pairs."""

import random

from kpiforge.operators.names import nearest_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(8)

    def word(most):
        return "".join(rng.choice("abÄ-") for _ in range(rng.randint(0, most)))

    known, unknown = {word(7) for _ in range(60)}, {word(9) for _ in range(150)} | {"x" * 5000}
    frames = [spark.createDataFrame([("s", name) for name in names], "source string, name string") for names in (unknown, known)]
    rows = nearest_names(*frames).collect()
    assert len(rows) == len(unknown)
    for row in rows:
        found = {name: edits(row.name, name) for name in known} if len(row.name) < 99 else {}
        least = min(found.values(), default=99)
        expected = (least, sorted(name for name, n in found.items() if n == least)) if least <= 2 else (None, [])
        assert (row.distance, row.suggestions) == expected
