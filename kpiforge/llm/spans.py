"""Places of pattern matches in whole texts, with built-in functions only.

A text is split at the matches of a pattern; the lengths of the parts and of the matches add up to the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 24


def matches(rows: DataFrame, key: str, patterns: dict[str, str], wanted: dict[str, Column] | None = None) -> DataFrame:
    """All leftmost, non-overlapping matches of each pattern: ``key, kind, start, end, found, before, after``.

    ``rows`` has the column ``key`` and a non-null ``text``; rows with the same key have the same text. Positions count characters from 0, the end is exclusive.
    ``before`` and ``after`` are the neighbouring characters, as far as the matches of the same kind next to it.
    ``wanted`` can name a condition per kind; rows that fail it are not searched for that kind.
    """
    found = rows.select(key, "text", *[
        F.when((wanted or {}).get(kind, F.lit(True)), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(kind)
        for kind, pattern in patterns.items()])
    found = found.filter(" OR ".join(f"size(`{kind}`) > 0" for kind in patterns))
    parted = found.select(key, *patterns, *[
        F.when(F.size(kind) > 0, F.split("text", pattern, -1)).alias(f"{kind}_parts") for kind, pattern in patterns.items()])

    def places(kind: str) -> Column:
        parts = F.col(f"{kind}_parts")
        return F.transform(F.coalesce(kind, F.array().cast("array<string>")), lambda text, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("turn"), F.char_length(F.get(parts, i)).alias("gap"), text.alias("found"),
            F.right(F.get(parts, i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get(parts, i + 1), F.lit(CONTEXT_CHARS)).alias("after")))

    # Equal rows under one key would count twice.
    single = parted.select(key, F.explode(F.concat(*map(places, patterns))).alias("m")).select(key, "m.*").distinct()
    size = F.char_length("found")
    so_far = F.sum(F.col("gap") + size).over(Window.partitionBy(key, "kind").orderBy("turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return single.select(key, "kind", (so_far - size).alias("start"), so_far.alias("end"), "found", "before", "after")


def spans_text(spans: str | Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, by start and then by the order of ``kinds``, joined by commas."""
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
