"""Finds benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of every few neighbouring k-grams. With ``k + neighbours - 1`` words per window, any
shared window leaves at least one equal fingerprint on both sides, so joining fingerprints finds every document that
can hold one. Only those documents are then compared window by window, which extends each hit to its full length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import checkpointed

GRAM = 5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: str | Column) -> Column:
    """Hashes of the words of a text: runs of ASCII letters, digits and characters beyond ASCII, A-Z as a-z."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower()), _NO_WORD)
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _runs(words: str, size: int) -> Column:
    """Hash of every run of ``size`` words; none for shorter texts."""
    last = F.size(words) - size + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def _winnowed(grams: str, neighbours: int) -> Column:
    """The distinct smallest hashes over each ``neighbours`` k-grams in a row."""
    last = F.size(grams) - neighbours + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(grams, i, neighbours))))


def _fingerprints(rows: DataFrame, window: int, short: list[int]) -> DataFrame:
    """Add ``prints``: winnowed k-grams, and all runs of the lengths in ``short``. Needs ``words``."""
    gram = min(GRAM, window)
    rows = rows.withColumn("grams", _runs("words", gram))
    whole = [F.array_distinct(_runs("words", size)) for size in short]
    return rows.withColumn("prints", F.concat(_winnowed("grams", window - gram + 1), *whole)).drop("grams")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of documents that lie in a passage of ``window`` words shared with a benchmark item.

    ``docs`` has an integer ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    An item with fewer words is one window; items or documents that are null or have no words match nothing. Items
    that repeat an id count as one item. Rows that repeat a document's id must be equal and give equal rows.

    Returns ``doc_id, n_words, n_hit`` (words in hits) and ``items`` (the ids found, sorted as strings).
    """
    items = checkpointed(benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_hashes("text").alias("words"))
                         .filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))))
    short = sorted(row["size"] for row in items.filter(F.col("size") < window).select("size").distinct().collect())
    printed = checkpointed(_fingerprints(docs.select("doc_id", word_hashes("text").alias("words")), window, short)
                           .select("doc_id", F.size("words").cast("long").alias("n_words"), "prints"))
    # Items shorter than a window are their own fingerprint.
    item_prints = (_fingerprints(items.filter(F.col("size") == window), window, []).select(F.explode("prints").alias("print"))
                   .union(items.filter(F.col("size") < window).select(F.xxhash64("words"))).distinct())
    suspects = (printed.select("doc_id", F.explode("prints").alias("print")).join(item_prints, "print", "left_semi")
                .select("doc_id").distinct())

    passages = None
    for size in [*short, window]:
        part = items.filter(F.col("size") == size).select("item_id", "size", F.explode(_runs("words", size)).alias("run"))
        passages = part if passages is None else passages.union(part)
    suspected = docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi").select("doc_id", word_hashes("text").alias("words"))
    sized = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), _runs("words", size).alias("runs"))
                                for size in [*short, window]])).alias("sized")
    places = (suspected.select("doc_id", sized)
              .select("doc_id", "sized.size", F.posexplode("sized.runs").alias("start", "run")))
    hits = checkpointed(places.join(passages.distinct(), ["size", "run"]).select("doc_id", "start", "size", "item_id"))

    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    spans = hits.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    n_hit = (spans.select("doc_id", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)).alias("fresh"))
             .groupBy("doc_id").agg(F.sum("fresh").alias("n_hit")))
    found = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (printed.select("doc_id", "n_words").join(n_hit.join(found, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
