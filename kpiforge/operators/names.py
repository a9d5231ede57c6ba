"""Suggestions for misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _shortened(names: Column) -> Column:
    """The given texts and every text that they become when one character is left out."""
    def without_one(name: Column) -> Column:
        places = F.when(F.char_length(name) > 0, F.sequence(F.lit(1), F.char_length(name))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))

    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without_one))))


def nearest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """For each row of ``unknown(source, name)`` the known names fewest edits away: ``distance, suggestions``.

    ``known`` has ``source, name``. An edit inserts, deletes or replaces one character; beyond two edits there is no
    suggestion. Names within two edits become equal when up to two characters are left out of each, so that joining these
    shortened forms finds all candidates without comparing every unknown name with every known one.
    """
    def indexed(names: DataFrame) -> DataFrame:
        return names.select("source", "name", F.explode(_shortened(_shortened(F.array("name")))).alias("form"))

    longest = known.agg(F.max(F.char_length("name"))).first()[0] or 0
    # A longer name is out of reach, however many forms it has.
    reachable = unknown.where(F.char_length("name") <= longest + MOST_EDITS)
    pairs = (indexed(reachable).join(indexed(known).withColumnRenamed("name", "meant"), ["source", "form"])
             .select("source", "name", "meant").distinct().withColumn("distance", F.levenshtein("name", "meant"))
             .where(F.col("distance") <= MOST_EDITS))
    by_distance = pairs.groupBy("source", "name", "distance").agg(F.array_sort(F.collect_list("meant")).alias("suggestions"))
    best = by_distance.groupBy("source", "name").agg(F.min(F.struct("distance", "suggestions")).alias("best"))
    return unknown.join(best, ["source", "name"], "left").select(
        unknown["*"], "best.distance", F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"))
