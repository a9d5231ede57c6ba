"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents adds one run: its line hashes in order, with the number of documents and the largest document
id behind each. When a level has enough runs, they merge into one run of the next level, so each hash is rewritten only
a logarithmic number of times. Lines are then anti-joined with the merged runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import checkpointed, new_run_dir

# Lines that hold more than one part in so many of all shared lines are looked up in a broadcast table, which therefore
# has fewer rows than this; every other line is rare enough to meet its copies in one task.
MAX_FREQUENT = 1000
_KEY = ["hash", "check"]
_BLANKS = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Sorted runs of line hashes in levels, stored below a shared folder.

    ``runs`` lists the live runs as ``(level, path)``; give it to a later session to go on with the same store. Runs are
    never changed: a merge writes a new one, so a job that stops half-way leaves the listed runs whole.
    """

    def __init__(self, spark: SparkSession, folder: str, runs: list[tuple[int, str]] | None = None, fan_in: int = 4) -> None:
        self.spark, self.folder, self.runs, self.fan_in = spark, folder, list(runs or []), fan_in
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch ``doc_id, hash, check`` as a run of its own, and compact full levels."""
        own = lines.distinct().groupBy(*_KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._write(own, 0)
        level = 0
        while len(full := [path for at, path in self.runs if at == level]) >= self.fan_in:
            self._write(self._merged(full), level + 1)
            self.runs = [run for run in self.runs if run[1] not in full]
            level += 1

    def without_known(self, lines: DataFrame, min_docs: int = 1) -> DataFrame:
        """The lines that no later document of the runs has, or whose text is in fewer than ``min_docs`` documents.

        Lines without a hash stay and are never shuffled by it.
        """
        if not self.runs:
            return lines
        known = checkpointed(self._merged([path for _, path in self.runs]).filter(F.col("n_docs") >= min_docs)
                             .select("n_docs", *[F.col(name).alias(f"known_{name}") for name in _KEY], "last_doc"))
        held = known.agg(F.sum("n_docs")).first()[0] or 0
        frequent = F.col("n_docs") * MAX_FREQUENT > held
        later = [F.col(name) == F.col(f"known_{name}") for name in _KEY] + [F.col("doc_id") < F.col("last_doc")]
        left = lines.filter(F.col("hash").isNotNull()).join(F.broadcast(known.filter(frequent)), later, "left_anti")
        left = left.join(known.filter(~frequent), later, "left_anti")
        return left.unionByName(lines.filter(F.col("hash").isNull()))

    def _merged(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*paths)
        return rows.groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        rows.sortWithinPartitions(*_KEY).write.parquet(path)
        self.runs.append((level, path))
        self.written += 1


def text_lines(docs: DataFrame) -> DataFrame:
    """All lines ``doc_id, line_no, key``; the key has no blanks at the ends and A-Z lower-cased."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    key = F.translate(F.trim("line", F.lit(_BLANKS)), _CAPITALS, _CAPITALS.lower())
    return lines.select("doc_id", "line_no", key.alias("key"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 5,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, except in the document with the largest id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Lines are compared without blanks at their ends and
    with A-Z lower-cased; those under ``min_chars`` characters stay. A null or empty text is one empty line. Within
    the last document every copy of a line stays. Repeated rows of one id count as one document; a row without an id
    loses nothing. Documents enter the runs in ``batches`` batches, dealt by id.

    Returns ``doc_id, n_lines`` (before), ``n_dropped`` and ``kept_text``, and with ``carry`` the columns named there as fields
    of ``carried``.
    """
    spark = docs.sparkSession
    hashes = {"hash": F.xxhash64("key"), "check": F.xxhash64(F.lit("check"), "key")}
    long_enough = F.char_length("key") >= min_chars
    lines = checkpointed(text_lines(docs).select(
        "doc_id", "line_no", *[F.when(long_enough, value).alias(name) for name, value in hashes.items()]))
    runs = LineRuns(spark, new_run_dir(spark, "line-runs"))
    keyed = lines.filter("hash IS NOT NULL AND doc_id IS NOT NULL")
    for batch in range(batches):
        runs.add(keyed.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch).select("doc_id", *_KEY))
    staying = (runs.without_known(lines, min_docs).groupBy("doc_id")
               .agg(F.array_sort(F.collect_set("line_no")).alias("staying")))
    # One column for all that is carried, so that names can't clash.
    carried = [F.struct(*[F.col(f"`{name}`") for name in carry]).alias("carried")] if carry else []
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carried).join(staying, "doc_id", "left")
    # A column of its own, so that a text is split once and not for every line.
    split = split.withColumn("all_lines", F.split("text", "\n"))
    all_lines = F.col("all_lines")
    whole = F.col("doc_id").isNull()
    kept = F.when(whole, F.col("text")).otherwise(
        F.coalesce(F.array_join(F.transform("staying", lambda i: F.get(all_lines, i)), "\n"), F.lit("")))
    n_dropped = F.when(whole, 0).otherwise(F.size(all_lines) - F.coalesce(F.size("staying"), F.lit(0)))
    return split.select("doc_id", F.size(all_lines).cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"),
                        kept.alias("kept_text"), *(["carried"] if carry else []))
