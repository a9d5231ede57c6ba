"""Streaming ingestion of extract lines, the live cube and the live scorecard.

The source is a folder where extract files land, read in delivery order.
Files may land in any order and any time after their delivery: a line counts
once, by (extract_id, line_no), and none is ever too late. The lines of every
micro-batch are therefore kept in a table, in which later ones look up their keys.

Results are exactly-once: each micro-batch writes folders of its own under its
batch id. A batch replayed after a restart writes the same rows again, and
readers take one complete folder for each batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiforge.operators.cube_store import CubeStore
from kpiforge.operators.scorecard import month_to_date_scorecard
from kpiforge.session import broadcast_if_small
from kpiforge.sources.extract import (EXTRACT_LINE_SCHEMA, FACT_COLUMNS, LINE_KEY, fact_from_lines, is_valid_line,
                                      rejected_from_lines, write_fact_of, write_rejected)

# What the fact is made of; calendar fields follow from the sale date.
LINE_COLUMNS = [name for name in EXTRACT_LINE_SCHEMA.names if name not in ("year", "quarter", "month", "weekday")]


def read_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Extract lines landing in ``source_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(EXTRACT_LINE_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))


def finished_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """One complete folder ``batch=<id>_<attempt>`` below ``folder`` for each micro-batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.listStatus(root)] if files.exists(root) else []
    return {int(at.getName().split("=")[1].split("_")[0]): at.toString() for at in found
            if at.getName().startswith("batch=") and files.exists(path(at, "_SUCCESS"))}


def _batch_folder(out_dir: str, name: str, batch_id: int) -> str:
    return f"{out_dir}/{name}/batch={batch_id}_{uuid.uuid4().hex}"


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def new_lines(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The lines of a micro-batch whose keys no earlier one has brought.

    They are stored below ``<out_dir>/lines`` and read back by the caller's session, which sizes partitions by the data.
    Most extracts arrive once. The batch's extracts are therefore looked up first, among the earlier ones in their range,
    and lines only for extracts that have come before.
    """
    staged = _batch_folder(out_dir, "lines", batch_id)
    batch.select(*LINE_COLUMNS).write.parquet(staged)
    lines = spark.read.schema(batch.select(*LINE_COLUMNS).schema).parquet(staged)
    earlier = [folder for number, folder in finished_batches(spark, f"{out_dir}/lines").items() if number < batch_id]
    if not earlier:
        return lines
    first, last = lines.agg(F.min("extract_id"), F.max("extract_id")).first()
    seen = (spark.read.schema(EXTRACT_LINE_SCHEMA).parquet(*earlier)
                 .where(F.col("extract_id").between(F.lit(first), F.lit(last))).select(*LINE_KEY))
    again = _stored(lines.select("extract_id").distinct().join(seen.select("extract_id").distinct(), "extract_id", "left_semi"),
                    _batch_folder(out_dir, "extracts_again", batch_id))
    if again.isEmpty():
        return lines
    copies = _stored(seen.join(broadcast_if_small(again), "extract_id", "left_semi"), _batch_folder(out_dir, "lines_again", batch_id))
    return lines.join(broadcast_if_small(copies), LINE_KEY, "left_anti")


def start_fact_stream(spark: SparkSession, source_dir: str, out_dir: str,
                      files_per_batch: int = 1) -> list[StreamingQuery]:
    """Start ingestion: ``<out_dir>/fact`` (partitioned by sale month) and
    ``<out_dir>/quarantine``, with checkpoints under ``<out_dir>/_checkpoints``.
    Restarting with the same ``out_dir`` resumes where the last run stopped."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(spark, batch, out_dir, batch_id)
        write_rejected(rejected_from_lines(lines), _batch_folder(out_dir, "quarantine", batch_id))
        write_fact_of(lines, _batch_folder(out_dir, "fact", batch_id))

    return [read_line_stream(spark, source_dir, files_per_batch).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/fact")
            .start()]


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(*finished_batches(spark, folder).values()).drop("batch")


def read_stream_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact written by :func:`start_fact_stream` (complete micro-batches only)."""
    return _read_batches(spark, f"{out_dir}/fact").select(*FACT_COLUMNS)


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`start_fact_stream` has set aside, with the reason."""
    return _read_batches(spark, f"{out_dir}/quarantine")


def start_cube_stream(spark: SparkSession, source_dir: str, groups: DataFrame, out_dir: str,
                      files_per_batch: int = 1, with_scorecard: bool = False) -> StreamingQuery:
    """Keep the cube current from streaming lines.

    The sums of each micro-batch's :func:`new_lines` are added to the stored cube at
    ``<out_dir>/cube`` (no line is ever too late: a line of any age updates its day).
    With ``with_scorecard`` the month-to-date scorecard is
    recomputed after every batch from the current cube and stored as
    ``<out_dir>/scorecard/batch=<id>``; the windows follow the latest sale day seen so far.
    """
    stream = read_line_stream(spark, source_dir, files_per_batch)
    store = CubeStore(spark, f"{out_dir}/cube")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(spark, batch, out_dir, batch_id).where(is_valid_line(F.col("sale_date"), F.col("channel")))
        if lines.isEmpty():
            return
        store.add(fact_from_lines(lines), groups, batch_id)
        if with_scorecard:
            day = store.latest_day()
            first = dt.date(day.year - 1, day.month, 1)
            cube = store.current(first, day)
            (month_to_date_scorecard(cube, F.lit(day)).coalesce(1)
                .write.mode("append").parquet(f"{out_dir}/scorecard/batch={batch_id}"))

    return (stream.writeStream
                .foreachBatch(write_batch)
                .option("checkpointLocation", f"{out_dir}/_checkpoints/cube")
                .start())


def read_stream_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    return CubeStore(spark, f"{out_dir}/cube").current()


def read_stream_scorecard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scorecard of the latest completed batch (a batch replayed after a
    restart writes identical rows again, hence the distinct)."""
    snaps = spark.read.parquet(f"{out_dir}/scorecard")
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch").distinct()
