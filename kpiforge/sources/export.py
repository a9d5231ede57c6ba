"""CSV exports of reports, as spreadsheet users open them.

A report is one file at a fixed path. A new export is written aside first and then takes the place of the one before in a
single step, so that a reader, or a stop at any point, meets the old or the new export and never half of one. Exports of
many files get a new folder each time, named for the time of the export.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    # keep a band's leading space (" 0-10€") and trailing spaces as they are
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_folder(base: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{base.rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def publish_file(spark: SparkSession, written: str, target: str) -> None:
    """Move the one part file of the folder ``written`` to ``target``, in place of the file there.

    The file system renames over the old file; a folder at ``target`` is an error.
    """
    fs_package = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    source = fs_package.Path(written)
    fs = source.getFileSystem(conf)
    part, = [status.getPath() for status in fs.listStatus(source) if status.getPath().getName().startswith("part-")]
    rename = getattr(fs_package, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = fs_package.FileContext.getFileContext(fs.makeQualified(source).toUri(), conf)
    context.rename(fs.makeQualified(part), fs.makeQualified(fs_package.Path(target)), options)


def write_single_csv(lines: DataFrame, folder: str, order_by: str, name: str = "report.csv") -> str:
    """Write ``lines`` in ``order_by`` order as the file ``name`` in ``folder``, in place of the export before; return its path.

    The report-sized rows are brought into one partition and sorted there.
    """
    # A new folder of this export's own; its name keeps readers of ``folder`` from taking it for data.
    aside = f"{folder.rstrip('/')}/_export-{uuid.uuid4().hex}"
    spark = lines.sparkSession
    lines.repartition(1).sortWithinPartitions(order_by).drop(order_by).write.options(**CSV_OPTIONS).csv(aside)
    target = f"{folder.rstrip('/')}/{name}"
    publish_file(spark, aside, target)
    emptied = spark._jvm.org.apache.hadoop.fs.Path(aside)
    emptied.getFileSystem(spark._jsc.hadoopConfiguration()).delete(emptied, True)
    return target


def write_csv_parts(lines: DataFrame, folder: str, order_by: str) -> str:
    """Write a large export as CSV part files in a new folder under ``folder``; return that folder.

    Rows are range-partitioned by ``order_by`` and each task writes one part file, so the part files, read in name order,
    are in ``order_by`` order and no task holds the whole export.
    """
    target = export_folder(folder, "report")
    (lines.repartitionByRange(order_by).sortWithinPartitions(order_by).drop(order_by)
          .write.options(**CSV_OPTIONS).csv(target))
    return target


def write_csv_per_key(lines: DataFrame, folder: str, key: str, order_by: list[str]) -> str:
    """Write one CSV file per value of ``key`` (in folders ``key=<value>``),
    rows sorted by ``order_by`` inside each file; return the export folder."""
    target = export_folder(folder, "requests")
    (lines.repartition(key).sortWithinPartitions(key, *order_by).drop(*order_by)
          .write.options(**CSV_OPTIONS).partitionBy(key).csv(target))
    return target
