"""Resumable, incremental loading of extracts into the fact.

Extracts are loaded in delivery order (``delivered_at``, then ``extract_id``)
in batches of whole extracts, which are as large as the load asks for unless a size is given. Each batch goes through three durable steps in a
state folder:

1. ``plans/<batch>``: the extract ids of the batch (written first);
2. ``fact/attempt=<batch>`` and ``quarantine/attempt=<batch>``: its valid
   and rejected lines;
3. ``manifest/<batch>``: the commit record, written last.

Readers use only the attempts named in the manifest, so a stop at any point,
even inside a batch, leaves no partial or double rows behind; the next run
plans the pending extracts again and writes a fresh attempt. The commit record
holds how many distinct lines each extract had: an extract without lines stays
pending, lines that arrive after their extract was loaded are loaded then, and a
re-delivered extract adds nothing. Nothing is ever deleted: an abandoned attempt simply stays unread.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.session import checkpointed
from kpiforge.sources.extract import (EXTRACT_LINE_SCHEMA, FACT_COLUMNS, LINE_KEY, fact_from_lines, rejected_from_lines,
                                      write_fact)
from kpiforge.sources.tables import conform

# A load is cut into so many batches, so that the fixed cost of a batch doesn't add up however many extracts are pending;
# a stop loses the work of one.
BATCHES_PER_LOAD = 8
LEAST_BATCH = 1000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("n_lines", T.LongType()),
])


class LineFiles:
    """Raw extract lines below a Parquet path, with the smallest and largest extract id of each file.

    Files land in delivery order, so that a batch of extracts lies in few of them and the others need not be read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        raw = spark.read.parquet(path)
        self.lines = conform(raw, EXTRACT_LINE_SCHEMA, path)
        self.ranges = checkpointed(raw.groupBy(F.col("_metadata.file_path").alias("file"))
                                      .agg(F.min("extract_id").alias("first_id"), F.max("extract_id").alias("last_id")))

    def holding(self, planned: DataFrame) -> DataFrame:
        """The lines of the files that can hold an extract of ``planned``, which is a batch's short list."""
        inside = F.col("extract_id").between(F.col("first_id"), F.col("last_id"))
        files = self.ranges.join(F.broadcast(planned.select("extract_id")), inside, "left_semi").select("file").collect()
        if not files:
            return self.lines.where(F.lit(False))
        return conform(self.spark.read.parquet(*[unquote(row["file"]) for row in files]), EXTRACT_LINE_SCHEMA, "extract lines")


class ExtractLoader:
    """Incremental extract loader with its state under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self._fs_path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _committed_folders(self, sub: str) -> list[str]:
        """Sub-folders of ``sub`` whose Spark write completed (``_SUCCESS``)."""
        root = self._fs_path(f"{self.state_dir}/{sub}")
        fs = root.getFileSystem(self._conf)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            p = status.getPath()
            if status.isDirectory() and fs.exists(self._fs_path(p, "_SUCCESS")):
                out.append(p.toString())
        return sorted(out)

    def manifest(self) -> DataFrame:
        """Committed (extract_id, batch, n_lines) records; an extract has one for
        each time that lines of it arrived."""
        folders = self._committed_folders("manifest")
        if not folders:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(*folders)

    def fact(self) -> DataFrame:
        """The loaded fact: rows of committed attempts only."""
        return self._committed_table("fact", FACT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._committed_table("quarantine", None)

    def _committed_table(self, name: str, columns) -> DataFrame:
        batches = [r["batch"] for r in self.manifest().select("batch").distinct().collect()]
        paths = [f"{self.state_dir}/{name}/attempt={b}" for b in batches]
        if not paths:
            raise ValueError("nothing has been loaded yet")
        df = self.spark.read.option("basePath", f"{self.state_dir}/{name}").parquet(*paths)
        return df.select(*columns) if columns else df.drop("attempt")

    @staticmethod
    def deliveries(lines: DataFrame, extracts: DataFrame) -> DataFrame:
        """Every extract with lines: its delivery time (that of its lines when it
        is not listed) and its number of distinct lines."""
        listed = extracts.groupBy("extract_id").agg(F.min("delivered_at").alias("listed_at"))
        seen = (lines.groupBy("extract_id", "line_no").agg(F.min("extracted_at").alias("extracted_at"))
                     .groupBy("extract_id").agg(F.min("extracted_at").alias("seen_at"), F.count("*").alias("n_lines")))
        return (seen.join(listed, "extract_id", "left")
                    .select("extract_id", F.coalesce("listed_at", "seen_at").alias("delivered_at"), "n_lines"))

    def _loaded_keys(self, planned: DataFrame) -> DataFrame:
        """Keys of the lines already loaded from the planned extracts."""
        keys = self.fact().select(*LINE_KEY).unionByName(self.quarantine().select(*LINE_KEY))
        return keys.join(planned.where("loaded > 0"), "extract_id", "left_semi")

    def load(self, lines: DataFrame | LineFiles, extracts: DataFrame, batch_size: int | None = None,
             max_batches: int | None = None,
             before_commit: Callable[[str], None] | None = None) -> int:
        """Load pending extracts batch by batch; return the number of batches
        committed. Given :class:`LineFiles`, a batch reads only the files that can
        hold its extracts. ``batch_size`` is a number of extracts; without it a batch takes
        an equal part of those pending at the start. ``max_batches`` stops early (to spread a load over runs);
        ``before_commit`` is called with the batch id after its data is written
        and before its commit record."""
        done = 0
        indexed = isinstance(lines, LineFiles)
        deliveries = checkpointed(self.deliveries(lines.lines if indexed else lines, extracts))
        while max_batches is None or done < max_batches:
            recorded = self.manifest().groupBy("extract_id").agg(F.max("n_lines").alias("loaded"))
            pending = (deliveries.join(recorded, "extract_id", "left")
                                 .withColumn("loaded", F.coalesce("loaded", F.lit(0))).where("n_lines > loaded"))
            if batch_size is None:
                batch_size = max(LEAST_BATCH, -(-pending.count() // BATCHES_PER_LOAD))
            batch = uuid.uuid4().hex
            plan_path = f"{self.state_dir}/plans/{batch}"
            (pending.orderBy("delivered_at", "extract_id").limit(batch_size)
                    .select("extract_id", "n_lines", "loaded").coalesce(1).write.parquet(plan_path))
            planned = self.spark.read.parquet(plan_path)
            if planned.limit(1).count() == 0:
                break
            part = (lines.holding(planned) if indexed else lines).join(F.broadcast(planned.select("extract_id")), "extract_id", "left_semi")
            if not planned.where("loaded > 0").isEmpty():
                part = part.join(self._loaded_keys(planned), LINE_KEY, "left_anti")
            write_fact(fact_from_lines(part), f"{self.state_dir}/fact/attempt={batch}")
            rejected_from_lines(part).write.parquet(f"{self.state_dir}/quarantine/attempt={batch}")
            if before_commit is not None:
                before_commit(batch)
            (planned.select("extract_id", F.lit(batch).alias("batch"), "n_lines").coalesce(1)
                    .write.parquet(f"{self.state_dir}/manifest/{batch}"))
            done += 1
        return done
