"""A stored cube that can be updated: levelled runs of exact sums.

Each write adds a run that holds, for the cube keys it touches, the exact sums
of the new lines (money in whole micro-euros) together with a version number,
partitioned by sale month. Because exact sums add up, the current cube is the
sum of all runs, rounded and with ratios, and new lines are merged without
reading what is stored.

As soon as ``fan`` runs of one level follow each other, their sums are
written together as one run of the next level. A read therefore opens fewer
than ``fan`` runs per level, however many merges there were, and each row is
rewritten once per level. Runs that a larger one covers stay in place, so that
readers and repeated merges keep what they need. Readers filtering on
``sale_date`` prune months.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.metrics import MEASURES, MONEY, to_micro
from kpiforge.operators.cube import finish_sums, in_euros, micro_sums
from kpiforge.sources.extract import between_days, write_by_month

KEY_COLUMNS = ["channel", "is_group", "price_band", "sale_date"]


class Run(NamedTuple):
    """Rows of the versions ``first``..``last``, in a folder of its own."""

    first: int
    last: int
    level: int
    folder: str


class CubeStore:
    """The runs below ``path``. Versions rise with time; only the latest may be written again."""

    def __init__(self, spark: SparkSession, path: str, fan: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fan = fan

    def append(self, sums: DataFrame, version: int) -> Run:
        """Add exact sums of some keys as ``version``."""
        return self._append(sums.select(*KEY_COLUMNS, *[to_micro(F.col(m)).alias(m) if m in MONEY else F.col(m).cast("bigint").alias(m)
                                                        for m in MEASURES]), version)

    def _append(self, sums: DataFrame, version: int) -> Run:
        run = self._write(sums.withColumn("version", F.lit(version).cast("bigint")), version, version, 0)
        self._compact()
        return run

    def _write(self, rows: DataFrame, first: int, last: int, level: int) -> Run:
        run = Run(first, last, level, f"run=v_{first}_{last}_{level}_{uuid.uuid4().hex}")
        write_by_month(rows, f"{self.path}/{run.folder}")
        return run

    def _compact(self) -> None:
        """Write full levels together, beginning with the lowest."""
        while True:
            runs = self.runs()
            latest = [run for run in runs if run.level == runs[-1].level]
            if len(latest) < self.fan:
                return
            self._write(self._summed(self._read(latest)), latest[0].first, latest[-1].last, latest[0].level + 1)

    def _files(self, *below: str):
        """The file system, and a path in the store."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *below]))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        files, path = self._files()
        return files.exists(path)

    def runs(self, before: int | None = None) -> list[Run]:
        """The fewest complete runs that hold all versions, or all below ``before``."""
        files, path = self._files()
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        found = [Run(*map(int, name.split("_")[1:4]), name) for name in names if name.startswith("run=")]
        chosen: list[Run] = []
        for run in sorted(found, key=lambda run: (run.first, -run.last)):
            if (before is None or run.last < before) and (not chosen or run.last > chosen[-1].last):
                files, done = self._files(run.folder, "_SUCCESS")
                if files.exists(done):
                    chosen.append(run)
        return chosen

    def _read(self, runs: list[Run]) -> DataFrame:
        """Rows of some runs with their ``version`` and ``sale_month``."""
        schema = ", ".join(["channel string, is_group boolean, price_band string, sale_date date",
                            *[f"{m} bigint" for m in MEASURES], "version bigint, run string, sale_month string"])
        folders = [f"{self.path}/{run.folder}" for run in runs]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("run")
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("run")

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        """The sums of every key, with the latest version that touched it."""
        return rows.groupBy(*KEY_COLUMNS).agg(*[F.sum(m).alias(m) for m in MEASURES], F.max("version").alias("version"))

    def _months(self, run: Run) -> set[str]:
        """The sale months of a run, told by its folders."""
        files, path = self._files(run.folder)
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return {name.split("=")[1] for name in names if name.startswith("sale_month=") and not name.endswith("__HIVE_DEFAULT_PARTITION__")}

    def latest_day(self):
        """The latest sale day in the store (reads only the newest month)."""
        months = {run: self._months(run) for run in self.runs()}
        newest = max(set().union(*months.values()), default=None)
        rows = self._read([run for run, held in months.items() if newest in held])
        return rows.where(F.col("sale_month") == newest).agg(F.max("sale_date")).first()[0]

    def exact(self, start=None, end=None, before: int | None = None) -> DataFrame:
        """Current exact sums of every key, optionally only of the days
        ``start``..``end`` (only those months are read), or only of versions below
        ``before``."""
        runs = self.runs(before)
        rows = between_days(self._read(runs), start, end)
        # A run has each key once.
        return in_euros(self._summed(rows) if len(runs) > 1 else rows)

    def current(self, start=None, end=None) -> DataFrame:
        """The current cube, optionally only of the days ``start``..``end``."""
        return finish_sums(self.exact(start, end))

    def compact_to(self, path: str) -> "CubeStore":
        """Write the current exact sums as version 0 of a new store at ``path``
        and return it, for a copy without the earlier runs. This store is left in
        place."""
        new = CubeStore(self.spark, path)
        new.append(self.exact(), 0)
        return new

    def add(self, new_fact: DataFrame, groups: DataFrame, version: int) -> Run:
        """Add the sums of new fact lines as ``version``. An addition that stopped
        half-way is repeated with its version, and counts once."""
        return self._append(micro_sums(new_fact, groups), version)

    def merge(self, new_fact: DataFrame, groups: DataFrame, version: int) -> DataFrame:
        """:meth:`add` new fact lines and return the cube rows that they touch, as
        they are now. Only the stored months between the new lines' first and last
        sale day are read."""
        run = self.add(new_fact, groups, version)
        span = self._read([run]).agg(F.min("sale_date"), F.max("sale_date")).first()
        rows = between_days(self._read([*self.runs(before=version), run]), *span)
        return finish_sums(in_euros(self._summed(rows).where(F.col("version") == version)))
