"""Stored answers of all saved report requests, replaced as a whole by each run.

A run writes the cube and the answers into a folder of its own and enters itself in the log as its last step. Readers
follow the log's newest run, so they never see half a run, and a run that failed is simply started again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import requests as rq
from kpiforge.operators.cube import CUBE_COLUMNS
from kpiforge.session import checkpointed


class SavedAnswers:
    """The answers below ``folder``, by kind of request: ``table``, ``series`` and ``board``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def refresh(self, cube: DataFrame, requests: DataFrame) -> DataFrame:
        """Store ``cube``, answer all requests from the stored one, and return a row per request with the number of
        its answer rows."""
        run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        # Answers read all months, so that the cube is stored as it was computed, without a shuffle by month.
        cube.select(*CUBE_COLUMNS).write.parquet(f"{self._path(run)}/cube")
        stored = self.spark.read.parquet(f"{self._path(run)}/cube")
        status = rq.request_status(requests, F.lit(stored.agg(F.max("sale_date")).first()[0]))
        sums = checkpointed(rq.request_sums(requests, status, stored))
        counts = None
        for kind, answer in (("table", rq.answer_table_requests), ("series", rq.answer_series_requests),
                             ("board", rq.answer_board_requests)):
            path = f"{self._path(run)}/{kind}"
            answer(requests, status, stored, sums=sums).write.parquet(path)
            written = self.spark.read.parquet(path).groupBy("request_id").agg(F.count("*").alias("answer_rows"))
            counts = written if counts is None else counts.unionByName(written)
        log = (requests.select("request_id", "kind").join(status, "request_id").join(counts, "request_id", "left")
                       .select(F.lit(run).alias("run"), "request_id", "kind", "effective_end", "status",
                               F.coalesce("answer_rows", F.lit(0)).alias("answer_rows")))
        log.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return self.log().where(F.col("run") == run).drop("run")

    def log(self) -> DataFrame:
        """All finished runs, with a row for each request."""
        return self.spark.read.parquet(f"{self.folder}/log")

    def answers(self, kind: str) -> DataFrame:
        """The present answers of one kind."""
        return self.spark.read.parquet(f"{self._path(self.log().agg(F.max('run')).first()[0])}/{kind}")

    def _path(self, run: str) -> str:
        return f"{self.folder}/runs/{run}"
