"""Session and storage helpers shared by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row count up to which a dimension table (group membership, channel master)
# is broadcast to every task. Above it the join falls back to a shuffle join,
# which adaptive execution may still convert at run time.
BROADCAST_ROW_LIMIT = 200_000


def build_session(app_name: str = "kpiforge", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  advisory_partition_bytes: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    Time zone is pinned to UTC, since delivery cut-offs and lags are defined
    in UTC; adaptive execution is on for partition coalescing and skew joins.
    On a cluster, give ``shuffle_partitions`` generously (adaptive execution
    coalesces them to ``advisory_partition_bytes`` each, e.g. "256m").
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if advisory_partition_bytes:
        builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``. A local session without one uses a
    folder under the warehouse directory and registers it as the checkpoint
    directory; on a cluster that folder could be one machine's own, so that a
    session without the setting is an error there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            return sc_dir.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        path = warehouse.rstrip("/") + "/_kpiforge_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder.

    Every run writes into its own folder, so no run ever overwrites or removes
    files of another run.
    """
    return f"{shared_dir(spark)}/kpiforge/{job}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``limit``.

    Used for dimension tables whose size grows with the business (groups,
    channels), never for facts. The count runs on the small table only.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate result that is read more than once.

    It is written once as Parquet to a new folder under the shared folder
    (durable across executor loss) and read back, so its lineage, which may
    include a full scan of the fact, runs once instead of once per reader.
    """
    path = new_run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
