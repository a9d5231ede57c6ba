"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


# Declared schemas of the dimension and request tables.
CHANNEL_GROUPS_SCHEMA = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("channel", T.StringType()),
])

CHANNELS_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("outlet", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

PRICE_BANDS_SCHEMA = T.StructType([
    T.StructField("price_band", T.StringType()),
    T.StructField("lower_eur", T.DoubleType()),
    T.StructField("upper_eur", T.DoubleType()),
    T.StructField("sort_order", T.IntegerType()),
])

EXTRACTS_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
])

REPORT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
    T.StructField("price_bands", T.ArrayType(T.StringType())),
    T.StructField("metric1", T.StringType()),
    T.StructField("metric2", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("grain", T.StringType()),
    T.StructField("comparison", T.StringType()),
    T.StructField("diff_mode", T.StringType()),
    T.StructField("align", T.StringType()),
    T.StructField("title", T.StringType()),
])


def read_conformed(spark: SparkSession, base_dir: str, name: str,
                   schema: T.StructType) -> DataFrame:
    """Read a table, require every declared column and cast to its type.

    Columns are selected by name, so column order in the file does not matter
    and extra columns are dropped. A missing column raises ``ValueError``.
    """
    df = read_table(spark, base_dir, name)
    return conform(df, schema, name)


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
