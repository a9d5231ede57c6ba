"""Jobs for ingestion, the cube and the KPI rollups built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.periods import month_to_date, utc_moment, year_to_date
from kpiforge.operators import cube as cube_ops
from kpiforge.operators import repair
from kpiforge.operators.kpi import kpi_by_grain, kpi_by_price_band as band_kpis, kpi_by_weekday as weekday_kpis
from kpiforge.plans import common
from kpiforge.session import checkpointed, new_run_dir
from kpiforge.sources import extract as ex
from kpiforge.sources.tables import table_path


def ingest_daily_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every extract line into the fact (partitioned by sale month), set
    invalid lines aside in a quarantine table, and return the stored fact."""
    out = new_run_dir(spark, "ingest")
    return ex.ingest(spark, common.lines(spark, base_dir), f"{out}/fact", f"{out}/quarantine")


def rejected_extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract lines set aside by ingestion, once each, with the reason."""
    return ex.rejected_from_lines(common.lines(spark, base_dir))


def repair_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put misspelt channels, price bands and dates right where the master tables leave no doubt; store the fact
    with the repaired lines in it, and the lines beyond repair with their reason."""
    out = new_run_dir(spark, "repair")
    lines = checkpointed(repair.repaired_lines(common.lines(spark, base_dir), common.channels(spark, base_dir),
                                               common.price_bands(spark, base_dir)))
    ex.write_rejected(repair.beyond_repair(lines), f"{out}/quarantine")
    ex.write_fact(repair.repaired_fact(lines), f"{out}/fact")
    return spark.read.parquet(f"{out}/fact").select(*ex.FACT_COLUMNS, "repaired")


def build_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the daily KPI cube, store it partitioned by sale month, return it."""
    out = new_run_dir(spark, "cube")
    cube = common.cube(spark, base_dir)
    ex.write_by_month(cube, f"{out}/cube")
    return ex.read_by_month(spark, f"{out}/cube").select(*cube_ops.CUBE_COLUMNS)


def company_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return cube_ops.company_total(common.fact(spark, base_dir))


def channel_group_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return cube_ops.channel_group_rollup(common.fact(spark, base_dir), common.groups(spark, base_dir))


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return cube_ops.dimension_values(common.cube(spark, base_dir))


def kpi_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_by_grain(common.cube(spark, base_dir), "day")


def kpi_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_by_grain(common.cube(spark, base_dir), "month")


def kpi_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_by_grain(common.cube(spark, base_dir), "quarter")


def kpi_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_by_grain(common.cube(spark, base_dir), "year")


def kpi_by_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return band_kpis(common.cube(spark, base_dir), "month")


def kpi_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_kpis(kpi_by_grain(common.cube(spark, base_dir), "day"))


def kpi_by_month_as_of(spark: SparkSession, base_dir: str,
                       cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Monthly KPIs as they stood at a past delivery cut-off (UTC): only lines
    delivered before it count, with ingestion and cube rules unchanged."""
    raw = common.lines(spark, base_dir).where(F.col("extracted_at") < utc_moment(F.lit(cutoff)))
    cube = cube_ops.build_cube(ex.fact_from_lines(raw), common.groups(spark, base_dir))
    return kpi_by_grain(cube, "month")


def latest_sale_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the latest sale day of any valid line, the default report end."""
    return common.latest_frame(spark, base_dir)


def period_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-date and year-to-date ranges ending on the latest sale day."""
    latest = common.latest_frame(spark, base_dir).withColumnRenamed("latest_date", "latest")
    m_start, m_end = month_to_date(F.col("latest"))
    y_start, y_end = year_to_date(F.col("latest"))
    windows = F.array(
        F.struct(F.lit("month_to_date").alias("window_name"), m_start.alias("start_date"), m_end.alias("end_date")),
        F.struct(F.lit("year_to_date").alias("window_name"), y_start.alias("start_date"), y_end.alias("end_date")))
    return latest.select(F.inline(windows))


def resume_extract_load(spark: SparkSession, base_dir: str, batch_size: int | None = None) -> DataFrame:
    """Load extracts incrementally in delivery order into a fresh state folder
    and return the loaded fact (equal to a single full load)."""
    from kpiforge.sources.incremental import ExtractLoader, LineFiles
    loader = ExtractLoader(spark, new_run_dir(spark, "incremental"))
    loader.load(LineFiles(spark, table_path(base_dir, "daily_sales")), common.extracts(spark, base_dir), batch_size)
    return loader.fact()


def merge_extract_into_cube(spark: SparkSession, base_dir: str,
                            cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Store the cube of lines delivered before ``cutoff`` (UTC), merge all later
    lines into it, and return the cube rows the merge touched."""
    from kpiforge.operators.cube_store import CubeStore
    raw = common.lines(spark, base_dir)
    groups = common.groups(spark, base_dir)
    cut = utc_moment(F.lit(cutoff))
    store = CubeStore(spark, f"{new_run_dir(spark, 'cube_store')}/cube")
    store.append(cube_ops.cube_sums(ex.fact_from_lines(raw.where(F.col("extracted_at") < cut)), groups), 0)
    return store.merge(ex.fact_from_lines(raw.where(F.col("extracted_at") >= cut)), groups, 1)
