"""Physical plan properties: no Python in the hot path, shuffles that do not
grow with the number of series, pruned scans."""

from kpiforge.operators.report import kpi_report
from kpiforge.plans import common, core, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_udfs(spark, small_dir):
    for job in [core.kpi_by_month, core.company_total, reports.multi_series_report, reports.mtd_scorecard,
                reports.diff_by_position]:
        text = plan(job(spark, small_dir))
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_shuffles_do_not_grow_with_series(spark, small_dir):
    cube = common.cube(spark, small_dir)
    one = kpi_report(cube, ["TOTAL"], None, ["net_revenue"], "2023-01-01", "2023-12-31", "month", "prior_year")
    many = kpi_report(cube, ["TOTAL", "Marketplaces", "harbek-shop", "Kalomart"],
                      [" 0-10€", "10-25€", "25-60€"], ["net_revenue", "margin_pct"],
                      "2023-01-01", "2023-12-31", "month", "prior_year")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan(one).count("Exchange") == plan(many).count("Exchange")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(core.latest_sale_date(spark, small_dir))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "net_revenue" not in read_schema and "sale_date" in read_schema


def test_stored_cube_reads_only_months_in_range(spark, small_dir, tmp_path):
    from kpiforge.sources.extract import read_by_month, write_by_month
    path = str(tmp_path / "cube")
    write_by_month(common.cube(spark, small_dir), path)
    part = read_by_month(spark, path, "2023-02-10", "2023-03-05")
    text = plan(part)
    assert "PartitionFilters: [isnotnull(sale_month" in text
    days = {r.sale_date.isoformat() for r in part.select("sale_date").distinct().collect()}
    assert days and min(days) >= "2023-02-10" and max(days) <= "2023-03-05"
    full = spark.read.parquet(path)
    assert part.count() == full.where("sale_date between '2023-02-10' and '2023-03-05'").count()


def test_cube_plan_shape(spark, small_dir):
    from kpiforge.operators.kpi import kpi_by_grain
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(kpi_by_grain(common.cube(spark, small_dir), "month"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("daily_sales.parquet") == 1
    # two shuffles of the lines (de-duplication and cube, monthly rollup) and one
    # of the small membership table before it is broadcast
    assert text.count("Exchange hashpartitioning") == 3
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    assert "SortAggregate" not in text


def test_cube_by_month_keeps_months_together(spark, small_dir):
    from pyspark.sql import functions as F
    from kpiforge.operators.cube import cube_by_month
    lines, groups = common.lines(spark, small_dir), common.groups(spark, small_dir)
    cube = cube_by_month(lines, groups)
    assert sorted(map(repr, cube.collect())) == sorted(map(repr, common.cube(spark, small_dir).collect()))
    places = (cube.select("price_band", F.trunc("sale_date", "month").alias("month"), F.spark_partition_id().alias("place"))
                  .groupBy("price_band", "month").agg(F.countDistinct("place").alias("n")))
    assert places.agg(F.max("n")).first()[0] == 1


def test_date_ranges_reach_the_scan(spark, small_dir):
    text = plan(reports.compare_prior_year(spark, small_dir))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(sale_date" in pushed and "LessThan(sale_date" in pushed
