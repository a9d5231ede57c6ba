from decimal import Decimal

from pyspark.sql import functions as F

from kpiforge.functions.metrics import MEASURES
from kpiforge.operators.cube import TOTAL, build_cube, cube_sums, dimension_values
from kpiforge.operators.kpi import kpi_by_grain, kpi_by_price_band
from kpiforge.operators.report import kpi_report
from kpiforge.plans import common
from kpiforge.sources.extract import fact_from_lines


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_edge_report_values(edge_cube):
    chans = ["a-shop", "a-mkt1", "b-mkt2", "c-mkt1", "Own sales", "Pilot", "Unbanded", TOTAL]
    rep = kpi_report(edge_cube, chans, None,
                     ["order_count", "net_revenue", "profit_2", "net_basket", "margin_pct"],
                     "2019-01-01", "2019-01-01", "day")
    got = {r.channel: (r.order_count, r.net_revenue, r.profit_2, r.net_basket, r.margin_pct)
           for r in rep.collect()}
    d = Decimal
    assert got == {
        "a-shop": (4, d("400.00"), d("20.00"), 100.0, 17.5),
        "a-mkt1": (8, d("1.00"), d("0.25"), 0.12, 50.0),
        "b-mkt2": (0, d("0.00"), d("-5.00"), None, None),
        "c-mkt1": (1, d("10.00"), d("0.00"), 10.0, 60.0),
        "Own sales": (5, d("407.00"), d("12.00"), 81.4, 15.48),
        "Pilot": (9, d("8.00"), d("-2.75"), 0.89, -18.75),
        TOTAL: (13, d("408.00"), d("12.25"), 31.38, 15.56),
    }


def test_total_and_groups_equal_member_sums(spark, odd_dir):
    fact = common.fact(spark, odd_dir)
    groups = common.groups(spark, odd_dir)
    sums = cube_sums(fact, groups)
    banded = fact.where(F.col("price_band").isNotNull())
    total = sums.where(F.col("channel") == TOTAL).agg(F.sum("net_revenue")).first()[0]
    assert total == banded.agg(F.sum("net_revenue")).first()[0]
    members = groups.select("group_name", "channel").distinct()
    expected = {r.group_name: r.s for r in banded.join(members, "channel")
                .groupBy("group_name").agg(F.sum("net_revenue").alias("s")).collect()}
    got = {r.channel: r.s for r in sums.where(F.col("is_group") & (F.col("channel") != TOTAL))
           .groupBy("channel").agg(F.sum("net_revenue").alias("s")).collect()}
    assert got == expected


def test_membership_listed_twice_counts_once(spark, make_lines):
    from tests.conftest import line
    lines = make_lines([line("x-shop", "A", "2021-01-01", revenue=10.0, line_no=1)])
    groups = spark.createDataFrame([("X", "x-shop"), ("X", "x-shop")], "group_name string, channel string")
    cube = build_cube(fact_from_lines(lines), groups)
    row = cube.where(F.col("channel") == "X").first()
    assert row.net_revenue == Decimal("10.00") and row.is_group


def test_days_add_up_to_months_and_bands_to_all(spark, odd_dir):
    cube = common.cube(spark, odd_dir)
    day = kpi_by_grain(cube, "day").groupBy("channel", F.trunc("day", "month").alias("month")) \
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    month = kpi_by_grain(cube, "month").select("channel", "month", *MEASURES)
    assert rows(day) == rows(month.select(day.columns))
    bands = kpi_by_price_band(cube).groupBy("channel", "month").agg(F.sum("net_revenue").alias("b"))
    nulls = cube.where(F.col("price_band").isNull()).groupBy("channel", F.trunc("sale_date", "month").alias("month")) \
        .agg(F.sum("net_revenue").alias("n"))
    joined = month.join(bands, ["channel", "month"], "left").join(nulls, ["channel", "month"], "left")
    mismatched = joined.where(F.col("net_revenue") != F.coalesce("b", F.lit(0)) + F.coalesce("n", F.lit(0)))
    assert mismatched.count() == 0


def test_partitioning_does_not_change_the_cube(spark, small_dir):
    lines = common.lines(spark, small_dir)
    groups = common.groups(spark, small_dir)
    a = build_cube(fact_from_lines(lines.repartition(1)), groups)
    b = build_cube(fact_from_lines(lines.repartition(7, "channel")), groups)
    assert rows(a) == rows(b)


def test_dimension_values_use_code_point_order(spark, make_lines):
    from tests.conftest import line
    lines = make_lines([line("b-shop", " 0-10€", "2021-01-01", line_no=1),
                        line("a-shop", "10-25€", "2021-01-01", line_no=2)])
    groups = spark.createDataFrame([("Brand", "b-shop")], "group_name string, channel string")
    dims = dimension_values(build_cube(fact_from_lines(lines), groups))
    got = {(r.dimension, r.value): r.position for r in dims.collect()}
    assert got == {("channel", "Brand"): 1, ("channel", TOTAL): 2, ("channel", "a-shop"): 3,
                   ("channel", "b-shop"): 4, ("price_band", " 0-10€"): 1, ("price_band", "10-25€"): 2}


def test_restricted_cube_equals_full_cube_rows(spark, odd_dir):
    names = ["Marketplaces", "harbek-shop", "Kalomart", "no-such-channel"]
    part = common.cube(spark, odd_dir, None, names).where(F.col("channel").isin(names))
    full = common.cube(spark, odd_dir).where(F.col("channel").isin(names))
    assert rows(part) == rows(full)
    dated = common.cube(spark, odd_dir, common.date_range("2023-02-01", "2023-02-28"), names)
    assert rows(dated.where(F.col("channel").isin(names))) == \
        rows(full.where(F.col("sale_date").between("2023-02-01", "2023-02-28")))


def test_lines_are_shuffled_once_for_the_whole_cube(make_lines, spark, capsys):
    from tests.conftest import line
    groups = spark.createDataFrame([("G", "a-shop")], "group_name string, channel string")
    build_cube(fact_from_lines(make_lines([line("a-shop", "A", "2021-01-01")])), groups).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(price_band") == 1 and "hashpartitioning(extract_id" not in plan
