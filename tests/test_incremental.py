import pytest
from pyspark.sql import functions as F

from kpiforge.functions.metrics import MEASURES
from kpiforge.operators.cube import build_cube, cube_sums
from kpiforge.operators.cube_store import CubeStore
from kpiforge.plans import common
from kpiforge.sources.extract import fact_from_lines
from kpiforge.sources.incremental import ExtractLoader, LineFiles


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Stop(Exception):
    pass


def test_load_survives_stops_and_equals_full_load(spark, small_dir, tmp_path):
    lines = common.lines(spark, small_dir)
    extracts = common.extracts(spark, small_dir)
    state = str(tmp_path / "state")
    assert ExtractLoader(spark, state).load(lines, extracts, batch_size=700, max_batches=1) == 1

    def crash(batch):
        raise Stop(batch)

    with pytest.raises(Stop):
        ExtractLoader(spark, state).load(lines, extracts, batch_size=500, before_commit=crash)
    loader = ExtractLoader(spark, state)
    loader.load(lines, extracts, batch_size=900)
    assert loader.load(lines, extracts, batch_size=900) == 0
    assert rows(loader.fact()) == rows(fact_from_lines(lines))
    assert loader.manifest().count() == lines.select("extract_id").distinct().count()


def test_lines_that_arrive_after_their_extract(spark, make_lines, tmp_path):
    from tests.conftest import DELIVERED, line
    extracts = spark.createDataFrame([(1, DELIVERED), (2, DELIVERED)], "extract_id long, delivered_at timestamp")
    all_lines = [line("a-shop", "A", day, extract_id=i, line_no=n) for i, n, day in
                 [(1, 1, "2021-01-01"), (1, 2, "no date"), (1, 3, "2021-02-01"), (2, 1, "2021-01-02")]]
    loader = ExtractLoader(spark, str(tmp_path / "late"))
    for arrived, batches in ((1, 1), (3, 1), (3, 0), (4, 1)):
        assert loader.load(make_lines(all_lines[:arrived]), extracts) == batches
    assert rows(loader.fact()) == rows(fact_from_lines(make_lines(all_lines)))
    assert loader.quarantine().count() == 1


def test_repeated_merge_changes_nothing(spark, make_lines, tmp_path):
    from tests.conftest import line
    groups = spark.createDataFrame([("G", "a-shop")], "group_name string, channel string")
    old, new = (make_lines([line("a-shop", "A", "2021-01-01", revenue=r, line_no=n)]) for n, r in ((1, 10.0), (2, 5.0)))
    store = CubeStore(spark, str(tmp_path / "retried"))
    store.append(cube_sums(fact_from_lines(old), groups), 0)
    first = rows(store.merge(fact_from_lines(new), groups, 1))
    assert rows(store.merge(fact_from_lines(new), groups, 1)) == first
    assert {float(r.net_revenue) for r in store.current().collect()} == {15.0}


def test_additions_store_only_the_new_sums(spark, make_lines, tmp_path):
    from tests.conftest import line
    groups = spark.createDataFrame([("G", "b-shop")], "group_name string, channel string")
    store = CubeStore(spark, str(tmp_path / "added"))
    for n, revenue in enumerate((10.0, 5.0)):
        store.add(fact_from_lines(make_lines([line("a-shop", None, "2021-01-01", revenue=revenue, line_no=n)])), groups, n)
    assert [row.net_revenue for row in store._read(store.runs()[1:]).collect()] == [5_000_000]
    assert [float(row.net_revenue) for row in store.current().collect()] == [15.0]


def test_reads_open_few_runs_after_many_merges(spark, make_lines, tmp_path):
    from tests.conftest import line
    groups = spark.createDataFrame([("G", "a-shop")], "group_name string, channel string")
    lines = [line(("a-shop", "b-shop")[n % 2], "A", f"2021-0{1 + n % 3}-01", revenue=float(n), line_no=n) for n in range(1, 12)]
    store = CubeStore(spark, str(tmp_path / "levels"), fan=3)
    for n, one in enumerate(lines):
        store.merge(fact_from_lines(make_lines([one])), groups, n)
    assert [(run.first, run.last, run.level) for run in store.runs()] == [(0, 8, 2), (9, 9, 0), (10, 10, 0)]
    assert rows(store.current()) == rows(build_cube(fact_from_lines(make_lines(lines)), groups))
    assert [(run.first, run.last) for run in store.runs(before=8)] == [(0, 2), (3, 5), (6, 6), (7, 7)]
    repeated = store.merge(fact_from_lines(make_lines(lines[-1:])), groups, 10)
    assert repeated.count() > 0 and rows(store.current()) == rows(build_cube(fact_from_lines(make_lines(lines)), groups))


def test_merge_equals_rebuild(spark, small_dir, tmp_path):
    lines = common.lines(spark, small_dir)
    groups = common.groups(spark, small_dir)
    cut = F.to_timestamp(F.lit("2022-01-01 00:00:00"))
    store = CubeStore(spark, str(tmp_path / "cube"))
    store.append(cube_sums(fact_from_lines(lines.where(F.col("extracted_at") < cut)), groups), 0)
    touched = store.merge(fact_from_lines(lines.where(F.col("extracted_at") >= cut)), groups, 1)
    full = build_cube(fact_from_lines(lines), groups)
    assert rows(store.current()) == rows(full)
    keys = touched.select("channel", "price_band", "sale_date")
    expected = full.join(keys, [full[k].eqNullSafe(keys[k]) for k in ["channel", "price_band", "sale_date"]],
                         "left_semi")
    assert rows(touched) == rows(expected)
    compact = store.compact_to(str(tmp_path / "compact"))
    assert rows(compact.current()) == rows(full)
    assert compact.current("2023-01-01", "2023-03-31").count() == \
        full.where("sale_date between '2023-01-01' and '2023-03-31'").count()


def test_batches_read_only_files_with_their_extracts(spark, make_lines, tmp_path):
    from tests.conftest import DELIVERED, line
    folder = str(tmp_path / "landed files")
    landed = [(1, 2), (3, 4), (5, 6), (2, 7)]  # the last file brings a line of an older extract, too
    all_lines = [line("a-shop", "A", "2021-01-01", extract_id=i, line_no=n) for n, ids in enumerate(landed, 1) for i in ids]
    for n, ids in enumerate(landed):
        make_lines(all_lines[2 * n : 2 * n + 2]).coalesce(1).write.mode("append").parquet(folder)
    files = LineFiles(spark, folder)

    def read(*extracts):
        return len(files.holding(spark.createDataFrame([(i,) for i in extracts], "extract_id long")).inputFiles())

    assert files.ranges.count() == 4
    assert [read(1), read(3, 4), read(1, 6), read(8)] == [1, 2, 3, 0]
    extracts = spark.createDataFrame([(i, DELIVERED) for i in range(1, 8)], "extract_id long, delivered_at timestamp")
    loader = ExtractLoader(spark, str(tmp_path / "state"))
    assert loader.load(files, extracts, batch_size=3) == 3
    assert rows(loader.fact()) == rows(fact_from_lines(make_lines(all_lines)))


def test_batches_grow_with_the_load(spark, make_lines, tmp_path, monkeypatch):
    from kpiforge.sources import incremental
    from tests.conftest import DELIVERED, line
    monkeypatch.setattr(incremental, "LEAST_BATCH", 1)
    monkeypatch.setattr(incremental, "BATCHES_PER_LOAD", 2)
    lines = make_lines([line("a-shop", "A", "2021-01-01", extract_id=i) for i in range(1, 6)])
    extracts = spark.createDataFrame([(i, DELIVERED) for i in range(1, 6)], "extract_id long, delivered_at timestamp")
    loader = ExtractLoader(spark, str(tmp_path / "grown"))
    assert loader.load(lines, extracts) == 2
    assert rows(loader.fact()) == rows(fact_from_lines(lines))


def test_latest_day_opens_only_the_newest_month(spark, tmp_path, monkeypatch):
    store = CubeStore(spark, str(tmp_path / "days"))
    assert store.latest_day() is None
    read, opened = CubeStore._read, []
    monkeypatch.setattr(CubeStore, "_read", lambda self, runs: opened.append([run.first for run in runs]) or read(self, runs))
    # Sums made up for the test, some without a day; the newest month came before the last run.
    for version, days in enumerate((["2021-01-05", None], ["2021-02-03", "2021-02-09", "2020-12-31"], ["2021-02-07"], ["2021-01-31", None])):
        sums = spark.createDataFrame([("a-shop", False, "A", day) for day in days], "channel string, is_group boolean, price_band string, day string")
        store.append(sums.select("channel", "is_group", "price_band", F.col("day").cast("date").alias("sale_date"),
                                 *[F.lit(1).cast("decimal(38,6)").alias(m) for m in MEASURES]), version)
    opened.clear()
    assert str(store.latest_day()) == "2021-02-09"
    assert opened == [[1, 2]]
