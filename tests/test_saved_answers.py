"""Stored answers of saved requests, and values that later deliveries have changed."""

import datetime as dt
from kpiforge.operators.cube import build_cube, cube_history
from kpiforge.sources.extract import fact_from_lines


def rows(df):
    return sorted(map(repr, df.collect()))


def test_history_holds_only_states_that_a_request_can_see(spark, make_lines):
    from tests.conftest import line
    groups = spark.createDataFrame([("G", "b-shop")], "group_name string, channel string")
    lines = [line("a-shop", None, f"2021-01-0{day}", line_no=10 * day + n, extracted_at=dt.datetime(2021, 1, 1 + n))
             for day in (1, 2) for n in range(1, 6)]
    since = spark.createDataFrame([(dt.date(2021, 1, 1), dt.datetime(2021, 1, 5))], "sale_date date, since timestamp")
    states = cube_history(fact_from_lines(make_lines(lines)), groups, since).orderBy("order_count").collect()
    assert [(s.valid_from, s.valid_to, s.order_count) for s in states] == [
        (None, dt.datetime(2021, 1, 5), 3), (dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 6), 4), (dt.datetime(2021, 1, 6), None, 5)]
