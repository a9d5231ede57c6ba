"""Randomised checks of ingestion and cube rules against a plain-Python model."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiforge.operators.cube import TOTAL, build_cube
from kpiforge.sources.extract import fact_from_lines
from tests.conftest import DELIVERED, line

CHANNELS = ["a-shop", "a-mkt", "b-mkt", "c-mkt;x"]
GROUPS = [("A", "a-shop"), ("A", "a-mkt"), ("M", "a-mkt"), ("M", "b-mkt"), ("M", "b-mkt")]
DATES = ["2021-1-5", "2021-01-05", "2021-02-30", " 2021-01-06", "2021-01-06", None]
BANDS = [" 0-10€", "10-25€", None]

# Randomly generated extract lines; every value is made up for the test.
line_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from(CHANNELS), st.sampled_from(BANDS),
              st.sampled_from(DATES), st.one_of(st.none(), st.sampled_from([0.5, 1.5, 2.5, -0.5, 3.0])),
              st.one_of(st.none(), st.decimals(-500, 500, places=2, allow_nan=False))),
    min_size=1, max_size=25)


def model_cube(rows):
    """Brute-force cube: one row per line key, valid lines only, groups and TOTAL."""
    lines = {}
    for extract_id, line_no, channel, band, raw_date, orders, revenue in rows:
        lines.setdefault((extract_id, line_no), (channel, band, raw_date, orders, revenue))
    sums = defaultdict(lambda: [0, Decimal(0)])
    members = defaultdict(set)
    for g, c in GROUPS:
        members[c].add(g)
    for channel, band, raw_date, orders, revenue in lines.values():
        if raw_date not in ("2021-1-5", "2021-01-05", "2021-01-06") or ";" in channel:
            continue
        day = dt.date(2021, 1, 5) if raw_date != "2021-01-06" else dt.date(2021, 1, 6)
        count = 0 if orders is None else int(Decimal(str(orders)).quantize(Decimal(1), ROUND_HALF_EVEN))
        money = Decimal(0) if revenue is None else Decimal(revenue)
        targets = [channel] + ([TOTAL] + sorted(members[channel]) if band is not None else [])
        for t in targets:
            sums[(t, band, day)][0] += count
            sums[(t, band, day)][1] += money
    return {k: (v[0], v[1].quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for k, v in sums.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=line_rows)
def test_cube_matches_model(spark, make_lines, rows):
    raw = []
    for extract_id, line_no, channel, band, raw_date, orders, revenue in rows:
        raw.append(line(channel, band, raw_date, orders=orders, revenue=None if revenue is None else float(revenue),
                        extract_id=extract_id, line_no=line_no, extracted_at=DELIVERED))
    # a line's copies are identical: repeat the first occurrence of each key
    first = {}
    for r in raw:
        first.setdefault((r[14], r[15]), r)
    raw = [first[(r[14], r[15])] for r in raw]
    groups = spark.createDataFrame(GROUPS, "group_name string, channel string")
    cube = build_cube(fact_from_lines(make_lines(raw)), groups)
    got = {(r.channel, r.price_band, r.sale_date): (r.order_count, r.net_revenue) for r in cube.collect()}
    assert got == model_cube([(r[14], r[15], r[0], r[1], r[2], r[7],
                               None if r[11] is None else Decimal(str(r[11]))) for r in raw])
