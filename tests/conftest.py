import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from kpiforge.sources.extract import EXTRACT_LINE_SCHEMA


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("kpiforge-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiforge-tests-"))
    yield session


DELIVERED = dt.datetime(2019, 2, 1, 6, 0, 0)


def line(channel, band, sale_date, orders=1.0, cogs=1.0, items=1.0, bundles=1.0, revenue=2.0,
         p1=1.0, p2=0.5, extract_id=1, line_no=1, extracted_at=DELIVERED,
         year=None, quarter=None, month=None, weekday=None):
    """One raw extract line in declared column order."""
    return (channel, band, sale_date, year, quarter, month, weekday, orders, cogs, items, bundles,
            revenue, p1, p2, extract_id, line_no, extracted_at)


@pytest.fixture
def make_lines(spark):
    def build(rows):
        return spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)
    return build


# Sales file with the finance system's German headers; all figures are made up for the tests.
EDGE_CSV = """Kanal;Einkaufspreis;Datum;Jahr;Quartal;Monat;Wochentag;Anzahl Bestellungen;Wareneinsatz;Anzahl Artikelstück;Anzahl Bundle;Nettoumsatz;RE1;RE2
a-shop; 0- 5€;2018-01-01;2018;2018-1;2018-01;Mo;2;40;4;2;80;40;30
a-shop; 0- 5€;2018-01-03;2018;2018-1;2018-01;Mi;1;30;1;1;50;20;10
a-shop; 0- 5€;2019-01-01;2019;2019-1;2019-01;Di;2.5;60;5;2;100;40;30
a-shop; 5-20€;2019-01-01;2019;2019-1;2019-01;Di;2.5;270;3;2;300;30;-10
a-shop; 0- 5€;2019-01-02;2019;2019-1;2019-01;Mi;1;10;1;1;20;10;5
a-shop; 0- 5€;2019-01-03;2019;2019-1;2019-01;Do;1;45;2;1;75;30;20
a-mkt1; 0- 5€;2019-01-01;2019;2019-1;2019-01;Di;8;0.5;8;8;1;0.5;0.25
b-mkt2; 0- 5€;2019-01-01;2019;2019-1;2019-01;Di;0;5;0;0;0;-5;-5
c-mkt1;;2019-01-01;2019;2019-1;2019-01;Di;1;4;1;1;10;6;
other; 0- 5€;2019-01-01;2019;2019-1;2019-01;Di;1;9;1;1;7;-2;-3
"""

# Two groups that share a channel, and one whose only line has no band.
EDGE_GROUPS = [("Own sales", "a-shop"), ("Own sales", "b-mkt2"), ("Own sales", "other"),
               ("Pilot", "a-mkt1"), ("Pilot", "other"), ("Unbanded", "c-mkt1")]


@pytest.fixture
def edge_cube(spark, tmp_path):
    from kpiforge.operators.cube import build_cube
    from kpiforge.sources.csv_source import read_sales_csv
    from kpiforge.sources.extract import fact_from_lines
    path = tmp_path / "sales.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    lines = read_sales_csv(spark, str(path), "2019-02-01 00:00:00")
    groups = spark.createDataFrame(EDGE_GROUPS, "group_name string, channel string")
    return build_cube(fact_from_lines(lines), groups)
