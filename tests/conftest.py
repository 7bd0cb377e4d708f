import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("plancast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plancast-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck(folder: str, names=("monthly_sales", "store_shares", "target_edits", "host_forecasts", "landing_lines")):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{folder}/{n}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples (order-free comparison)."""
    return sorted(
        (tuple(norm(x) for x in r) for r in rows),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


SALES_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("target_revenue", T.DecimalType(18, 2)),
        T.StructField("gross_sale", T.DecimalType(18, 2)),
        T.StructField("sales_cost", T.DecimalType(18, 2)),
    ]
)
STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("pct", T.DoubleType()),
    ]
)


def d(x):
    return None if x is None else decimal.Decimal(str(x))


def sales_rows(rows):
    return [(dt.date.fromisoformat(m), r, d(t), d(g), d(c)) for m, r, t, g, c in rows]


# A small hand-checked sales table: three regions, with a month missing its
# target, half-filled rows and a region that only has a planned month.
HAND_SALES = [
    ("2030-01-01", "N/E", 11, 15, 5),
    ("2030-02-01", "N/E", 12, 20, 7),
    ("2030-03-01", "N/E", None, 18, 5),
    ("2030-04-01", "N/E", 15, 22, 6),
    ("2030-05-01", "N/E", 17, None, None),
    ("2030-06-01", "N/E", 19, None, None),
    ("2030-01-01", "W", 5, 4, 6),
    ("2030-02-01", "W", 5, 9, None),
    ("2030-03-01", "W", 6, 12, 2),
    ("2030-04-01", "W", None, None, None),
    ("2030-05-01", "S", 8, None, None),
]
HAND_STORES = [
    (1, "N/E", 10.0, 20.0, 0.25),
    (2, "N/E", 12.0, 24.0, 0.75),
    (3, "W", -5.0, -60.0, 1.00),
    (4, "S", 0.0, 0.0, 1.00),
]


@pytest.fixture(scope="session")
def hand_sales(spark):
    return spark.createDataFrame(sales_rows(HAND_SALES), SALES_SCHEMA)


@pytest.fixture(scope="session")
def hand_stores(spark):
    return spark.createDataFrame(HAND_STORES, STORE_SCHEMA)
