"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["ticks", "left_ticks", "right_ticks", "messages", "broker_ticks", "lines"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventflow-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("eventflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview))
                                else pd.Timestamp(v) if isinstance(v, datetime.date) else v)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Equal as multisets of rows (order-free), same column names."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    a, e = _normal(actual), _normal(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    cols = list(a.columns)
    key = lambda d: d.sort_values(cols, na_position="first", kind="mergesort",
                                  key=lambda s: s.astype(str)).reset_index(drop=True)
    a, e = key(a), key(e)
    for c in cols:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            pd.testing.assert_series_equal(a[c].astype(float), e[c].astype(float),
                                           check_names=False, rtol=float_tol, atol=float_tol)
        else:
            left = a[c].astype(object).where(a[c].notna(), None)
            right = e[c].astype(object).where(e[c].notna(), None)
            mismatch = [(x, y) for x, y in zip(left, right) if x != y]
            assert not mismatch, f"column {c}: {mismatch[:5]}"


def check_against_sql(spark_df, folder: str, sql: str):
    expected = duck(folder).execute(sql).df()
    actual = spark_df.toPandas()
    assert_same_rows(actual, expected)
    return actual
