"""Shared fixtures: a local Spark session, the test table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("observed_months", "missing_months", "prior_predictions")


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="panelfill-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panelfill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables")
    return str(path)


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[list(cols)].astype(object).itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key) -> None:
    """Order-insensitive comparison of a Spark result with expected rows, floats to 1e-6."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    key = list(key)
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)

    def sort_key(r):
        # Key columns first; the rest break ties where a key repeats.
        return tuple((v is None, str(v)) for v in r)

    order = key + [c for c in cols if c not in key]
    g = sorted(_rows(got, order), key=sort_key)
    e = sorted(_rows(expected, order), key=sort_key)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
