"""Shared fixtures: one local Spark session, table folders and a DuckDB helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from retailkit.session import build_session

TABLES = ("invoice_lines", "arriving_lines", "segment_rules", "snapshots", "workbooks")


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "retailkit-tests",
        shuffle_partitions=4,
        extra={"spark.driver.memory": "6g", "spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailkit-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="retailkit-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    return value


def rows_of(records, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 6, rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows up to order and float tolerance."""
    got = sorted((tuple(r) for r in spark_df.collect()), key=lambda r: repr(tuple(_norm(v, 3) for v in r)))
    want = sorted((tuple(r) for r in duck_rows), key=lambda r: repr(tuple(_norm(v, 3) for v in r)))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits), (g, w)
            else:
                assert a == b, (g, w)
