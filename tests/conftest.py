"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tessera.session import build_session

TABLES = [
    "product_reviews", "vocabulary_lines", "biographies", "similarity_requests",
    "rating_lines", "house_sales", "profit_points", "loan_applications",
    "bank_lines", "reading_messages", "power_usage",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("tessera-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _key(v):
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{v:.5g}")
    return (0 if v is None else 2, str(v))


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_rows, rel: float = 1e-6):
    """Order-insensitive comparison; floats compare with a relative tolerance."""
    got = sorted((tuple(r) for r in spark_df.collect()), key=lambda r: tuple(_key(v) for v in r))
    exp = sorted((tuple(r) for r in expected_rows), key=lambda r: tuple(_key(v) for v in r))
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for g, e in zip(got, exp):
        assert _close(tuple(g), tuple(e), rel), f"{g} != {e}"
