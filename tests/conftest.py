"""Shared fixtures: one local Spark session, the sample tables and a DuckDB runner."""

from __future__ import annotations

import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from starlayer.session import local_session

TABLES = (
    "etlfilmy",
    "etlfil_kra",
    "etlfil_rodz",
    "etlkli",
    "etlkraje",
    "etlnosniki",
    "etlrezyserzy",
    "etlrodzaje",
    "etlwypo",
    "etlwypo_nos",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest scale of the sample tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starlayer-tests-")
    session = local_session(
        4,
        shuffle_partitions=4,
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every sample table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    return a == e


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
