"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest

from kontor.session import build_session
from kontor.sources.tables import load_tables


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="kontor-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tables_mid(spark, root_mid):
    return load_tables(spark, root_mid)


@pytest.fixture(scope="session")
def tables_small(spark, root_small):
    return load_tables(spark, root_small)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if len(v.isoformat()) == 10 else v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(root: str, sql: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="session")
def oracle():
    """Compare a DataFrame with DuckDB SQL over the same Parquet files, ignoring row order."""

    def check(df, root: str, sql: str, tables: list[str]):
        got = normalise(df.collect())
        want = normalise(duckdb_rows(root, sql, tables))
        assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
        for g, w in zip(got, want):
            assert g == w, f"{g} != {w}"

    return check
