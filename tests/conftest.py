"""Shared fixtures: a local Spark session, DuckDB over the sample tables, and row comparison."""

from __future__ import annotations

import datetime
import math
import os

import pytest

TABLES = ["plants", "inverters", "generation", "weather"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pvflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("val", v)


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "num":
            out.append(("num", round(v[1], 6)))
        else:
            out.append((v[0], repr(v[1:])))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Compare two row collections as multisets, numbers within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel, abs_tol), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
