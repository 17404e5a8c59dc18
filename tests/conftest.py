"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from paddock.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="paddock-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "paddock-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch_dir, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


def duck_rows(root: str, sql: str, tables: list[str] | None = None) -> list[tuple]:
    """Run DuckDB SQL over the Parquet tables of ``root`` registered as views."""
    con = duckdb.connect()
    names = tables or [f[: -len(".parquet")] for f in os.listdir(root) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = "NaN" if math.isnan(v) else round(v, 3)
        out.append((v is None, type(v).__name__, v if v is not None else 0))
    return tuple(out)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(actual: list, expected: list) -> None:
    """Compare two multisets of rows; doubles compare with a relative tolerance of 1e-9."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"
