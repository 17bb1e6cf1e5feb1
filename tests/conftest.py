"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection over the same Parquet files for reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.001")
SF_MID = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session("local[4]", "quarry-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "shared"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="quarry-case-")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def assert_frames_match(spark_df, duck_rows, columns, key, rel=1e-9, abs_tol=1e-9):
    """Compare a Spark result with reference rows: same columns, same keyed rows,
    floats equal within tolerance."""
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = {tuple(r[k] for k in key): [_norm(r[c]) for c in columns] for r in spark_df.collect()}
    want = {}
    for row in duck_rows:
        d = dict(zip(columns, row))
        want[tuple(d[k] for k in key)] = [_norm(d[c]) for c in columns]
    assert len(got) == len(want), (len(got), len(want))
    assert set(got) == set(want), sorted(set(got) ^ set(want), key=str)[:5]
    for k, g in got.items():
        w = want[k]
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, c, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
