"""Shared fixtures: one local Spark session, the data folders, and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="keelpath-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keelpath-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1_000_000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    if isinstance(v, (bool,)):
        return int(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows, columns):
    return [tuple(_norm_value(r[c]) for c in columns) for r in rows]


def spark_rows(df):
    """Rows of a Spark frame with timestamps as epoch milliseconds (UTC)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append((F.unix_micros(F.col(f.name)) / 1000).cast("long").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append((F.unix_date(F.col(f.name)).cast("long") * 86_400_000).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [r.asDict() for r in df.select(*cols).collect()]


def duck_rows(con, sql: str):
    frame = con.execute(sql).df()
    out = []
    for rec in frame.to_dict("records"):
        row = {}
        for k, v in rec.items():
            if isinstance(v, pd.Timestamp):
                row[k] = v
            elif isinstance(v, (dt.date,)) and not isinstance(v, dt.datetime):
                row[k] = (v - dt.date(1970, 1, 1)).days * 86_400_000
            else:
                row[k] = v
        out.append(row)
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(left, right, columns, rel=1e-9, abs_=1e-9):
    """Multiset equality of two row lists over ``columns``, floats with tolerance."""
    a = sorted(normalise(left, columns), key=lambda t: tuple((x is not None, str(type(x)), x if x is not None else 0) for x in t))
    b = sorted(normalise(right, columns), key=lambda t: tuple((x is not None, str(type(x)), x if x is not None else 0) for x in t))
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(columns, ra, rb):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{rb}"
