"""Shared test helpers: raw-row builders and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from ludorank.sources.reviews import RAW_REVIEW_SCHEMA

TABLES = ["review_rows", "rating_feed", "rec_requests", "directory_requests", "score_requests"]


def raw_rows(spark, rows):
    """Raw review rows from (row_num, user_name, rating, comment, game_id, game_name) tuples."""
    return spark.createDataFrame(rows, RAW_REVIEW_SCHEMA)


def reviews_frame(spark, rows):
    """Clean reviews from (user_name, game_id, rating, game_name, user_id) tuples."""
    return spark.createDataFrame(
        rows, "user_name string, game_id int, rating double, game_name string, user_id int")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ("day", ts.date().isoformat())
        return ("ts", int(ts.value // 1000))
    if isinstance(v, dt.date):
        return ("day", v.isoformat())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating, float)):
        v = float(v)
        return v if math.isnan(v) or not v.is_integer() else int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, np.ndarray)) and pd.isna(x)) else _norm(x)
                         for x in rec))
    return out


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and \
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame):
    assert list(got.columns) == list(expected.columns)
    g = sorted(_rows(got), key=lambda r: repr(_coarse(r)))
    e = sorted(_rows(expected), key=lambda r: repr(_coarse(r)))
    assert len(g) == len(e), f"{len(g)} rows != {len(e)} rows"
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y)]
    assert not bad, f"first differences: {bad[:3]}"
