"""Joins of a large fact table to a table with one row per key.

Broadcast is used only behind a row-count check. Beyond it, keys that hold a
large share of the fact rows (known from a per-key weight column, such as
the review count an index already carries) are split off: their few
dimension rows are broadcast and joined map-side, and only the remaining
rows are shuffled. A key holding a third of all rows therefore never lands
in one reduce task. Adaptive skew-join splitting stays on as a second line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# A key is hot when it holds more than this share of all fact rows.
HOT_KEY_SHARE = 0.001


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, *, dim_rows: int,
                weight_col: str | None = None, total_weight: int | None = None,
                how: str = "inner", broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique on ``key``) with skew-safe physical choices.

    ``dim_rows`` is the dimension's row count; ``weight_col`` (in ``dim``) with
    ``total_weight`` tells how many fact rows each key holds.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if dim_rows <= broadcast_limit:
        return fact.join(F.broadcast(dim), key, how)
    if weight_col is None or not total_weight:
        return fact.join(dim, key, how)
    threshold = max(1, int(total_weight * HOT_KEY_SHARE))
    hot = dim.where(F.col(weight_col) > threshold)
    cold = dim.where(F.col(weight_col) <= threshold)
    hot_keys = hot.select(key)
    # At most 1 / HOT_KEY_SHARE keys can exceed the threshold, so ``hot`` is bounded.
    hot_part = fact.join(F.broadcast(hot), key, "inner")
    cold_fact = fact.join(F.broadcast(hot_keys), key, "left_anti")
    cold_part = cold_fact.join(cold, key, how)
    return hot_part.unionByName(cold_part.select(*hot_part.columns))
