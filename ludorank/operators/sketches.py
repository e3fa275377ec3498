"""Bounded-memory statistics for very large review tables.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  sketches merge map-side; pairs are counted through a 64-bit hash of the key.
* Per-game quantiles use ``percentile_approx`` (a mergeable quantile sketch).
* Heavy hitters use ``approx_top_k``, whose frequent-items sketches of fixed
  size merge map-side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10_000
# Estimates are too high by at most 3.5 / TRACKED_KEYS of all rows.
TRACKED_KEYS = 10_000


def approx_dataset_counts(reviews: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct reviewers, games and pairs."""
    return reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("game_id", rsd).alias("games"),
        F.approx_count_distinct(F.xxhash64("user_id", "game_id"), rsd).alias("pairs"))


def approx_rating_quartiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per positive game id: exact rating count and approximate quartiles."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (reviews.where(F.col("game_id") > 0).groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q"))
            .select("game_id", "ratings", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys whose estimated count exceeds ``min_share`` of all rows, with estimates.

    Every key holding more than ``min_share`` of the rows is returned.
    est_count is never below the true count. Null keys count as rows only.
    """
    most = int(1 / min_share) + 1
    top = F.expr(f"approx_top_k(`{key}`, {most}, {TRACKED_KEYS})")
    return (df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top"))
            .select("rows", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") > F.lit(min_share) * F.col("rows")))
            .select(F.col("item").alias(key), F.col("count").alias("est_count")))
