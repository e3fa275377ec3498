"""Approximate statistics over the clean reviews, for inputs too large to count exactly.

Their results carry error bounds rather than fixed values, so the tests
check them against exact counts instead of restating them in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludorank.operators import sketches
from ludorank.plans.store import open_store


def approx_dataset_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows; HyperLogLog distinct reviewers, games and pairs (1% standard error)."""
    return sketches.approx_dataset_counts(open_store(spark, data_dir).reviews)


def approx_game_rating_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog game id: exact rating count and approximate quartiles."""
    return sketches.approx_rating_quartiles(open_store(spark, data_dir).reviews)


def approx_most_reviewed_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games holding over 1% of clean reviews, from a frequent-items sketch."""
    return sketches.heavy_hitters(open_store(spark, data_dir).reviews, "game_id", min_share=0.01)
