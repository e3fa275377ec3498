"""Item (game) and reviewer summary tables derived from clean reviews.

All of these are hash aggregates: each partition pre-aggregates its rows
before the shuffle, so a game holding a tenth of all reviews, or a reviewer
holding a third, costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MIN_REVIEWS = 200


def item_name_stats(reviews: DataFrame) -> DataFrame:
    """Row count and mean rating per (game_id, game_name); a null name is its own value."""
    return (reviews.groupBy("game_id", "game_name")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg("rating").alias("avg_rating")))


def merge_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two tables of review_count and avg_rating as one, by their other columns."""
    keys = [c for c in old.columns if c not in ("review_count", "avg_rating")]
    total = F.sum("review_count")
    return (old.unionByName(new).groupBy(*keys)
            .agg(total.alias("review_count"), (F.sum(F.col("avg_rating") * F.col("review_count")) / total).alias("avg_rating")))


def _winner_key() -> F.Column:
    # Most rows first, then non-null names, then the smaller name by code point.
    return F.struct(F.negative(F.col("review_count")).alias("neg_count"),
                    F.col("game_name").isNull().alias("name_missing"),
                    F.col("game_name").alias("name"))


def catalog_from_name_stats(name_stats: DataFrame) -> DataFrame:
    """Per positive game id, the most-reviewed name with that name's own statistics.

    Computed as a second aggregate (minimum of an ordering struct) over the
    per-name rows rather than a window, so it also pre-aggregates map-side.
    """
    best = (name_stats.where(F.col("game_id") > 0)
            .groupBy("game_id")
            .agg(F.min_by(F.struct("game_name", "review_count", "avg_rating"), _winner_key())
                 .alias("w")))
    return best.select("game_id", "w.game_name", "w.review_count", "w.avg_rating")


def item_catalog(reviews: DataFrame) -> DataFrame:
    """The game catalog: game_id > 0, winning name, its review_count and avg_rating."""
    return catalog_from_name_stats(item_name_stats(reviews))


def item_name_conflicts(reviews: DataFrame) -> DataFrame:
    """Games seen under two or more names, each name with its count.

    ``chosen`` marks the catalog's name; ``tied`` is true on every row of a game
    whose chosen name shares its count with another name.
    """
    stats = item_name_stats(reviews).where(F.col("game_id") > 0)
    w = Window.partitionBy("game_id")
    ranked = (stats
              .withColumn("_names", F.count(F.lit(1)).over(w))
              .where(F.col("_names") >= 2)
              .withColumn("_best", F.min(_winner_key()).over(w)))
    chosen = (F.col("_best.neg_count") == -F.col("review_count")) & \
        (F.col("_best.name_missing") == F.col("game_name").isNull()) & \
        F.col("_best.name").eqNullSafe(F.col("game_name"))
    top_count = -F.col("_best.neg_count")
    return (ranked
            .withColumn("chosen", chosen)
            .withColumn("_at_top", F.count_if(F.col("review_count") == top_count).over(w))
            .select("game_id", "game_name", "review_count", "chosen",
                    (F.col("_at_top") >= 2).alias("tied")))


def user_table(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: user_id, user_name, review_count, avg_rating."""
    return (reviews.groupBy("user_id", "user_name")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg("rating").alias("avg_rating")))


def eligible_games(catalog: DataFrame, min_reviews: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """Catalog games with at least ``min_reviews`` reviews."""
    return catalog.where(F.col("review_count") >= F.lit(min_reviews))


def user_name_list(reviews: DataFrame, with_id: bool = True) -> DataFrame:
    """Distinct (user_id, user_name): one row per reviewer, for directory pickers.

    With ``with_id`` false, the distinct names alone.
    """
    cols = ["user_id", "user_name"] if with_id else ["user_name"]
    return reviews.select(*cols).distinct()


def distinct_games(reviews: DataFrame) -> DataFrame:
    """Distinct game ids present in clean reviews, 0 included."""
    return reviews.select("game_id").distinct()
