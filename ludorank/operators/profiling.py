"""Dataset profiling: counts, missing values, rating summaries and reviewer activity.

Every statistic is an aggregate with map-side partial aggregation. Global
orderings over all reviewers use the range-partitioned dense rank of
``ludorank.operators.indexing`` instead of a single-task window; windows
appear only over tables whose size is bounded independently of the data
(the activity histogram has at most sqrt(2 x rows) rows, top-k results k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludorank.operators.indexing import dense_rank_by
from ludorank.operators.joins import BROADCAST_ROW_LIMIT
from ludorank.sources.reviews import RAW_REVIEW_COLUMNS

# Rows that a task groups by reviewer and game at once.
_TASK_ROWS = 250_000


def dataset_counts(reviews: DataFrame) -> DataFrame:
    """Rows, distinct reviewers, games and pairs, and rows that repeat a pair.

    Rows first collapse to (user_id, game_id) counts, so the distinct counts
    run over pairs rather than rows.
    """
    pairs = reviews.groupBy("user_id", "game_id").agg(F.count(F.lit(1)).alias("n"))
    agg = pairs.agg(F.sum("n").alias("reviews"), F.count_distinct("user_id").alias("users"),
                    F.count_distinct("game_id").alias("games"), F.count(F.lit(1)).alias("pairs"))
    return agg.select(F.col("reviews").cast("bigint"), "users", "games", "pairs",
                      (F.col("reviews") - F.col("pairs")).cast("bigint").alias("repeated_reviews"))


def null_counts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: null_count, empty_count (empty string only) and total rows."""
    cols = columns or RAW_REVIEW_COLUMNS
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty"))
    wide = raw.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                 F.col(f"{c}__empty").alias("empty_count")) for c in cols]))
    return wide.select(stacked.alias("s"), "rows").select(
        "s.column_name", "s.null_count", "s.empty_count", "rows")


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation (null below two rows), min and max."""
    return reviews.agg(F.count("rating").alias("rating_count"), F.avg("rating").alias("mean"),
                       F.stddev_samp("rating").alias("stddev"),
                       F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")) \
        .select("rating_count", "mean",
                F.when(F.col("rating_count") >= 2, F.col("stddev")).alias("stddev"),
                "min_rating", "max_rating")


def user_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer name: rating_count, rating_sum and a gap-free rank, busiest first."""
    per_user = reviews.groupBy("user_name").agg(F.count(F.lit(1)).alias("rating_count"),
                                                F.sum("rating").alias("rating_sum"))
    ranked = dense_rank_by(per_user, [F.desc("rating_count"), F.asc("user_name")], "_idx")
    return ranked.select((F.col("_idx") + 1).cast("int").alias("rank"),
                         "user_name", "rating_count", "rating_sum")


def activity_histogram(activity: DataFrame) -> DataFrame:
    """Per ratings-per-reviewer value: how many reviewers, and their ratings together."""
    return (activity.groupBy(F.col("rating_count").alias("ratings_per_user"))
            .agg(F.count(F.lit(1)).alias("users"))
            .withColumn("total_ratings", F.col("ratings_per_user") * F.col("users")))


def cumulative_activity(activity: DataFrame) -> DataFrame:
    """Per reviewer: ratings held by reviewers at or below their count, and its share.

    The running sum is taken over the histogram, a table of at most
    sqrt(2 x rows) rows, then joined back on the count.
    """
    hist = activity_histogram(activity)
    w = Window.orderBy("ratings_per_user").rangeBetween(Window.unboundedPreceding, 0)
    running = hist.select(F.col("ratings_per_user").alias("rating_count"),
                          F.sum("total_ratings").over(w).alias("running_ratings"),
                          F.sum("total_ratings").over(Window.partitionBy()).alias("_all"))
    # Distinct counts n satisfy n(n+1)/2 <= rows, so the histogram stays
    # small; it is still counted before it is broadcast.
    if running.count() <= BROADCAST_ROW_LIMIT:
        running = F.broadcast(running)
    return (activity.join(running, "rating_count")
            .select("user_name", "rating_count", F.col("running_ratings").cast("bigint"),
                    (F.lit(100.0) * F.col("running_ratings") / F.col("_all")).alias("running_pct")))


def _top_with_rank(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_active_users(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The n reviewers with the most clean reviews, ties by smaller id."""
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    return _top_with_rank(counts, [F.desc("review_count"), F.asc("user_id")], n) \
        .select("rank", "user_id", "review_count")


def first_reviews_by_name(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The first n clean reviews by reviewer name, then game, rating and game name."""
    order = [F.asc_nulls_first(c) for c in ("user_name", "game_id", "rating", "game_name", "user_id")]
    return _top_with_rank(reviews, order, n) \
        .select("rank", "user_name", "game_id", "rating", "game_name", "user_id")


def key_subset(reviews: DataFrame, column: str = "user_id", n: int = 3) -> DataFrame:
    """The n smallest distinct values of a key column."""
    return reviews.select(column).distinct().orderBy(column).limit(n)


def repeated_pairs_report(reviews: DataFrame) -> DataFrame:
    """(user_id, game_id) pairs with two or more rows: times and the spread of ratings.

    Nearly every row is a pair of its own, so a task's memory follows its rows. They are
    shuffled once, to as many tasks as keep each at about `_TASK_ROWS`.
    """
    parts = max(reviews.sparkSession.sparkContext.defaultParallelism, -(-reviews.count() // _TASK_ROWS))
    return (reviews.select("user_id", "game_id", "rating").repartition(parts, "user_id", "game_id").groupBy("user_id", "game_id")
            .agg(F.count(F.lit(1)).alias("times"),
                 F.count_distinct("rating").alias("distinct_ratings"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.avg("rating").alias("mean_rating"))
            .where(F.col("times") >= 2))


def weekly_rating_drift(ratings: DataFrame) -> DataFrame:
    """Per game and week (Monday to Sunday, UTC): count and mean of ratings, and the mean's change.

    The change is null unless the game has ratings in the week directly before.
    """
    day = F.floor(F.unix_seconds("event_time") / 86400).cast("int")
    monday = (day - F.pmod(day + 3, F.lit(7))).cast("int")  # day 0 was a Thursday
    weeks = (ratings.groupBy("game_id", F.date_from_unix_date(monday).alias("week_start"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))
    past = Window.partitionBy("game_id").orderBy("week_start")
    follows = F.date_add(F.lag("week_start").over(past), 7) == F.col("week_start")
    return weeks.withColumn("change", F.when(follows, F.col("mean_rating") - F.lag("mean_rating").over(past)))
