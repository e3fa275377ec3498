"""Updating reviewer and game factors as new feed ratings arrive, without refitting.

Each micro-batch of new distinct feed lines is written to a ratings log. The
accounts and games it touches are then re-solved, one alternating
least-squares step each, on the latest rating per (account, game): accounts
first with the current game vectors fixed, then games with the refreshed
account vectors. Untouched vectors stay as they are. Games and accounts seen
for the first time start from a small deterministic pseudo-random vector, so
a replayed batch computes the same update. Updated vectors are appended to
per-side factor changelogs under the batch id; the current model is the
latest vector per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludorank.operators.factors import FactorModel
from ludorank.operators.training import DEFAULT_RANK, DEFAULT_REG, initial_vectors, solve_factors
from ludorank.session import is_directory, join_path
from ludorank.streaming.changelog import changelog_sink, snapshot
from ludorank.streaming.feed import distinct_lines

_RATINGS = "user_id int, game_id int, rating double, event_time timestamp, feed_seq bigint, batch_id bigint"
_FACTORS = "id int, features array<float>"


def _current(spark: SparkSession, path: str, before: int) -> DataFrame:
    if not is_directory(spark, path):
        return spark.createDataFrame([], _FACTORS)
    log = spark.read.schema(_FACTORS + ", batch_id bigint").parquet(path).where(F.col("batch_id") < before)
    return log.groupBy("id").agg(F.max_by("features", "batch_id").alias("features"))


def _latest_ratings(spark: SparkSession, path: str, upto: int) -> DataFrame:
    log = spark.read.schema(_RATINGS).parquet(path).where(F.col("batch_id") <= upto)
    order = F.struct(F.col("event_time"), F.negative(F.col("feed_seq")))
    return log.groupBy("user_id", "game_id").agg(F.max_by("rating", order).alias("rating"))


class IncrementalFactors:
    """Factor changelogs and ratings log under ``root``."""

    def __init__(self, root: str, rank: int = DEFAULT_RANK, reg_param: float = DEFAULT_REG):
        self.root, self.rank, self.reg = root, rank, reg_param

    def _p(self, name: str) -> str:
        return join_path(self.root, name)

    def update(self, lines: DataFrame, batch_id: int) -> None:
        """Apply one batch of distinct feed lines (account_id, game_id, rating, ...)."""
        spark = lines.sparkSession
        ratings = lines.select(F.col("account_id").alias("user_id"), "game_id", "rating",
                               "event_time", "feed_seq")
        changelog_sink(self._p("ratings"))(ratings, batch_id)
        latest = _latest_ratings(spark, self._p("ratings"), batch_id)
        batch = spark.read.schema(_RATINGS).parquet(self._p("ratings")).where(F.col("batch_id") == batch_id)
        users = batch.select(F.col("user_id").alias("id")).distinct()
        games = batch.select(F.col("game_id").alias("id")).distinct()

        items_now = _current(spark, self._p("item_factors"), batch_id)
        new_games = games.join(items_now, "id", "left_anti")
        items = items_now.unionByName(initial_vectors(new_games, self.rank))
        user_rows = latest.join(users.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
        new_users = solve_factors(user_rows, items, "user_id", "game_id", self.rank, self.reg)
        changelog_sink(self._p("user_factors"))(new_users, batch_id)

        users_now = _current(spark, self._p("user_factors"), batch_id + 1)
        game_rows = latest.join(games.withColumnRenamed("id", "game_id"), "game_id", "left_semi")
        new_items = solve_factors(game_rows, users_now, "game_id", "user_id", self.rank, self.reg)
        changelog_sink(self._p("item_factors"))(new_items, batch_id)

    def model(self, spark: SparkSession) -> FactorModel:
        """The current factors: the latest vector of every id."""
        return FactorModel(snapshot(spark, self._p("user_factors"), ["id"], _FACTORS),
                           snapshot(spark, self._p("item_factors"), ["id"], _FACTORS), self.rank)


def start_incremental_updates(deliveries: DataFrame, factors: IncrementalFactors, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Stream distinct feed lines into ``factors``, one update per micro-batch."""
    return (distinct_lines(deliveries).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(factors.update)
            .trigger(**(trigger or {"availableNow": True})).start())
