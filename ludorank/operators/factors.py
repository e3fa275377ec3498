"""Latent-factor rating models as two factor tables.

A model is a pair of tables ``id int, features array<float>``, one for
reviewers and one for games, plus its column names, its rule for ids it
does not know and an optional global offset added to every prediction (the
mean rating, for a model fitted on centred ratings). A model trained by MLlib's ALS, one built from given vectors
and one updated incrementally from a stream all share this form, so every
scoring, ranking and persistence step works on any of them.

Scoring a table of pairs is two equi-joins and a dot product written with
SQL higher-order functions, so it runs inside generated code on the JVM.
Products are taken in double precision and the sum is rounded once to
float, matching a float model's exact dot product wherever that is exact.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.operators.joins import BROADCAST_ROW_LIMIT
from ludorank.session import join_path, path_exists

FACTOR_DDL = "id int, features array<float>"
COLD_START_RULES = ("drop", "nan")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length float arrays, accumulated in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


@dataclass
class FactorModel:
    """Reviewer and game factor tables with the names used when scoring."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int
    user_col: str = "user_id"
    item_col: str = "game_id"
    prediction_col: str = "prediction"
    cold_start: str = "drop"
    offset: float = 0.0
    _sizes: dict = field(default_factory=dict, repr=False, compare=False)

    # ---- construction -------------------------------------------------
    @classmethod
    def from_als(cls, model: ALSModel, user_col: str = "user_id",
                 item_col: str = "game_id") -> "FactorModel":
        """Wrap an MLlib ALS model's factor tables."""
        cold = model.getOrDefault("coldStartStrategy")
        return cls(model.userFactors.select(F.col("id").cast("int"), "features"),
                   model.itemFactors.select(F.col("id").cast("int"), "features"),
                   model.rank, user_col, item_col,
                   model.getOrDefault("predictionCol"), cold if cold in COLD_START_RULES else "drop")

    def with_cold_start(self, rule: str) -> "FactorModel":
        if rule not in COLD_START_RULES:
            raise ValueError(f"cold start rule must be one of {COLD_START_RULES}")
        return replace(self, cold_start=rule, _sizes=self._sizes)

    def for_user(self, user_id: int) -> "FactorModel":
        """The model restricted to one reviewer's vector (ids are unique: at most one row)."""
        one = self.user_factors.where(F.col("id") == F.lit(user_id))
        sizes = {"users": 1}
        if "items" in self._sizes:
            sizes["items"] = self._sizes["items"]
        return replace(self, user_factors=one, _sizes=sizes)

    # ---- sizes, used to decide broadcasts -----------------------------
    def user_count(self) -> int:
        if "users" not in self._sizes:
            self._sizes["users"] = self.user_factors.count()
        return self._sizes["users"]

    def item_count(self) -> int:
        if "items" not in self._sizes:
            self._sizes["items"] = self.item_factors.count()
        return self._sizes["items"]

    def _side(self, factors: DataFrame, rows: int, key: str, vec: str,
              wanted: DataFrame | None = None) -> DataFrame:
        side = factors.select(F.col("id").alias(key), F.col("features").alias(vec))
        if rows <= BROADCAST_ROW_LIMIT:
            return F.broadcast(side)
        if wanted is not None:
            ids = wanted.select(key).distinct()
            if ids.count() <= BROADCAST_ROW_LIMIT:
                # Keep only the vectors asked for, filtered map-side: the large
                # factor table is scanned but never shuffled.
                return side.join(F.broadcast(ids), key, "left_semi")
        return side

    # ---- scoring ------------------------------------------------------
    def transform(self, pairs: DataFrame, cold_start: str | None = None) -> DataFrame:
        """Append the predicted rating (float) to every row of ``pairs``.

        With rule 'drop' rows whose reviewer or game has no vector are left
        out; with 'nan' they are kept with a NaN prediction.
        """
        rule = cold_start or self.cold_start
        how = "inner" if rule == "drop" else "left"
        users = self._side(self.user_factors, self.user_count(), self.user_col, "_uvec", pairs)
        items = self._side(self.item_factors, self.item_count(), self.item_col, "_ivec", pairs)
        joined = pairs.join(users, self.user_col, how).join(items, self.item_col, how)
        score = (dot(F.col("_uvec"), F.col("_ivec")) + F.lit(float(self.offset))).cast("float")
        if rule == "nan":
            score = F.when(F.col("_uvec").isNull() | F.col("_ivec").isNull(),
                           F.lit(float("nan")).cast("float")).otherwise(score)
        return joined.withColumn(self.prediction_col, score).select(*pairs.columns, self.prediction_col)

    def factor_rows(self) -> DataFrame:
        """Both tables as rows of (side 'user' or 'item', id, features)."""
        return (self.user_factors.select(F.lit("user").alias("side"), "id", "features")
                .unionByName(self.item_factors.select(F.lit("item").alias("side"), "id", "features")))

    def same_factors(self, other: "FactorModel") -> bool:
        """Whether both models have the same vectors for the same ids."""
        theirs = other.factor_rows().withColumnRenamed("features", "theirs")
        both = self.factor_rows().join(theirs, ["side", "id"], "full")
        return both.where(~F.col("features").eqNullSafe(F.col("theirs"))).isEmpty()

    # ---- persistence --------------------------------------------------
    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the model folder: metadata, user_factors, item_factors.

        Fails if the folder exists unless ``overwrite``.
        """
        spark = self.user_factors.sparkSession
        if not overwrite and path_exists(spark, path):
            raise FileExistsError(f"model folder exists: {path}")
        mode = "overwrite" if overwrite else "errorifexists"
        meta = {"rank": self.rank, "user_col": self.user_col, "item_col": self.item_col,
                "prediction_col": self.prediction_col, "cold_start": self.cold_start,
                "offset": self.offset}
        spark.createDataFrame([(json.dumps(meta),)], "value string") \
            .coalesce(1).write.mode(mode).text(join_path(path, "metadata"))
        self.user_factors.write.mode(mode).parquet(join_path(path, "user_factors"))
        self.item_factors.write.mode(mode).parquet(join_path(path, "item_factors"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Restore a model written by ``save`` with its names and cold-start rule."""
        meta = json.loads(spark.read.text(join_path(path, "metadata")).first()["value"])
        return cls(spark.read.parquet(join_path(path, "user_factors")),
                   spark.read.parquet(join_path(path, "item_factors")),
                   int(meta["rank"]), meta["user_col"], meta["item_col"],
                   meta["prediction_col"], meta["cold_start"], float(meta.get("offset", 0.0)))
