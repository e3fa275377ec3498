"""Recommendations for groups who play together, judged by the member who will like a game least.

Members and games are dealt into units of bounded size that meet in one task
each, so no table of members x games is ever written. A task gives the lowest
prediction of each group for its best games alone. Only a group with more members than
a unit holds is spread over several, which then give all their games' lowest
predictions to be merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludorank.operators.catalog import DEFAULT_MIN_REVIEWS, eligible_games
from ludorank.operators.factors import FactorModel
from ludorank.operators.topk import as_matrix

UNIT_MEMBERS = 8192
UNIT_GAMES = 1024


def recommend_for_groups(model: FactorModel, catalog: DataFrame, reviews: DataFrame, members: DataFrame,
                         min_reviews: int = DEFAULT_MIN_REVIEWS, n: int = 20) -> DataFrame:
    """Top-n eligible games of every group in ``members`` (group_id, user_id; repeats count once).

    Columns: group_id, rank, game_id, members (the group's size), rated_by (how many of
    them reviewed the game) and score, the lowest prediction among the members
    that the model knows. Equal scores go to the game fewer members know, then to
    the smaller id. Groups of whom the model knows nobody give no rows.
    """
    members = members.select("group_id", "user_id").distinct()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    vectors = lambda factors, key: factors.select(F.col("id").alias(key), F.col("features").alias(f"{key}_vector"))
    games = eligible_games(catalog, min_reviews).select("game_id").join(vectors(model.item_factors, "game_id"), "game_id")
    units, blocks = (max(1, -(-rows.count() // most)) for rows, most in ((members, UNIT_MEMBERS), (games, UNIT_GAMES)))
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    parts = F.ceil(F.col("members") / UNIT_MEMBERS)
    dealt = F.xxhash64("group_id", F.pmod(F.xxhash64("user_id"), parts))
    asked = (members.join(sizes, "group_id").join(vectors(model.user_factors, "user_id"), "user_id")
             .select("group_id", "user_id_vector", (parts > 1).alias("spread"), F.pmod(dealt, F.lit(units)).cast("int").alias("unit"),
                     everywhere(blocks).alias("block")))
    offered = games.select("game_id", "game_id_vector", F.pmod(F.xxhash64("game_id"), F.lit(blocks)).cast("int").alias("block"),
                           everywhere(units).alias("unit"))
    offset, rank = model.offset, model.rank

    def lowest(own: pd.DataFrame, their: pd.DataFrame) -> pd.DataFrame:
        if own.empty or their.empty:
            return pd.DataFrame({"group_id": [], "game_id": [], "score": []})
        own = own.sort_values("group_id")
        groups, first = np.unique(own["group_id"].to_numpy(), return_index=True)
        each = (as_matrix(own["user_id_vector"], rank) @ as_matrix(their["game_id_vector"], rank).T + offset).astype(np.float32)
        score, last = np.minimum.reduceat(each, first, axis=0), max(len(their) - n, 0)
        wanted = (score >= np.partition(score, last, axis=1)[:, [last]]) | own["spread"].to_numpy()[first][:, None]
        g, c = np.nonzero(wanted)
        return pd.DataFrame({"group_id": groups[g], "game_id": their["game_id"].to_numpy()[c], "score": score[g, c]})

    scored = (asked.groupBy("unit", "block").cogroup(offered.groupBy("unit", "block"))
              .applyInPandas(lowest, "group_id bigint, game_id int, score float")
              .groupBy("group_id", "game_id").agg(F.min("score").alias("score")))
    rated = (reviews.select("user_id", "game_id").distinct().join(members, "user_id")
             .groupBy("group_id", "game_id").agg(F.count(F.lit(1)).alias("rated_by")))
    place = F.row_number().over(Window.partitionBy("group_id").orderBy(F.desc("score"), "rated_by", "game_id"))
    return (scored.join(rated, ["group_id", "game_id"], "left").fillna(0, ["rated_by"]).withColumn("rank", place)
            .where(F.col("rank") <= n).join(sizes, "group_id")
            .select("group_id", "rank", "game_id", "members", "rated_by", "score"))
