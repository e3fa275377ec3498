"""Nearest neighbours within one set of vectors, for "more like this" lists.

The set is cut into blocks, and each pair of blocks meets in one task, so
every pair of vectors is scored once and both sides show the same value. A
task gives at most k neighbours for each of its vectors and a last step merges
them; no pairs are written out beyond that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludorank.operators.topk import as_matrix, top_per_row

BLOCK_ROWS = 2048


def _directions(pdf: pd.DataFrame) -> np.ndarray:
    """Vectors of length one; those of zeros stay zeros."""
    vectors = as_matrix(pdf["features"], 0)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def similar_items(factors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar others of every row of a factor table (id, features), by cosine.

    Columns: id, rank from 1, similar_id, similarity (0 for a vector of zeros).
    Ties go to the smaller id. Ids must be unique.
    """
    blocks = max(1, -(-factors.count() // block_rows))
    block, other = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meeting = (factors.select("id", "features", block.alias("block"), other.alias("other"))
               .select("id", "features", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = (pdf[pdf["block"] == b] for b in key)
        scores = _directions(low) @ _directions(high).T if len(low) and len(high) else np.zeros((len(low), len(high)))
        sides = [(low, high, scores), (high, low, scores.T)]
        if key[0] == key[1]:
            scores = np.triu(scores, 1)
            scores += scores.T
            np.fill_diagonal(scores, -np.inf)
            sides = [(low, high, scores)]
        found = []
        for own, others, score in sides:
            ids, their = own["id"].to_numpy(), others["id"].to_numpy()
            r, c, _ = top_per_row(score, np.zeros_like(score), their, np.full(len(ids), k))
            found.append(pd.DataFrame({"id": ids[r], "similar_id": their[c], "similarity": score[r, c]}))
        return pd.concat(found)

    near = meeting.groupBy("low", "high").applyInPandas(compare, "id int, similar_id int, similarity double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "similar_id", "similarity")


def similar_games(factors: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per catalog game its ``k`` most similar other catalog games, with the game's own vector.

    Columns: game_id, rank, similar_game_id, similarity, features.
    """
    listed = factors.join(catalog.select(F.col("game_id").alias("id")), "id", "left_semi")
    return (similar_items(listed, k).join(listed, "id")
            .select(F.col("id").alias("game_id"), "rank", F.col("similar_id").alias("similar_game_id"), "similarity", "features"))
