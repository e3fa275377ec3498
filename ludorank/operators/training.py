"""Fitting explicit-rating factor models and measuring their training loss.

Training is alternating least squares: explicit feedback, no bias terms, no
non-negativity, regularisation weighted by each reviewer's and game's rating
count. As long as all game vectors fit into a task, a round reads the packed
ratings once and shuffles only sums per game (see ``ludorank.operators.alternating``);
with more games MLlib's blocked ALS, which shuffles the vectors of both sides,
does the same work. Its checkpoints let go of the shuffles of earlier rounds.

``solve_factors`` is the same least-squares step written as Spark SQL: the
per-key normal equations are summed as plain columns (so a reviewer with a
third of all ratings is pre-aggregated on every partition), and only the
resulting small systems are solved in vectorised numpy batches. It refreshes
the factors of the keys touched by new ratings without refitting anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludorank.operators.alternating import factor_tables, item_step, pack_ratings, start_vectors
from ludorank.operators.factors import FactorModel, dot
from ludorank.operators.joins import BROADCAST_ROW_LIMIT
from ludorank.session import scratch_path

DEFAULT_RANK = 10
DEFAULT_REG = 0.1
DEFAULT_ITER = 10
DEFAULT_SEED = 42


def train_als(triples: DataFrame, rank: int = DEFAULT_RANK, reg_param: float = DEFAULT_REG,
              max_iter: int = DEFAULT_ITER, seed: int = DEFAULT_SEED,
              num_blocks: int | None = None, checkpoint_interval: int = 2,
              user_col: str = "user_id", item_col: str = "game_id",
              rating_col: str = "rating", center: bool = False,
              game_limit: int = BROADCAST_ROW_LIMIT) -> FactorModel:
    """Fit explicit ALS on (user, item, rating) rows, repeats kept, and wrap its factors.

    ``num_blocks`` sets how many parts the ratings are cut into, hence the
    parallelism of every half-step; by default it follows the cluster's
    default parallelism. Above ``game_limit`` games, factors depend on the
    block layout, so fix it when fits must be reproducible across clusters.

    With ``center`` the factors are fitted to ratings minus their mean, and
    the mean becomes the model's offset: a reviewer with few ratings is then
    predicted near the mean rather than near zero.
    """
    if not num_blocks:
        num_blocks = max(1, triples.sparkSession.sparkContext.defaultParallelism)
    offset = 0.0
    if center:
        offset = float(triples.agg(F.avg(rating_col)).first()[0] or 0.0)
    shifted = triples.select(user_col, item_col, (F.col(rating_col) - F.lit(offset)).cast("float").alias(rating_col))
    packed = pack_ratings(shifted, user_col, item_col, rating_col, game_limit, num_blocks)
    if packed:
        games = start_vectors(len(packed.game_ids), rank, seed)
        for _ in range(max_iter):
            games, _ = item_step(packed, games, reg_param)
        return FactorModel(*factor_tables(packed, games, reg_param), rank, user_col, item_col, offset=offset)
    als = ALS(rank=rank, regParam=reg_param, maxIter=max_iter, seed=seed,
              userCol=user_col, itemCol=item_col, ratingCol=rating_col,
              implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
              checkpointInterval=checkpoint_interval)
    fitted = FactorModel.from_als(als.setNumBlocks(num_blocks).fit(shifted), user_col, item_col)
    fitted.offset = offset
    return fitted


def training_loss(model: FactorModel, triples: DataFrame,
                  reg_param: float = DEFAULT_REG) -> tuple[float, float]:
    """(loss, rmse) on the training rows: squared error plus count-weighted L2 penalty."""
    scored = model.transform(triples.select("user_id", "game_id", "rating"))
    err = scored.agg(F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("sse"),
                     F.count(F.lit(1)).alias("n")).first()

    def penalty(factors: DataFrame, key: str) -> float:
        counts = triples.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        vec = factors.select(F.col("id").alias(key), dot(F.col("features"), F.col("features")).alias("sq"))
        return float(counts.join(vec, key).agg(F.sum(F.col("c") * F.col("sq"))).first()[0] or 0.0)

    sse = float(err["sse"] or 0.0)
    loss = sse + reg_param * (penalty(model.user_factors, "user_id") + penalty(model.item_factors, "game_id"))
    return loss, (sse / err["n"]) ** 0.5 if err["n"] else float("nan")


def convergence_trace(triples: DataFrame, rounds: int = DEFAULT_ITER, rank: int = DEFAULT_RANK,
                      reg_param: float = DEFAULT_REG, seed: int = DEFAULT_SEED,
                      num_blocks: int | None = None, game_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Loss and training RMSE after each alternating round 1..rounds.

    Each round's fit is measured while the next one reads the ratings. With
    more than ``game_limit`` games round k is measured on a fit of k rounds, which
    with a fixed seed and block layout is exactly the first k rounds of a longer one.
    """
    spark = triples.sparkSession
    num_blocks = num_blocks or max(1, spark.sparkContext.defaultParallelism)
    packed = pack_ratings(triples, "user_id", "game_id", "rating", game_limit, num_blocks)
    rows = []
    if packed:
        games, _ = item_step(packed, start_vectors(len(packed.game_ids), rank, seed), reg_param)
        for k in range(1, rounds + 1):
            games, fit = item_step(packed, games, reg_param, solve_games=k < rounds)
            rows.append((k, fit.squared_error + fit.penalty, (fit.squared_error / fit.rows) ** 0.5))
    for k in range(len(rows) + 1, rounds + 1):
        model = train_als(triples, rank, reg_param, k, seed, num_blocks, game_limit=game_limit)
        loss, err = training_loss(model, triples, reg_param)
        rows.append((k, loss, err))
    return spark.createDataFrame(rows, "round int, loss double, rmse double")


def initial_vectors(ids: DataFrame, rank: int, seed: int = 42, scale: float = 0.1) -> DataFrame:
    """Deterministic small starting vectors, a function of the id alone."""
    j = F.sequence(F.lit(0), F.lit(rank - 1))
    noise = F.transform(j, lambda x: ((F.pmod(F.xxhash64(F.col("id"), x, F.lit(seed)), F.lit(10_000))
                                       / F.lit(10_000.0) - F.lit(0.5)) * F.lit(2 * scale)).cast("float"))
    return ids.select("id", noise.alias("features"))


def _normal_equation_columns(rank: int) -> list:
    cols = []
    for a in range(rank):
        for b in range(a, rank):
            cols.append(F.sum(F.col("_v")[a] * F.col("_v")[b]).alias(f"a{a}_{b}"))
    for a in range(rank):
        cols.append(F.sum(F.col("rating") * F.col("_v")[a]).alias(f"b{a}"))
    cols.append(F.count(F.lit(1)).alias("n"))
    return cols


def solve_factors(ratings: DataFrame, fixed: DataFrame, key: str, other: str, rank: int,
                  reg_param: float = DEFAULT_REG, fixed_rows: int | None = None) -> DataFrame:
    """Least-squares factors for every ``key`` in ``ratings`` given the ``other`` side.

    Minimises sum (rating - x.v)^2 + reg * n * |x|^2 per key, as one ALS
    half-step does. ``fixed`` is a factor table (id, features) of the other
    side; ratings whose other id has no vector are ignored. Output: id, features.
    """
    vecs = fixed.select(F.col("id").alias(other),
                        F.transform("features", lambda x: x.cast("double")).alias("_v"))
    if fixed_rows is not None and fixed_rows <= BROADCAST_ROW_LIMIT:
        vecs = F.broadcast(vecs)
    systems = (ratings.select(key, other, F.col("rating").cast("double"))
               .join(vecs, other).groupBy(key).agg(*_normal_equation_columns(rank)))
    tri = [(a, b) for a in range(rank) for b in range(a, rank)]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            m = len(pdf)
            A = np.zeros((m, rank, rank))
            for a, b in tri:
                v = pdf[f"a{a}_{b}"].to_numpy(dtype=np.float64)
                A[:, a, b] = v
                A[:, b, a] = v
            n = pdf["n"].to_numpy(dtype=np.float64)
            A += (reg_param * n)[:, None, None] * np.eye(rank)[None, :, :]
            B = np.stack([pdf[f"b{a}"].to_numpy(dtype=np.float64) for a in range(rank)], axis=1)
            X = np.linalg.solve(A, B[:, :, None])[:, :, 0].astype(np.float32)
            yield pd.DataFrame({"id": pdf[key].astype("int32"), "features": list(X)})

    return systems.mapInPandas(solve, "id int, features array<float>")


def continue_training(model: FactorModel, triples: DataFrame, rounds: int = 2,
                      reg_param: float = DEFAULT_REG) -> FactorModel:
    """Alternating least squares on (user, item, rating) rows, starting from a model's game vectors.

    Reviewers and games that the model doesn't know get vectors too; those
    without a row in ``triples`` lose theirs. Reviewers are solved last, as in
    `train_als`. Each half-step is stored in the shared checkpoint folder, so
    a lost executor costs no earlier round.
    """
    spark, user, item = triples.sparkSession, model.user_col, model.item_col
    ratings = triples.select(user, item, (F.col("rating") - F.lit(float(model.offset))).alias("rating"))

    def stored(factors: DataFrame, side: str) -> tuple[DataFrame, int]:
        path = scratch_path(spark, f"{side}-vectors")
        factors.write.parquet(path)
        table = spark.read.parquet(path)
        return table, table.count()

    unseen = triples.select(F.col(item).alias("id")).distinct().join(model.item_factors, "id", "left_anti")
    items, n_items = stored(model.item_factors.unionByName(initial_vectors(unseen, model.rank)), "item")
    for left in range(rounds, -1, -1):
        users, n_users = stored(solve_factors(ratings, items, user, item, model.rank, reg_param, n_items), "user")
        if left:
            items, n_items = stored(solve_factors(ratings, users, item, user, model.rank, reg_param, n_users), "item")
    return replace(model, user_factors=users, item_factors=items, _sizes={"users": n_users, "items": n_items})
