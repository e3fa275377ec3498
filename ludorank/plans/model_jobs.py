"""Training, evaluation and tuning jobs over a data folder's review export.

Each job takes ``(spark, data_dir)`` and works from the application's review
store. Trained factors cannot be restated in SQL, so these jobs are checked
by the properties a correct fit must have (see the tests): per-reviewer
least-squares optimality, RMSE below the mean predictor, monotone loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.operators.evaluation import (evaluate_holdout, holdout_frame,
                                           holdout_rmse_by_activity, split_ratings, tune_model)
from ludorank.operators.evaluation import cross_validate as cross_validate_grid
from ludorank.operators.ranking_quality import ranking_quality
from ludorank.operators.recommend import (recommend_eligible_for_all_users, recommend_for_all_items,
                                          recommend_for_all_users, recommend_for_user, score_pairs)
from ludorank.operators.similar import similar_games
from ludorank.operators.training import convergence_trace, train_als
from ludorank.plans.serving import serve_from_store, serve_rec_requests
from ludorank.plans.store import build_store, open_store
from ludorank.session import scratch_path
from ludorank.sources.reviews import raw_reviews
from ludorank.sources.tables import read_table

# Block count for the fits of these jobs: None follows the cluster's default
# parallelism, so every half-step uses all cores. Set a number to make fits
# reproducible across clusters (ALS factors depend on the block layout).
NUM_BLOCKS = None


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_store(spark, data_dir).reviews


def train_rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rank-10 ALS on every clean review, store it, and return its vectors as read back.

    The store compares the saved vectors with the fitted ones.
    """
    return open_store(spark, data_dir).model(num_blocks=NUM_BLOCKS).factor_rows()


def holdout_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the md5 80% side, score the 20% side, report counts and RMSE."""
    return holdout_frame(evaluate_holdout(_reviews(spark, data_dir), num_blocks=NUM_BLOCKS), spark)


def holdout_rmse_centered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout as ``holdout_rmse_job``, with the model fitted to mean-centred ratings.

    The training mean becomes a global offset of every prediction, so
    reviewers and games with few ratings are predicted near the mean instead
    of near zero. Also reports the RMSE of the training mean alone.
    """
    h = evaluate_holdout(_reviews(spark, data_dir), num_blocks=NUM_BLOCKS, center=True)
    return spark.createDataFrame(
        [(h.train_rows, h.test_rows, h.scored_rows, h.dropped_rows, h.rmse, h.baseline_rmse)],
        "train_rows bigint, test_rows bigint, scored_rows bigint, dropped_rows bigint, rmse double, "
        "mean_rmse double")


def holdout_rmse_by_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE per band of the reviewer's training-row count."""
    reviews = _reviews(spark, data_dir)
    return holdout_rmse_by_activity(evaluate_holdout(reviews, num_blocks=NUM_BLOCKS), reviews)


def cross_validate_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold RMSE over rank {10, 20} x regularisation {0.01, 0.1} on the training side."""
    split = split_ratings(_reviews(spark, data_dir))
    train = split.where(F.col("side") == "train").drop("side")
    return cross_validate_grid(train, num_blocks=NUM_BLOCKS)


def tune_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the grid winner, refit it on the training side, keep it, report its test RMSE.

    The refit model is served as ``tuned_model`` of the folder's store.
    """
    store = open_store(spark, data_dir)
    tuned, _ = tune_model(store.reviews, num_blocks=NUM_BLOCKS)
    store.keep_tuned(tuned.model)
    return spark.createDataFrame([(tuned.rank, tuned.reg_param, tuned.cv_rmse, tuned.test_rmse)],
                                 "rank int, reg_param double, cv_rmse double, test_rmse double")


def holdout_ranking_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and NDCG of top-20 lists over the test side, for the model and for the most reviewed games."""
    split = split_ratings(_reviews(spark, data_dir))
    train, test = (split.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    return ranking_quality(train, test, train_als(train, num_blocks=NUM_BLOCKS))


def als_convergence_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and RMSE of the fit after each of rounds 1..10."""
    triples = _reviews(spark, data_dir).select("user_id", "game_id", "rating")
    return convergence_trace(triples, num_blocks=NUM_BLOCKS)


def recommend_with_trained_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 eligible games for every reviewer under the model trained on all reviews."""
    store = open_store(spark, data_dir)
    return recommend_eligible_for_all_users(store.model(num_blocks=NUM_BLOCKS), store.items, store.reviews)


def serve_rec_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged recommendation request, answered under the model trained on all reviews."""
    store = open_store(spark, data_dir)
    return serve_rec_requests(store.model(num_blocks=NUM_BLOCKS), store.items, store.reviews, store.users,
                              read_table(spark, data_dir, "rec_requests"))


def serve_from_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store, open it again, and answer the whole request log from it."""
    root = scratch_path(spark, "served-store")
    build_store(raw_reviews(spark, data_dir), root, num_blocks=NUM_BLOCKS)
    return serve_from_store(spark, root, read_table(spark, data_dir, "rec_requests"), scratch_path(spark, "answers"))


def score_pairs_with_tuned_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score request under the tuned model, opened from the folder's store; tuned first where none is kept."""
    store = open_store(spark, data_dir)
    if not store.has_tuned_model:
        store.keep_tuned(tune_model(store.reviews, num_blocks=NUM_BLOCKS)[0].model)
    return score_pairs(store.tuned_model, read_table(spark, data_dir, "score_requests").select("pair_id", "batch_id", "user_id", "game_id", "rating"))


def similar_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other games of every catalog game, by their trained vectors."""
    store = open_store(spark, data_dir)
    return similar_games(store.model(num_blocks=NUM_BLOCKS).item_factors, store.items)


def score_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's prediction for every score request; unknown reviewers and games are dropped."""
    return score_pairs(open_store(spark, data_dir).model(num_blocks=NUM_BLOCKS), read_table(spark, data_dir, "score_requests"))


def recommend_for_all_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 games for every reviewer under the trained model."""
    return recommend_for_all_users(open_store(spark, data_dir).model(num_blocks=NUM_BLOCKS), 10)


def recommend_for_all_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 reviewers for every game under the trained model."""
    return recommend_for_all_items(open_store(spark, data_dir).model(num_blocks=NUM_BLOCKS), 10)


def build_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reviews, items, users and model under a fresh root; return stored row counts."""
    return build_store(raw_reviews(spark, data_dir),scratch_path(spark, "store-build"), num_blocks=NUM_BLOCKS)


def refit_with_tuned_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the split, then rebuild the whole store with a model fit on all reviews."""
    tuned, _ = tune_model(_reviews(spark, data_dir), num_blocks=NUM_BLOCKS)
    root = scratch_path(spark, "store-tuned")
    counts = build_store(raw_reviews(spark, data_dir), root, rank=tuned.rank, reg_param=tuned.reg_param, num_blocks=NUM_BLOCKS)
    return counts.select("table_name", "row_count",
                         F.lit(tuned.rank).alias("rank"), F.lit(tuned.reg_param).alias("reg_param"),
                         F.lit(root).alias("store_root"))


def _recommend_for_first(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    store = open_store(spark, data_dir)
    label = store.users.where(F.col("user_id") == 0).select("user_name").first()
    return recommend_for_user(store.model(num_blocks=NUM_BLOCKS, **params), store.items, store.reviews,
                              0, label["user_name"] if label else None)


def recommend_top_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer 0's top 20 eligible games under the model trained on all clean reviews.

    The whole served path: clean and index the raw rows, build the catalog,
    train, then rank the eligible games for one reviewer.
    """
    return _recommend_for_first(spark, data_dir)


def recommend_for_user_centered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `recommend_top_games_job`, under the model of mean-centred ratings."""
    return _recommend_for_first(spark, data_dir, center=True)
