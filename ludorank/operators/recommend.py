"""Candidate building and top-N recommendation.

One reviewer's answer is a small SQL plan: the eligible catalog, left-joined
to that reviewer's per-game mean rating, scored by the model and cut with a
top-N sort. Batches of reviewers or requests go through the ranking kernels
of ``ludorank.operators.topk`` instead, which never write out reviewer x
game pairs.

Ordering everywhere: prediction descending, own rating ascending (-1 when
unrated, so unrated games win ties; 0 is a real rating), game_id ascending.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludorank.functions.formatting import round_half_away
from ludorank.operators.catalog import DEFAULT_MIN_REVIEWS, eligible_games
from ludorank.operators.factors import FactorModel
from ludorank.operators.joins import BROADCAST_ROW_LIMIT
from ludorank.operators.topk import rank_for_queries, rank_over_partitions
from ludorank.operators.training import DEFAULT_REG, solve_factors

DEFAULT_TOP_N = 20
UNRATED = -1.0
CATALOG_COLUMNS = ["game_id", "game_name", "review_count", "avg_rating"]


def _rank_order() -> list:
    return [F.desc("prediction"), F.asc("rating"), F.asc("game_id")]


def user_history(reviews: DataFrame, user_id: int) -> DataFrame:
    """All clean reviews by one reviewer, repeats kept; the filter reaches the scan."""
    return reviews.where(F.col("user_id") == F.lit(user_id))


def _own_ratings(reviews: DataFrame, user_id: int, collapse_repeats: bool) -> DataFrame:
    history = user_history(reviews, user_id).select("game_id", "rating")
    if not collapse_repeats:
        return history
    # Pre-aggregated per game: one reviewer's history is at most one row per game.
    return history.groupBy("game_id").agg(F.avg("rating").alias("rating"))


def user_candidates(catalog: DataFrame, reviews: DataFrame, user_id: int, user_name: str | None,
                    min_reviews: int = DEFAULT_MIN_REVIEWS,
                    collapse_repeats: bool = True) -> DataFrame:
    """Eligible games with the reviewer's own rating, or -1 where unrated.

    With ``collapse_repeats`` the rating is the mean over the reviewer's rows
    for that game; without it a game rated k times gives k rows.
    """
    own = _own_ratings(reviews, user_id, collapse_repeats)
    return (eligible_games(catalog, min_reviews)
            .join(own, "game_id", "left")
            .select(*CATALOG_COLUMNS,
                    F.lit(user_id).cast("int").alias("user_id"),
                    F.lit(user_name).cast("string").alias("user_name"),
                    F.coalesce(F.col("rating"), F.lit(UNRATED)).alias("rating")))


def unrated_candidates(catalog: DataFrame, reviews: DataFrame, user_id: int,
                       min_reviews: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """Eligible games the reviewer has not rated (a rating of 0 counts as rated)."""
    rated = user_history(reviews, user_id).select("game_id")
    return eligible_games(catalog, min_reviews).join(rated, "game_id", "left_anti") \
        .select(*CATALOG_COLUMNS)


def recommend_for_user(model: FactorModel, catalog: DataFrame, reviews: DataFrame,
                       user_id: int, user_name: str | None,
                       min_reviews: int = DEFAULT_MIN_REVIEWS, n: int = DEFAULT_TOP_N,
                       exclude_rated: bool = False) -> DataFrame:
    """One reviewer's top-n eligible games with catalog statistics and own rating.

    Columns: rank, game_id, game_name, review_count, avg_rating, user_id,
    user_name, rating, prediction. An id the model does not know gives no rows.
    """
    cands = user_candidates(catalog, reviews, user_id, user_name, min_reviews, True)
    if exclude_rated:
        cands = cands.where(F.col("rating") == F.lit(UNRATED))
    # Only this reviewer's vector is joined: one row, broadcast to the candidates.
    scored = model.for_user(user_id).transform(cands, cold_start="drop")
    top = scored.orderBy(*_rank_order()).limit(max(int(n), 0))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))
    return ranked.select("rank", *CATALOG_COLUMNS, "user_id", "user_name", "rating", "prediction")


def recommendation_cards(recs: DataFrame) -> DataFrame:
    """Display fields: rank, game_name, review_count, mean and prediction to 2 decimals."""
    return recs.select("rank", "game_name", "review_count",
                       round_half_away("avg_rating").alias("avg_rating_2dp"),
                       round_half_away("prediction").alias("prediction_2dp"))


def rated_lists(reviews: DataFrame, users: DataFrame | None) -> DataFrame:
    """Per reviewer, arrays of rated game ids and mean ratings (one entry per game)."""
    rows = reviews.select("user_id", "game_id", "rating")
    if users is not None:
        rows = rows.join(users, "user_id", "left_semi")
    per_game = rows.groupBy("user_id", "game_id").agg(F.avg("rating").alias("r"))
    packed = per_game.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("game_id", "r"))).alias("_pairs"))
    return packed.select("user_id",
                         F.col("_pairs.game_id").alias("_rated_ids"),
                         F.col("_pairs.r").alias("_rated_vals"))


def _catalog_candidates(model: FactorModel, catalog: DataFrame) -> DataFrame:
    vecs = model.item_factors.select(F.col("id").alias("game_id"), "features")
    return (catalog.select("game_id", "review_count").join(vecs, "game_id")
            .select(F.col("game_id").alias("id"), "features", F.col("review_count").alias("weight")))


def recommend_for_requests(model: FactorModel, catalog: DataFrame, reviews: DataFrame,
                           requests: DataFrame, *, restrict_reviews: bool = True) -> DataFrame:
    """Answer many recommendation requests at once.

    ``requests`` has request_id, user_id, top_n, min_reviews, exclude_rated
    (nulls already replaced by defaults). Each request is answered exactly as
    ``recommend_for_user`` answers it. Output: request_id, rank, game_id,
    game_name, review_count, avg_rating, user_id, rating, prediction.
    ``restrict_reviews`` limits the own-rating lists to the requested reviewers.
    """
    users_vec = model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_qvec"))
    asked = requests.select("user_id").distinct()
    if asked.count() <= BROADCAST_ROW_LIMIT:
        # A request batch names few reviewers: filter the factor table and the
        # reviews map-side instead of shuffling them to meet the requests.
        asked = F.broadcast(asked)
        users_vec = users_vec.join(asked, "user_id", "left_semi")
    rated = rated_lists(reviews, asked if restrict_reviews else None)
    queries = (requests.join(users_vec, "user_id")
               .join(rated, "user_id", "left")
               .select("request_id", "user_id", "_qvec",
                       F.col("top_n").alias("_n"),
                       F.col("min_reviews").alias("_min_weight"),
                       F.col("exclude_rated").alias("_exclude"),
                       "_rated_ids", "_rated_vals"))
    cands = _catalog_candidates(model, catalog)
    ranked = rank_for_queries(queries, cands, ["request_id", "user_id"], offset=model.offset)
    cat = catalog.select(*CATALOG_COLUMNS)
    cat = F.broadcast(cat) if model.item_count() <= BROADCAST_ROW_LIMIT else cat
    return (ranked.withColumnRenamed("cand_id", "game_id").join(cat, "game_id")
            .select("request_id", "rank", *CATALOG_COLUMNS, "user_id", "rating", "prediction"))


def recommend_eligible_for_all_users(model: FactorModel, catalog: DataFrame, reviews: DataFrame,
                                     min_reviews: int = DEFAULT_MIN_REVIEWS,
                                     n: int = DEFAULT_TOP_N, exclude_rated: bool = False) -> DataFrame:
    """The serving answer for every reviewer the model knows, in one batch.

    Output: user_id, rank, game_id, rating (own mean or -1), prediction.
    """
    users_vec = model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_qvec"))
    queries = (users_vec.join(rated_lists(reviews, None), "user_id", "left")
               .select("user_id", "_qvec", F.lit(n).alias("_n"),
                       F.lit(None).cast("bigint").alias("_min_weight"),
                       F.lit(exclude_rated).alias("_exclude"), "_rated_ids", "_rated_vals"))
    # Eligibility is the same for every reviewer, so filter the candidates once.
    cands = _catalog_candidates(model, eligible_games(catalog, min_reviews))
    ranked = rank_for_queries(queries, cands, ["user_id"], offset=model.offset)
    return ranked.select("user_id", "rank", F.col("cand_id").alias("game_id"), "rating", "prediction")


def recommend_for_new_accounts(model: FactorModel, catalog: DataFrame, ratings: DataFrame,
                               min_reviews: int = DEFAULT_MIN_REVIEWS, n: int = DEFAULT_TOP_N,
                               reg_param: float = DEFAULT_REG) -> DataFrame:
    """Top-n eligible games for accounts the model has never seen, from their own ratings.

    ``ratings`` has account_id, game_id and rating, one row per pair. Each
    account gets the vector that fits its ratings best with the game vectors as
    they are, so no account changes another's answer; accounts without a game the
    model knows have none. Output: account_id, rank, game_id, rating, prediction.
    """
    centred = ratings.select("account_id", "game_id", (F.col("rating") - F.lit(float(model.offset))).alias("rating"))
    vectors = solve_factors(centred, model.item_factors, "account_id", "game_id", model.rank, reg_param, model.item_count())
    own = ratings.select(F.col("account_id").alias("user_id"), "game_id", "rating")
    answers = recommend_eligible_for_all_users(replace(model, user_factors=vectors), catalog, own, min_reviews, n)
    return answers.withColumnRenamed("user_id", "account_id")


def recall_report(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """How much of each reviewer's exact top list an approximate one holds.

    Both have user_id and prediction. Equal predictions match whichever game
    holds them, each once. Output: user_id, exact_count, matched, recall.
    """
    counts = lambda rows, name: rows.groupBy("user_id", "prediction").agg(F.count(F.lit(1)).alias(name))
    both = counts(exact, "exact").join(counts(approximate, "approximate"), ["user_id", "prediction"], "left")
    matched = F.sum(F.least("exact", F.coalesce("approximate", F.lit(0))))
    return (both.groupBy("user_id").agg(F.sum("exact").alias("exact_count"), matched.alias("matched"))
            .withColumn("recall", F.col("matched") / F.col("exact_count")))


def _plain_queries(factors: DataFrame, key: str, k: int) -> DataFrame:
    return factors.select(F.col("id").alias(key), F.col("features").alias("_qvec"),
                          F.lit(k).alias("_n"), F.lit(None).cast("bigint").alias("_min_weight"),
                          F.lit(False).alias("_exclude"),
                          F.lit(None).cast("array<int>").alias("_rated_ids"),
                          F.lit(None).cast("array<double>").alias("_rated_vals"))


def _plain_candidates(factors: DataFrame) -> DataFrame:
    return factors.select("id", "features", F.lit(None).cast("bigint").alias("weight"))


def recommend_for_all_users(model: FactorModel, k: int = 10) -> DataFrame:
    """Top-k games by score for every reviewer the model knows; no filters."""
    ranked = rank_for_queries(_plain_queries(model.user_factors, "user_id", k),
                              _plain_candidates(model.item_factors), ["user_id"],
                              candidate_rows=model.item_count(), offset=model.offset)
    return ranked.select("user_id", "rank", F.col("cand_id").alias("game_id"), "prediction")


def recommend_for_user_subset(model: FactorModel, users: DataFrame, k: int = 10) -> DataFrame:
    """Top-k games for the distinct known reviewers in ``users`` (column user_id)."""
    wanted = model.user_factors.join(users.select(F.col("user_id").alias("id")), "id", "left_semi")
    ranked = rank_for_queries(_plain_queries(wanted, "user_id", k),
                              _plain_candidates(model.item_factors), ["user_id"],
                              candidate_rows=model.item_count(), offset=model.offset)
    return ranked.select("user_id", "rank", F.col("cand_id").alias("game_id"), "prediction")


def recommend_for_all_items(model: FactorModel, k: int = 10) -> DataFrame:
    """Top-k reviewers by score for every game the model knows."""
    return rank_over_partitions(model.user_factors, model.item_factors, k, "game_id", "user_id",
                                query_rows=model.item_count(), offset=model.offset)


def recommend_for_item_subset(model: FactorModel, items: DataFrame, k: int = 10) -> DataFrame:
    """Top-k reviewers for the distinct known games in ``items`` (column game_id)."""
    wanted = model.item_factors.join(items.select(F.col("game_id").alias("id")), "id", "left_semi")
    return rank_over_partitions(model.user_factors, wanted, k, "game_id", "user_id",
                                offset=model.offset)


def score_pairs(model: FactorModel, pairs: DataFrame, cold_start: str = "drop") -> DataFrame:
    """Append the model's prediction to each (user_id, game_id) pair."""
    return model.transform(pairs, cold_start=cold_start)
