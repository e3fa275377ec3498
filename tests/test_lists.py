"""Lists for new accounts, similar games, and how good lists are, against brute force. Vectors and ratings are made up."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from ludorank.operators.factors import FactorModel
from ludorank.operators.recommend import recall_report, recommend_for_new_accounts
from ludorank.operators.similar import similar_games, similar_items
from ludorank.operators.training import solve_factors, train_als
from ludorank.plans import model_jobs
from ludorank.plans.store import open_store

FACTORS = "id int, features array<float>"


def factors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()], FACTORS)


@pytest.mark.parametrize("block_rows", [2048, 17])
def test_similar_items_equal_brute_force(spark, block_rows):
    draw = np.random.default_rng(3)
    rows = {i: draw.integers(-3, 4, 3) for i in range(120)} | {500: np.zeros(3), 501: np.zeros(3)}
    got = defaultdict(list)
    for r in similar_items(factors(spark, rows), 5, block_rows).orderBy("id", "rank").collect():
        got[r["id"]].append((r["similar_id"], r["similarity"]))
    size = {i: np.linalg.norm(v) for i, v in rows.items()}
    for i, v in rows.items():
        cosine = {j: v @ w / (size[i] * size[j]) if size[i] and size[j] else 0.0 for j, w in rows.items() if j != i}
        assert np.allclose([s for _, s in got[i]], sorted(cosine.values(), reverse=True)[:5])
        assert all(math.isclose(cosine[j], s, abs_tol=1e-9) for j, s in got[i]) and len({j for j, _ in got[i]}) == 5
    both = {(i, j): s for i, near in got.items() for j, s in near}
    assert all(both[j, i] == s for (i, j), s in both.items() if (j, i) in both)


def test_similar_games_are_catalog_games(spark):
    catalog = spark.createDataFrame([(1,), (2,)], "game_id int")
    got = similar_games(factors(spark, {0: [1, 1], 1: [1, 0], 2: [1, 1], 3: [1, 0]}), catalog).collect()
    assert sorted((r["game_id"], r["rank"], r["similar_game_id"], r["features"]) for r in got) == [(1, 1, 2, [1.0, 0.0]), (2, 1, 1, [1.0, 1.0])]
    assert similar_games(factors(spark, {1: [1, 0]}), catalog).isEmpty()


def test_new_accounts_are_fitted_alone(spark):
    draw = np.random.default_rng(5)
    items = {g: draw.random(3).round(3) for g in range(30)}
    ratings = [(a, int(g), float(draw.integers(1, 11))) for a in (7, 8, 9) for g in draw.choice(40, 12, replace=False)] + [(10, 99, 5.0)]
    model = FactorModel(factors(spark, {0: [0, 0, 0]}), factors(spark, items), 3)
    catalog = spark.createDataFrame([(g, f"g{g}", 10 * g, 5.0) for g in range(1, 30)], "game_id int, game_name string, review_count bigint, avg_rating double")
    table = lambda rows: spark.createDataFrame(rows, "account_id int, game_id int, rating double")
    answer = lambda rows: {(r["account_id"], r["rank"]): r for r in recommend_for_new_accounts(model, catalog, table(rows), 100, 4).collect()}
    got = answer(ratings)
    assert sorted(got) == [(a, rank) for a in (7, 8, 9) for rank in range(1, 5)]
    for account in (7, 8, 9):
        own = {g: r for a, g, r in ratings if a == account}
        V, r = np.array([items[g] for g in own if g in items]), np.array([r for g, r in own.items() if g in items])
        u = np.linalg.solve(V.T @ V + 0.1 * len(r) * np.eye(3), V.T @ r)
        best = sorted(((-(items[g] @ u), g) for g in range(10, 30)))[:4]
        assert [got[account, k]["game_id"] for k in range(1, 5)] == [g for _, g in best]
        assert all(math.isclose(got[account, k]["prediction"], -p, rel_tol=1e-4) for k, (p, _) in enumerate(best, 1))
        assert all(got[account, k]["rating"] == own.get(got[account, k]["game_id"], -1.0) for k in range(1, 5))
    assert answer([r for r in ratings if r[0] != 8]) == {k: v for k, v in got.items() if k[0] != 8}


def test_recall_counts_equal_scores_once(spark):
    lists = lambda rows: spark.createDataFrame(rows, "user_id int, prediction float")
    exact = lists([(1, 5.0), (1, 5.0), (1, 4.0), (2, 1.0)])
    got = recall_report(exact, lists([(1, 5.0), (1, 3.0), (1, 3.0), (3, 1.0)])).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, 3, 1, 1 / 3), (2, 1, 0, 0.0)]


def test_tuned_model_is_opened_for_scoring(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    store = open_store(spark, data_dir)
    if not store.has_tuned_model:
        store.keep_tuned(store.model())
    monkeypatch.setattr(model_jobs, "tune_model", None)
    got = model_jobs.score_pairs_with_tuned_model_job(spark, data_dir)
    assert got.columns == ["pair_id", "batch_id", "user_id", "game_id", "rating", "prediction"]
    assert got.count() == got.select("pair_id").distinct().count() > 0


def test_centred_vectors_fit_the_centred_ratings(spark, data_root):
    store = open_store(spark, f"{data_root}/sf0.001")
    model = store.model(center=True)
    mean = store.reviews.agg(F.avg("rating")).first()[0]
    assert math.isclose(model.offset, mean)
    centred = store.reviews.select("user_id", "game_id", (F.col("rating") - mean).alias("rating"))
    best = {r["id"]: np.array(r["features"]) for r in solve_factors(centred, model.item_factors, "user_id", "game_id", model.rank).collect()}
    for r in model.user_factors.collect():
        assert np.linalg.norm(best[r["id"]] - r["features"]) <= 1e-3 * max(np.linalg.norm(best[r["id"]]), 1e-3)
