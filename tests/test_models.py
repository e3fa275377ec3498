"""Training, evaluation and model persistence, checked by the properties a fit must have."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ludorank.operators.factors import FactorModel
from ludorank.operators.training import convergence_trace, solve_factors, train_als
from ludorank.plans.store import open_store


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return open_store(spark, f"{data_root}/sf0.001").reviews


def test_user_vectors_solve_their_normal_equations(spark, reviews):
    triples = reviews.select("user_id", "game_id", "rating")
    model = train_als(triples, num_blocks=2)
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.item_factors.collect()}
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.user_factors.collect()}
    by_user = {}
    for r in triples.collect():
        by_user.setdefault(r["user_id"], []).append((r["game_id"], r["rating"]))
    worst = 0.0
    for u, rows in by_user.items():
        V = np.stack([items[g] for g, _ in rows])
        r = np.array([x for _, x in rows])
        A = V.T @ V + 0.1 * len(rows) * np.eye(V.shape[1])
        x = np.linalg.solve(A, V.T @ r)
        worst = max(worst, np.linalg.norm(users[u] - x) / max(np.linalg.norm(x), 1e-9))
    assert worst < 1e-3
    pred = model.transform(triples).agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    mean = triples.agg(F.avg("rating")).first()[0]
    base = triples.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert pred < base


def test_solve_factors_matches_numpy(spark):
    fixed = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 2.0]), (3, [1.0, 1.0])],
                                  "id int, features array<float>")
    ratings = spark.createDataFrame([(7, 1, 4.0), (7, 2, 3.0), (7, 3, 5.0), (7, 3, 1.0), (8, 2, 2.0)],
                                    "user_id int, game_id int, rating double")
    got = {r["id"]: np.array(r["features"]) for r in solve_factors(ratings, fixed, "user_id", "game_id", 2).collect()}
    V = np.array([[1.0, 0.0], [0.5, 2.0], [1.0, 1.0], [1.0, 1.0]])
    r = np.array([4.0, 3.0, 5.0, 1.0])
    want = np.linalg.solve(V.T @ V + 0.1 * 4 * np.eye(2), V.T @ r)
    assert np.allclose(got[7], want, rtol=1e-5)


def test_loss_never_increases(spark, reviews):
    trace = convergence_trace(reviews.select("user_id", "game_id", "rating"), rounds=4,
                              num_blocks=2).orderBy("round").collect()
    losses = [r["loss"] for r in trace]
    assert all(b <= a * (1 + 1e-6) for a, b in zip(losses, losses[1:]))


def test_save_refuses_existing_folder_and_reload_scores_same(spark, scratch):
    users = spark.createDataFrame([(0, [0.5, 0.25])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [2.0, 4.0])], "id int, features array<float>")
    model = FactorModel(users, items, 2, cold_start="nan")
    path = f"{scratch}/model"
    model.save(path)
    with pytest.raises(FileExistsError):
        model.save(path)
    back = FactorModel.load(spark, path)
    assert back.cold_start == "nan" and back.rank == 2
    pairs = spark.createDataFrame([(0, 1)], "user_id int, game_id int")
    assert back.transform(pairs).first()["prediction"] == 2.0
