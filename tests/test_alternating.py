"""Training by one pass over the ratings per round, against plain least squares on made-up ratings."""

import time

import numpy as np
from pyspark.sql import functions as F

from ludorank.operators import alternating, training

ROWS = [(u, g, float((u * g) % 7 + 1)) for u in range(9) for g in range(5, 12) if (u + g) % 3] + [(2, 5, 9.0), (2, 5, 1.0), (8, 40, 3.0)]


def _solve(rows, vectors, key, other, reg):
    out = {}
    for k in {r[key] for r in rows}:
        mine = [r for r in rows if r[key] == k]
        v, y = np.array([vectors[r[other]] for r in mine], dtype=float), np.array([r[2] for r in mine])
        out[k] = np.linalg.solve(v.T @ v + reg * len(mine) * np.eye(v.shape[1]), v.T @ y)
    return out


def test_a_round_solves_both_sides_without_the_fold_left_out(spark, monkeypatch):
    monkeypatch.setattr(alternating, "_SLICE", 2)
    monkeypatch.setattr(alternating, "_SUM_CELLS", 4 * alternating._width(3))  # two passes: four games, then the others
    monkeypatch.setattr(alternating, "_KEPT_CELLS", 0)
    triples = spark.createDataFrame(ROWS, "user_id int, game_id int, rating double")
    packed = alternating.pack_ratings(triples, "user_id", "game_id", "rating", 100, 3, F.when(F.col("game_id") == 40, 1).otherwise(F.col("user_id") % 2))
    start = alternating.start_vectors(len(packed.game_ids), 3, 1)
    games, fit = alternating.item_step(packed, start, 0.1, held=1)

    place = {int(g): i for i, g in enumerate(packed.game_ids)}
    trained = [r for r in ROWS if r[0] % 2 == 0 and r[1] != 40]
    users = _solve(trained, {g: start[i] for g, i in place.items()}, 0, 1, 0.1)
    want = _solve(trained, users, 1, 0, 0.1)
    assert all(np.allclose(games[place[g]], v, rtol=1e-3, atol=1e-4) for g, v in want.items())
    assert np.isnan(games[place[40]]).all()
    error = sum((r[2] - users[r[0]] @ start[place[r[1]]]) ** 2 for r in trained)
    assert np.isclose(fit.squared_error, error, rtol=1e-4) and fit.rows == len(trained)
    assert fit.held_rows == 1  # reviewers of the fold left out are unknown, but for the one who also rated game 40


def test_more_games_than_the_limit_train_the_same_kind_of_model(spark):
    triples = spark.createDataFrame(ROWS, "user_id int, game_id int, rating double")
    for limit in (3, 100):
        model = training.train_als(triples, rank=2, game_limit=limit)
        assert model.user_count() == 9 and model.item_count() == 8
        assert training.training_loss(model, triples)[1] < 2.5


def _shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
    return {name for f in files if (name := f.rsplit("/", 1)[-1]).startswith("shuffle_")}


def _shuffles_left(spark, before, expected=0):
    """Shuffles whose files are still there after some seconds, since Spark deletes them in the background."""
    end = time.monotonic() + 20
    while len(left := {f.split("_")[1] for f in _shuffle_files(spark) - before}) > expected and time.monotonic() < end:
        time.sleep(0.1)
    return len(left)


def test_rounds_leave_no_shuffle_files(spark):
    triples = spark.createDataFrame(ROWS, "user_id int, game_id int, rating double")
    packed = alternating.pack_ratings(triples, "user_id", "game_id", "rating", 100, 3)
    before, games = _shuffle_files(spark), alternating.start_vectors(len(packed.game_ids), 2, 1)
    for _ in range(3):
        games, _ = alternating.item_step(packed, games, 0.1)
    assert _shuffles_left(spark, before) == 0
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_packing_leaves_only_the_counts_of_games(spark, monkeypatch):
    monkeypatch.setattr(alternating, "_KEPT_CELLS", 0)
    triples, before = spark.createDataFrame(ROWS, "user_id int, game_id int, rating double"), _shuffle_files(spark)
    alternating.pack_ratings(triples, "user_id", "game_id", "rating", 100, 3)
    assert _shuffles_left(spark, before, 3) <= 3
