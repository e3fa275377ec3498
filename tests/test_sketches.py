"""Approximate statistics against exact answers."""

import random

from pyspark.sql import functions as F

from ludorank.operators.sketches import approx_dataset_counts, approx_rating_quartiles, heavy_hitters


def _skewed(spark, n=60_000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        g = 1 if r < 0.3 else (2 if r < 0.32 else rng.randint(3, 5000))
        rows.append((rng.randint(0, 3000), g, float(rng.randint(0, 40)) / 4))
    return spark.createDataFrame(rows, "user_id int, game_id int, rating double").repartition(9)


def test_heavy_hitters_bounds(spark):
    df = _skewed(spark)
    n = df.count()
    exact = {r["game_id"]: r["c"] for r in df.groupBy("game_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["game_id"]: r["est_count"] for r in heavy_hitters(df, "game_id", min_share=0.01).collect()}
    for g, c in exact.items():
        if c > 0.01 * n:
            assert g in got
    for g, est in got.items():
        assert exact[g] <= est <= exact[g] + n / 200
        assert exact[g] > 0.005 * n


def test_distinct_estimates_within_five_percent(spark):
    df = _skewed(spark)
    got = approx_dataset_counts(df).first()
    exact = df.agg(F.count_distinct("user_id"), F.count_distinct("game_id"),
                   F.count_distinct("user_id", "game_id")).first()
    for est, ex in zip([got["users"], got["games"], got["pairs"]], exact):
        assert abs(est - ex) <= 0.05 * ex


def test_quartiles_rank_within_one_percent(spark):
    df = _skewed(spark)
    q = {r["game_id"]: r for r in approx_rating_quartiles(df).where("game_id = 1").collect()}[1]
    vals = sorted(r["rating"] for r in df.where("game_id = 1").collect())
    n = len(vals)
    assert q["ratings"] == n
    for name, share in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        lo = sum(1 for v in vals if v < q[name])
        hi = sum(1 for v in vals if v <= q[name])
        target = share * n
        slack = max(1, 0.01 * n)
        assert lo - slack <= target <= hi + slack
