"""Dense frequency ids: StringIndexer order, computed without a single-task window."""

import random

from pyspark.sql import functions as F

from ludorank.operators.indexing import dense_rank_by, frequency_index


def test_frequency_then_code_point_order(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "Z", "c", "c"]], "k string")
    got = {r["k"]: r["idx"] for r in frequency_index(df, "k", "idx").collect()}
    assert got == {"c": 0, "Z": 1, "a": 2, "b": 3}


def test_matches_sorted_ranking_with_skew_and_many_partitions(spark):
    rng = random.Random(7)
    # One hot key holding a third of the rows, a long tail of rare ones.
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 2000)}" for _ in range(6000)] + ["Ärger", "émile", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    got = {r["k"]: r["idx"] for r in frequency_index(df, "k", "idx").collect()}
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    expected = sorted(counts, key=lambda k: (-counts[k], k.encode("utf-8")))
    assert got == {k: i for i, k in enumerate(expected)}


def test_dense_rank_is_gap_free_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 977).alias("v"), F.col("id").alias("t"))
    ranked = dense_rank_by(df, [F.asc("v"), F.desc("t")], "idx")
    first = {(r["v"], r["t"]): r["idx"] for r in ranked.collect()}
    second = {(r["v"], r["t"]): r["idx"] for r in ranked.collect()}
    assert first == second
    assert sorted(first.values()) == list(range(5000))
