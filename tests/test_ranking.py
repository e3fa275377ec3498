"""Top-N ranking: kernels against brute force, candidates, scoring and cold start."""

import numpy as np
import pandas as pd
import pytest

from helpers import reviews_frame
from ludorank.operators import recommend as rec
from ludorank.operators.factors import FactorModel

FACTORS = "id int, features array<float>"


def _factors(spark, ids, rank, seed, levels=4):
    rng = np.random.default_rng(seed)
    # Few distinct values make many exactly tied scores.
    rows = [(int(i), [float(x) for x in rng.integers(0, levels, rank) / 4]) for i in ids]
    return spark.createDataFrame(rows, FACTORS), {i: np.array(v) for i, v in rows}


def _brute(qvecs, cvecs, weights, own, qopts, keep_n):
    out = []
    for q, (qv, n, min_w, excl) in qopts.items():
        cands = []
        for c, cv in cvecs.items():
            r = own.get((q, c), -1.0)
            if min_w is not None and weights[c] < min_w:
                continue
            if excl and r >= 0:
                continue
            cands.append((-float(np.float32(qv @ cv)), r, c))
        for rank, (s, r, c) in enumerate(sorted(cands)[:n], start=1):
            out.append((q, rank, c, r, -s))
    return sorted(out)


def _model(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], FACTORS)
    items = spark.createDataFrame([(10, [0.5, 0.0]), (11, [0.5, 0.0]), (12, [0.25, 1.0]),
                                   (13, [0.0, 0.0])], FACTORS)
    return FactorModel(users, items, 2)


def _catalog(spark):
    return spark.createDataFrame(
        [(10, "a", 300, 7.0), (11, "b", 250, 6.0), (12, "c", 200, 5.0), (13, "d", 199, 4.0)],
        "game_id int, game_name string, review_count bigint, avg_rating double")


def test_candidates_collapse_repeats_and_zero_counts_as_rated(spark):
    rv = reviews_frame(spark, [("u", 10, 4.0, "a", 0), ("u", 10, 8.0, "a", 0), ("u", 11, 0.0, "b", 0)])
    cat = _catalog(spark)
    got = {r["game_id"]: r["rating"] for r in rec.user_candidates(cat, rv, 0, "u").collect()}
    assert got == {10: 6.0, 11: 0.0, 12: -1.0}
    assert rec.user_candidates(cat, rv, 0, "u", collapse_repeats=False).where("game_id = 10").count() == 2
    assert {r["game_id"] for r in rec.unrated_candidates(cat, rv, 0).collect()} == {12}


def test_recommend_for_user_tie_break_and_cold_user(spark):
    rv = reviews_frame(spark, [("u", 10, 9.0, "a", 0)])
    got = rec.recommend_for_user(_model(spark), _catalog(spark), rv, 0, "u").collect()
    # Items 10 and 11 tie at 0.5; the unrated one (11, rating -1) comes first.
    assert [(r["rank"], r["game_id"], r["rating"]) for r in got] == [(1, 11, -1.0), (2, 10, 9.0), (3, 12, -1.0)]
    assert rec.recommend_for_user(_model(spark), _catalog(spark), rv, 7, "x").count() == 0
    excl = rec.recommend_for_user(_model(spark), _catalog(spark), rv, 0, "u", exclude_rated=True)
    assert [r["game_id"] for r in excl.collect()] == [11, 12]


def test_batch_serving_agrees_with_single_user_plan(spark):
    rv = reviews_frame(spark, [("u", 10, 9.0, "a", 0), ("v", 12, 3.0, "c", 1), ("v", 12, 5.0, "c", 1)])
    reqs = spark.createDataFrame([(1, 0, 2, 200, False), (2, 1, 20, 250, True), (3, 1, 20, 0, False)],
                                 "request_id bigint, user_id int, top_n int, min_reviews bigint, "
                                 "exclude_rated boolean")
    model, cat = _model(spark), _catalog(spark)
    batch = {(r["request_id"], r["rank"]): (r["game_id"], r["rating"], r["prediction"])
             for r in rec.recommend_for_requests(model, cat, rv, reqs).collect()}
    for req in reqs.collect():
        single = rec.recommend_for_user(model, cat, rv, req["user_id"], None, req["min_reviews"],
                                        req["top_n"], req["exclude_rated"]).collect()
        for r in single:
            assert batch.pop((req["request_id"], r["rank"])) == (r["game_id"], r["rating"], r["prediction"])
    assert batch == {}


def test_score_pairs_cold_start_rules(spark):
    pairs = spark.createDataFrame([(0, 10), (5, 10), (0, 99)], "user_id int, game_id int")
    model = _model(spark)
    assert rec.score_pairs(model, pairs, "drop").count() == 1
    nan = {(r["user_id"], r["game_id"]): r["prediction"] for r in rec.score_pairs(model, pairs, "nan").collect()}
    assert nan[(0, 10)] == 0.5 and np.isnan(nan[(5, 10)]) and np.isnan(nan[(0, 99)])


def test_cards_round_exact_value_half_away(spark):
    df = spark.createDataFrame([(1, "g", 3, 2.675, 0.125), (2, "h", 1, 7.375, -0.125)],
                               "rank int, game_name string, review_count bigint, avg_rating double, "
                               "prediction double")
    got = [(r["avg_rating_2dp"], r["prediction_2dp"]) for r in rec.recommendation_cards(df).orderBy("rank").collect()]
    # 2.675 is stored just below the half; 0.125 and 7.375 are exact halves.
    assert got == [(2.67, 0.13), (7.38, -0.13)]


def test_pruned_search_keeps_exact_scores(spark):
    from ludorank.operators.approx_search import approx_recommend_for_all_users
    users, _ = _factors(spark, range(500), 4, 8, levels=7)
    items, _ = _factors(spark, range(1000, 1400), 4, 9, levels=7)
    model = FactorModel(users, items, 4)
    exact = rec.recommend_for_all_users(model, 10).collect()
    approx = approx_recommend_for_all_users(model, 10).collect()
    key = sorted((r["user_id"], r["rank"], r["prediction"]) for r in exact)
    assert sorted((r["user_id"], r["rank"], r["prediction"]) for r in approx) == key


def test_offset_shifts_every_prediction_and_keeps_order(spark):
    from dataclasses import replace
    base = _model(spark)
    shifted = replace(base, offset=2.5, _sizes={})
    rv = reviews_frame(spark, [("u", 10, 9.0, "a", 0)])
    reqs = spark.createDataFrame([(1, 0, 3, 0, False), (2, 1, 3, 0, False)],
                                 "request_id bigint, user_id int, top_n int, min_reviews bigint, "
                                 "exclude_rated boolean")
    a = {(r["request_id"], r["rank"]): (r["game_id"], r["prediction"])
         for r in rec.recommend_for_requests(base, _catalog(spark), rv, reqs).collect()}
    b = {(r["request_id"], r["rank"]): (r["game_id"], r["prediction"])
         for r in rec.recommend_for_requests(shifted, _catalog(spark), rv, reqs).collect()}
    assert a.keys() == b.keys()
    assert all(a[k][0] == b[k][0] and abs(a[k][1] + 2.5 - b[k][1]) < 1e-6 for k in a)
    single = rec.recommend_for_user(shifted, _catalog(spark), rv, 0, "u", min_reviews=0, n=3).collect()
    assert [(r["game_id"], r["prediction"]) for r in single] == [b[(1, i)] for i in (1, 2, 3)]
    items = {(r["game_id"], r["rank"]): r["prediction"]
             for r in rec.recommend_for_all_items(shifted, 2).collect()}
    pairs = spark.createDataFrame([(u, g) for u in (0, 1) for g in (10, 11, 12, 13)], "user_id int, game_id int")
    scored = {(r["user_id"], r["game_id"]): r["prediction"] for r in shifted.transform(pairs).collect()}
    for g in (10, 11, 12, 13):
        assert items[(g, 1)] == max(scored[(u, g)] for u in (0, 1))


def test_cold_start_rule_can_be_switched(spark):
    model = _model(spark)
    pairs = spark.createDataFrame([(9, 10)], "user_id int, game_id int")
    assert model.transform(pairs).count() == 0
    kept = model.with_cold_start("nan").transform(pairs).first()
    assert np.isnan(kept["prediction"])
    with pytest.raises(ValueError):
        model.with_cold_start("zero")
