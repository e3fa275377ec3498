"""Group recommendations against brute force, on made-up vectors, groups and reviews."""

import numpy as np
import pytest

from ludorank.operators import groups
from ludorank.operators.factors import FactorModel


@pytest.mark.parametrize("unit", [(8192, 1024), (7, 5)])
def test_groups_get_what_their_least_pleased_member_likes_best(spark, monkeypatch, unit):
    monkeypatch.setattr(groups, "UNIT_MEMBERS", unit[0])
    monkeypatch.setattr(groups, "UNIT_GAMES", unit[1])
    draw = np.random.default_rng(8)
    users, games = ({i: draw.integers(0, 4, 2) for i in range(k)} for k in (40, 30))
    factors = lambda rows: spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()], "id int, features array<float>")
    model = FactorModel(factors(users), factors(games), 2, offset=0.5)
    reviews = [(int(u), int(g)) for u, g in zip(draw.integers(0, 40, 400), draw.integers(0, 30, 400))]
    teams = {1: [3], 2: [3, 4], 3: [3, 4], 4: list(range(30)), 5: [900, 5], 6: [900]}
    rows = [(t, u) for t, of in teams.items() for u in of] + [(2, 4)]
    catalog = spark.createDataFrame([(g, 100 + g) for g in range(1, 30)], "game_id int, review_count bigint")
    got = groups.recommend_for_groups(model, catalog, spark.createDataFrame(reviews, "user_id int, game_id int"),
                                      spark.createDataFrame(rows, "group_id bigint, user_id int"), min_reviews=105, n=6).collect()
    want = []
    for team, of in teams.items():
        score = lambda g: min((float(users[u] @ games[g]) + 0.5 for u in of if u in users), default=None)
        rated = lambda g: len({u for u, h in reviews if h == g and u in of})
        if any(u in users for u in of):
            best = sorted((-score(g), rated(g), g) for g in range(5, 30))[:6]
            want += [(team, k, g, len(of), r, -s) for k, (s, r, g) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_no_groups_or_no_games(spark):
    none = spark.createDataFrame([], "id int, features array<float>")
    members = spark.createDataFrame([(1, 1)], "group_id bigint, user_id int")
    catalog = spark.createDataFrame([], "game_id int, review_count bigint")
    reviews = spark.createDataFrame([(1, 1)], "user_id int, game_id int")
    for of in (members, members.limit(0)):
        assert groups.recommend_for_groups(FactorModel(none, none, 2), catalog, reviews, of).isEmpty()
