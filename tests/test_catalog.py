"""Catalog winners, name conflicts and reviewer table."""

from helpers import reviews_frame
from ludorank.operators.catalog import (eligible_games, item_catalog, item_name_conflicts,
                                        item_name_stats, user_table)


def test_most_reviewed_name_keeps_its_own_stats(spark):
    rv = reviews_frame(spark, [("u", 1, 8.0, "A", 0), ("v", 1, 6.0, "A", 1), ("w", 1, 1.0, "B", 2)])
    row = item_catalog(rv).first()
    assert (row["game_name"], row["review_count"], row["avg_rating"]) == ("A", 2, 7.0)


def test_ties_go_to_smaller_name_and_null_loses(spark):
    rv = reviews_frame(spark, [("u", 1, 5.0, "B", 0), ("u", 1, 5.0, "A", 0),
                               ("u", 2, 5.0, None, 0), ("u", 2, 5.0, "Z", 0),
                               ("u", 3, 5.0, None, 0), ("u", 0, 5.0, "zero", 0)])
    got = {r["game_id"]: r["game_name"] for r in item_catalog(rv).collect()}
    assert got == {1: "A", 2: "Z", 3: None}


def test_name_stats_keep_case_and_spaces_apart(spark):
    rv = reviews_frame(spark, [("u", 1, 5.0, "X", 0), ("u", 1, 7.0, "X ", 0), ("u", 1, 9.0, "x", 0)])
    assert item_name_stats(rv).count() == 3


def test_conflicts_mark_chosen_and_ties(spark):
    rv = reviews_frame(spark, [("u", 1, 5.0, "A", 0), ("u", 1, 5.0, "B", 0), ("u", 2, 5.0, "C", 0),
                               ("u", 2, 5.0, "C", 0), ("u", 2, 5.0, "D", 0), ("u", 3, 5.0, "E", 0)])
    got = {(r["game_id"], r["game_name"]): (r["chosen"], r["tied"])
           for r in item_name_conflicts(rv).collect()}
    assert got == {(1, "A"): (True, True), (1, "B"): (False, True),
                   (2, "C"): (True, False), (2, "D"): (False, False)}


def test_eligibility_boundary(spark):
    cat = spark.createDataFrame([(1, "a", 199, 5.0), (2, "b", 200, 5.0)],
                                "game_id int, game_name string, review_count bigint, avg_rating double")
    assert [r["game_id"] for r in eligible_games(cat, 200).collect()] == [2]


def test_user_table_counts_repeats(spark):
    rv = reviews_frame(spark, [("u", 1, 4.0, "A", 0), ("u", 1, 8.0, "A", 0), ("v", 1, 1.0, "A", 1)])
    got = {r["user_id"]: (r["review_count"], r["avg_rating"]) for r in user_table(rv).collect()}
    assert got == {0: (2, 6.0), 1: (1, 1.0)}


def test_distinct_reviewers_with_and_without_ids(spark):
    from ludorank.operators.catalog import user_name_list
    rv = reviews_frame(spark, [("u", 1, 4.0, "A", 0), ("u", 2, 8.0, "A", 0), ("U", 1, 1.0, "A", 1)])
    assert sorted(tuple(r) for r in user_name_list(rv).collect()) == [(0, "u"), (1, "U")]
    assert sorted(r["user_name"] for r in user_name_list(rv, with_id=False).collect()) == ["U", "u"]
