"""Profiling aggregates and their laws."""

from helpers import raw_rows, reviews_frame
from ludorank.operators.profiling import (activity_histogram, cumulative_activity, dataset_counts,
                                          first_reviews_by_name, most_active_users, null_counts,
                                          rating_summary, repeated_pairs_report, user_activity)


def _by_counts(spark, counts):
    rows = []
    for u, n in enumerate(counts):
        rows += [(f"user{u}", g, 5.0, "g", u) for g in range(n)]
    return reviews_frame(spark, rows)


def test_cumulative_example(spark):
    act = user_activity(_by_counts(spark, [1, 1, 2, 4]))
    got = sorted((r["rating_count"], r["running_ratings"], r["running_pct"])
                 for r in cumulative_activity(act).collect())
    assert got == [(1, 2, 25.0), (1, 2, 25.0), (2, 4, 50.0), (4, 8, 100.0)]


def test_histogram_laws(spark):
    counts = [1, 1, 2, 4, 4, 4, 9]
    hist = activity_histogram(user_activity(_by_counts(spark, counts))).collect()
    assert sum(r["users"] for r in hist) == len(counts)
    assert sum(r["total_ratings"] for r in hist) == sum(counts)


def test_activity_rank_is_gap_free_busiest_first(spark):
    act = user_activity(_by_counts(spark, [3, 1, 3, 2])).orderBy("rank").collect()
    assert [r["rank"] for r in act] == [1, 2, 3, 4]
    assert [r["user_name"] for r in act] == ["user0", "user2", "user3", "user1"]


def test_summary_null_stddev_for_one_row(spark):
    r = rating_summary(reviews_frame(spark, [("u", 1, 7.0, "g", 0)])).first()
    assert (r["rating_count"], r["mean"], r["stddev"]) == (1, 7.0, None)


def test_null_and_empty_counts(spark):
    raw = raw_rows(spark, [("1", None, "", None, " ", "g"), ("2", "", "5", "", "1", None)])
    got = {r["column_name"]: (r["null_count"], r["empty_count"], r["rows"])
           for r in null_counts(raw).collect()}
    assert got["user_name"] == (1, 1, 2)
    assert got["game_id"] == (0, 0, 2)
    assert got["comment"] == (1, 1, 2)


def test_counts_and_repeats(spark):
    rv = reviews_frame(spark, [("u", 1, 4.0, "g", 0), ("u", 1, 8.0, "g", 0), ("u", 1, 8.0, "g", 0),
                               ("v", 2, 1.0, "g", 1)])
    c = dataset_counts(rv).first().asDict()
    assert c == {"reviews": 4, "users": 2, "games": 2, "pairs": 2, "repeated_reviews": 2}
    rep = repeated_pairs_report(rv).collect()
    assert [(r["times"], r["distinct_ratings"], r["min_rating"], r["max_rating"]) for r in rep] == \
        [(3, 2, 4.0, 8.0)]


def test_top_lists(spark):
    rv = _by_counts(spark, [2, 5, 5, 1])
    top = most_active_users(rv, n=2).collect()
    assert [(r["rank"], r["user_id"], r["review_count"]) for r in top] == [(1, 1, 5), (2, 2, 5)]
    first = first_reviews_by_name(reviews_frame(spark, [("b", 1, 1.0, "g", 0), ("B", 2, 1.0, None, 1),
                                                        ("a", 3, 1.0, "g", 2)]), n=2).collect()
    assert [r["user_name"] for r in first] == ["B", "a"]
