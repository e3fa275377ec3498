"""Cleaning rules, the cleaning report and the quarantine, on small built rows."""

from pyspark.sql import functions as F

from helpers import raw_rows
from ludorank.operators.cleaning import (clean_reviews, cleaning_report, quarantine_rejected,
                                         validate_training_rows)


def _ids(spark, values):
    rows = [(str(i), "u", "5", None, v, "g") for i, v in enumerate(values)]
    return [r["game_id"] for r in clean_reviews(raw_rows(spark, rows)).collect()]


def _ratings(spark, values):
    rows = [(str(i), "u", v, None, "1", "g") for i, v in enumerate(values)]
    return [r["rating"] for r in clean_reviews(raw_rows(spark, rows)).collect()]


def test_game_ids_kept(spark):
    assert sorted(_ids(spark, ["13", "007", "0", "2147483647"])) == [0, 7, 13, 2147483647]


def test_game_ids_rejected(spark):
    bad = ["-5", "+5", "13.0", "1e1", "12e3", "2147483648", " 13", "13 ", "", None, "abc", "123.5"]
    assert _ids(spark, bad) == []


def test_ratings_kept(spark):
    assert sorted(_ratings(spark, ["0", "10", "7.5", "1e1", " 7 ", "+6", "7.83333"])) == \
        [0.0, 6.0, 7.0, 7.5, 7.83333, 10.0, 10.0]


def test_ratings_rejected(spark):
    bad = ["-0.5", "10.5", "NaN", "Infinity", "n/a", "", "7,5", "8/10", "seven", "-", None, "1e400"]
    assert _ratings(spark, bad) == []


def test_null_user_rejected_empty_user_kept(spark):
    raw = raw_rows(spark, [("1", None, "5", None, "1", "g"), ("2", "", "5", None, "1", "g")])
    assert [r["user_name"] for r in clean_reviews(raw).collect()] == [""]


def test_report_counts_each_rule_and_rows_once(spark):
    raw = raw_rows(spark, [
        ("1", None, "n/a", None, "abc", "g"),   # fails all three rules
        ("2", "a", "5", None, "-5", "g"),       # bad id
        ("3", "a", "11", None, "1", "g"),       # bad rating
        ("4", "a", "5", None, "1", "g"),        # kept
        ("4", "a", "5", None, "1", "g"),        # repeated row, kept again
    ])
    r = cleaning_report(raw).first().asDict()
    assert r == {"rows_read": 5, "rows_kept": 2, "rows_rejected": 3,
                 "null_user": 1, "bad_game_id": 2, "bad_rating": 2}


def test_quarantine_lists_reasons_in_order_and_covers_input(spark):
    raw = raw_rows(spark, [("1", None, "n/a", "x", "abc", "g"), ("2", "a", "5", None, "1", "g")])
    q = quarantine_rejected(raw).collect()
    assert len(q) == 1 and q[0]["reasons"] == ["null_user", "bad_game_id", "bad_rating"]
    assert q[0]["comment"] == "x"
    assert clean_reviews(raw).count() + len(q) == raw.count()


def test_validate_training_rows_drops_unusable(spark):
    df = spark.createDataFrame([(1, 2, 5.0), (None, 2, 5.0), (1, None, 5.0), (1, 2, None),
                                (1, 2, 11.0), (1, 2, float("nan"))],
                               "user_id int, game_id int, rating double")
    assert validate_training_rows(df).count() == 1


def test_cleaning_matches_sql_on_odd_rows(spark, data_root):
    from helpers import assert_same_rows, duck
    from ludorank.plans.review_jobs import CLEANING_REPORT_SQL, QUARANTINE_SQL
    from ludorank.sources.reviews import read_review_rows
    d = f"{data_root}/odd"
    raw = read_review_rows(spark, f"{d}/review_rows.parquet")
    con = duck(d)
    assert_same_rows(cleaning_report(raw).toPandas(), con.execute(CLEANING_REPORT_SQL).df())
    got = quarantine_rejected(raw).withColumn("reasons", F.col("reasons")).toPandas()
    assert_same_rows(got, con.execute(QUARANTINE_SQL).df())


def test_a_rating_is_tested_once_to_keep_its_row(spark):
    rows = raw_rows(spark, [("1", "ann", " 7.5 ", None, "10", "a"), ("2", "ann", "1e999", None, "10", "a"), ("3", "ann", "NaN", None, "10", "a")])
    kept = clean_reviews(rows)
    assert [r["rating"] for r in kept.collect()] == [7.5]
    plan = kept._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert [line.count("RLIKE(trim(rating") for line in plan if "Filter" in line] == [1]
