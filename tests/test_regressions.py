"""Inputs that once gave wrong results: late requests, line breaks in numbers, huge times, letters that expand."""

import datetime as dt

import pytest

from ludorank.functions.parsing import parse_rating, parse_unsigned_int
from ludorank.operators.cleaning import drop_incomplete
from ludorank.operators.profiling import weekly_rating_drift
from ludorank.plans.store import open_store
from ludorank.sources.feed import parse_rating_lines

FEED = "feed_seq bigint, received_at timestamp, line string"
NOW = dt.datetime(2026, 4, 10)


@pytest.mark.parametrize("text", ["13\n", "13\r", "7\n", "7\r\n"])
def test_a_final_line_break_is_no_number(spark, text):
    row = spark.createDataFrame([(text,)], "s string").select(parse_unsigned_int("s"), parse_rating("s")).first()
    assert list(row) == [None, None]


def test_huge_epochs_are_set_aside(spark):
    lines = ["1::2::3.5::1775000000", "1::2::3.5::99999999999999999", "1::2::3.5::253402300800"]
    good, bad = parse_rating_lines(spark.createDataFrame([(i, NOW, x) for i, x in enumerate(lines)], FEED))
    assert [r.feed_seq for r in good.collect()] == [0]
    assert sorted(r.feed_seq for r in bad.collect()) == [1, 2]


def test_replaced_input_is_read_anew(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/review_rows.parquet")
    rows.limit(100).write.parquet(f"{scratch}/review_rows.parquet")
    before = open_store(spark, scratch).reviews.count()
    assert open_store(spark, scratch) is open_store(spark, scratch)
    rows.write.mode("append").parquet(f"{scratch}/review_rows.parquet")
    assert open_store(spark, scratch).reviews.count() > before


def test_drop_incomplete(spark):
    rows = [("a", 1, 5.0), (None, 1, 5.0), ("a", None, 5.0), ("a", 1, None)]
    df = spark.createDataFrame(rows, "user_name string, game_id int, rating double")
    assert drop_incomplete(df, df.columns).count() == 1


def test_weekly_drift_skips_gaps_and_crosses_the_year(spark):
    days = ["2026-12-27", "2026-12-28", "2027-01-03", "2027-01-04", "2027-01-18"]
    rows = [(1, dt.datetime.fromisoformat(d + "T23:59:59+00:00"), float(k)) for k, d in enumerate(days)]
    df = spark.createDataFrame(rows, "game_id int, event_time timestamp, rating double")
    got = {str(r.week_start): (r.ratings, r.mean_rating, r.change) for r in weekly_rating_drift(df).collect()}
    assert got == {"2026-12-21": (1, 0.0, None), "2026-12-28": (2, 1.5, 1.5), "2027-01-04": (1, 3.0, 1.5), "2027-01-18": (1, 4.0, None)}
