"""CSV round trips, typed binding and feed line parsing."""

import datetime as dt

from helpers import raw_rows
from ludorank.sources.feed import parse_rating_lines, read_delimited_ratings
from ludorank.sources.reviews import (CLEAN_REVIEW_DDL, read_csv_typed, read_review_rows,
                                      read_reviews_typed, write_csv)


def test_csv_round_trip_keeps_text_nulls_and_empty(spark, scratch):
    # Made-up review rows exercising separators, quotes, spaces, newlines and scripts.
    rows = [("", 1, 1.0, "a,b", 0), (None, 2, 2.0, 'say "hi"', 1), ("  sp  ", 3, 3.0, "l1\nl2\tt", 2),
            ("Ωμέγα ✓ 日本", 4, 4.5, None, 3), ('"', 5, 5.0, "", 4), ("\\N", 6, 6.0, "null", 5)]
    df = spark.createDataFrame(rows, CLEAN_REVIEW_DDL)
    write_csv(df, f"{scratch}/csv")
    back = read_csv_typed(spark, f"{scratch}/csv", CLEAN_REVIEW_DDL)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_csv_write_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1, 1.0, "g", 0)], CLEAN_REVIEW_DDL)
    write_csv(df, f"{scratch}/csv")
    try:
        write_csv(df, f"{scratch}/csv")
        raise AssertionError("expected a failure")
    except Exception as e:
        assert "already exists" in str(e).lower() or "exists" in str(e).lower()
    write_csv(df, f"{scratch}/csv", overwrite=True)


def test_raw_csv_reads_every_column_as_text(spark, scratch):
    path = f"{scratch}/raw.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('row_num,user_name,rating,comment,game_id,game_name\n1,ann, 7 ,"long, but ""fun""",007,Go\n')
    row = read_review_rows(spark, path, fmt="csv").first()
    assert row.asDict() == {"row_num": "1", "user_name": "ann", "rating": " 7 ",
                            "comment": 'long, but "fun"', "game_id": "007", "game_name": "Go"}


def test_typed_binding_nulls_unparsable_fields(spark):
    raw = raw_rows(spark, [(" 12 ", "u", "7.5", "c", "+5", "g"), ("x", "u", "NaN", None, "2147483648", "g"),
                           ("3", None, "1e39", None, "-4", None)])
    got = {tuple(r) for r in read_reviews_typed(raw).collect()}
    assert got == {(12, "u", 7.5, "c", 5, "g"), (None, "u", None, None, None, "g"),
                   (3, None, None, None, -4, None)}


def test_feed_lines(spark):
    t = dt.datetime(2026, 3, 1)
    # Made-up feed deliveries, well formed and malformed.
    lines = ["1::2::7.5::1772324538", "1::2::10::0", "1,2,7,100", "1::2::7", "1::2::7::1::5",
             "x::2::7::100", "1::2::11::100", "", "1::2::7::100\r", "1::2::7::2026-03-01",
             " 1::2::7::100", "1::2:: 7::100", "2147483648::2::7::1"]
    feed = spark.createDataFrame([(i, t, s) for i, s in enumerate(lines)],
                                 "feed_seq bigint, received_at timestamp, line string")
    good, bad = parse_rating_lines(feed)
    assert sorted(r["feed_seq"] for r in good.collect()) == [0, 1]
    assert bad.count() == len(lines) - 2
    first = good.where("feed_seq = 0").first()
    assert (first["account_id"], first["game_id"], first["rating"]) == (1, 2, 7.5)
    assert first["event_time"] == dt.datetime(2026, 3, 1, 0, 22, 18)


def test_delimited_text_ratings(spark, scratch):
    path = f"{scratch}/ratings.dat"
    with open(path, "w") as f:
        f.write("1::10::4.5::100\n2::11::3::200\nbad::x::y::z\n")
    rows = read_delimited_ratings(spark, path).collect()
    assert [tuple(r) for r in rows[:2]] == [(1, 10, 4.5, 100), (2, 11, 3.0, 200)]
    assert rows[2]["user_id"] is None


def test_delay_bands_cover_negative_delays_and_empty_bands(spark):
    from ludorank.plans.feed_jobs import late_feed_report
    # Made-up ingested lines: one arrives before its event time, one 2 minutes
    # late, one exactly a day late.
    rows = [(1, "2026-03-01 00:00:00", "2026-03-01 00:00:05"),
            (2, "2026-03-01 00:02:30", "2026-03-01 00:00:00"),
            (3, "2026-03-02 00:00:00", "2026-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "feed_seq bigint, received_at string, event_time string") \
        .selectExpr("feed_seq", "to_timestamp(received_at) AS received_at",
                    "to_timestamp(event_time) AS event_time")
    got = {r["band"]: (r["lines"], r["max_delay_seconds"]) for r in late_feed_report(df).collect()}
    assert got == {"under_1m": (1, -5), "1m_to_1h": (1, 150), "1h_to_1d": (0, None), "over_1d": (1, 86400)}
