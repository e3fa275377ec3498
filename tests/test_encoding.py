"""Row ids and JSON records: exact round trips."""

import json

from helpers import raw_rows
from ludorank.functions.formatting import json_record
from ludorank.operators.cleaning import number_rows


def test_row_ids_unique_and_rows_unchanged(spark):
    rows = [(str(i % 7), "u", "5", None, "1", "g") for i in range(500)] + [("1", None, None, None, None, None)] * 3
    raw = raw_rows(spark, rows).repartition(6)
    numbered = number_rows(raw).collect()
    assert len({r["row_id"] for r in numbered}) == len(rows)
    assert sorted((tuple(r)[1:] for r in numbered), key=repr) == sorted(rows, key=repr)


def test_json_records_parse_back_and_omit_nulls(spark):
    # Made-up reviewer rows with non-Latin names, quotes and a missing mean.
    rows = [(0, "Łukasz \"quoted\" 日本", 3, 7.25), (1, None, 1, None), (2, "tab\there", 2, 1e-7)]
    df = spark.createDataFrame(rows, "user_id int, user_name string, review_count bigint, avg_rating double")
    out = df.select("user_id", json_record("user_id", "user_name", "review_count", "avg_rating").alias("json"))
    for r in out.collect():
        parsed = json.loads(r["json"])
        want = dict(zip(["user_id", "user_name", "review_count", "avg_rating"], rows[r["user_id"]]))
        assert parsed == {k: v for k, v in want.items() if v is not None}
        assert isinstance(parsed["review_count"], int)
