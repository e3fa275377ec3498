"""CSV files with line breaks in fields are split over tasks and read by header name."""

import random

import pytest

from ludorank.sources.csv_records import csv_records, read_csv_by_name


def write(path, rows, header=("a", "b", "c"), end="\n", start=""):
    """Null as an unquoted empty field, the empty text as a quoted one, and quotes where they are needed."""
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or set(v) & set(',"\n\r') else v
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(start + "".join(",".join(map(field, r)) + end for r in [header, *rows]))


@pytest.fixture()
def small_blocks(spark):
    """Files are cut into blocks of a few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_records_that_cross_blocks_are_whole(spark, scratch, small_blocks):
    """Made-up fields with every kind of quoting; some records are longer than several blocks."""
    draw = random.Random(6)
    field = lambda: draw.choice([None, "", "x", " y ", 'say "hi"', '"', "a,b", "line\nbreak", "\n", "é日本", "cr\rhere", "long\n" * draw.randrange(200)])
    rows = [(str(i), field(), field()) for i in range(400)]
    write(f"{scratch}/one.csv", rows)
    assert spark.read.text(f"{scratch}/one.csv").rdd.getNumPartitions() > 20
    got = read_csv_by_name(spark, f"{scratch}/one.csv", {"id": "a", "second": "b", "third": "c"})
    assert got.columns == ["id", "second", "third"]
    assert sorted(map(tuple, got.collect()), key=lambda r: int(r[0])) == rows
    assert csv_records(spark, f"{scratch}/one.csv").where("header").count() == 1


def test_each_file_has_its_own_column_order(spark, scratch):
    write(f"{scratch}/1.csv", [("1", "2", "3")])
    write(f"{scratch}/2.csv", [("30", None, "10", "more")], header=("c", "b", "a", "d"), end="\r\n", start="\ufeff")
    write(f"{scratch}/3.csv", [])
    got = read_csv_by_name(spark, scratch, {"a": "a", "c": "c"})
    assert sorted(map(tuple, got.collect())) == [("1", "3"), ("10", "30")]


def test_unknown_headers_are_an_error(spark, scratch):
    write(f"{scratch}/1.csv", [("1", "2", "3")])
    with pytest.raises(ValueError, match="user"):
        read_csv_by_name(spark, scratch, {"a": "user"})


def test_short_records_and_empty_lines(spark, scratch):
    with open(f"{scratch}/1.csv", "w") as f:
        f.write('a,b\n1\n\n"",2\n3,4,5\n6,"never closed\n')
    got = read_csv_by_name(spark, f"{scratch}/1.csv", {"a": "a", "b": "b"})
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows[:3] == [("", "2"), ("1", None), ("3", "4")] and rows[3][0] == "6"
