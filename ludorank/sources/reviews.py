"""Raw review exports: reading them as text, binding a typed schema, CSV round trips.

A raw review export has six columns, every one text as read from the file:
row_num, user_name, rating, comment, game_id, game_name. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ludorank.functions.parsing import parse_decimal, parse_signed_integral
from ludorank.session import input_version, join_path, path_exists, scratch_path
from ludorank.sources.csv_records import read_csv_by_name
from ludorank.sources.tables import table_path

RAW_REVIEW_COLUMNS = ["row_num", "user_name", "rating", "comment", "game_id", "game_name"]
RAW_REVIEW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_REVIEW_COLUMNS])

CLEAN_REVIEW_DDL = "user_name string, game_id int, rating double, game_name string, user_id int"

# Null is written as U+FFFF, a Unicode noncharacter that interchanged text
# does not carry. With the default null token (the empty string) a quoted
# empty field would read back as null, so empty strings and nulls could not
# both survive a round trip.
CSV_NULL_TOKEN = "\uffff"
# CSV settings that survive free text: doubled quotes inside quoted fields,
# outer spaces kept, empty strings written as a quoted "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_TOKEN,
}


def _csv_options(multi_line: bool) -> dict[str, str]:
    opts = dict(CSV_OPTIONS)
    opts["multiLine"] = "true" if multi_line else "false"
    return opts


def read_review_rows(spark: SparkSession, path: str, fmt: str = "parquet",
                     names: dict[str, str] | None = None) -> DataFrame:
    """Read a raw review export with every column as text.

    ``fmt`` is 'parquet' or 'csv'. CSV columns are found by their header names,
    in any order; ``names`` gives those that differ from the six column names,
    and a file without one of them is an error. Text may hold line breaks.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_REVIEW_COLUMNS])
    if fmt == "csv":
        return read_csv_by_name(spark, path, {c: (names or {}).get(c, c) for c in RAW_REVIEW_COLUMNS})
    raise ValueError(f"unknown format {fmt!r}")


def find_review_rows(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Path and format of a data folder's review export: review_rows.parquet, or else review_rows.csv."""
    parquet = table_path(data_dir, "review_rows")
    return (parquet, "parquet") if path_exists(spark, parquet) else (join_path(data_dir, "review_rows.csv"), "csv")


ROWS_PER_FILE = 250_000
_STORED: dict[tuple, str] = {}


def stored_csv_reviews(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> str:
    """Read a CSV export once (see `read_review_rows`) and store it as Parquet under the shared checkpoint folder."""
    stored = scratch_path(spark, "review-rows")
    read_review_rows(spark, path, "csv", names).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(stored)
    return stored


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export of a data folder, every column as text.

    A CSV export is read once per application and state of the files, and stored
    as Parquet under the shared checkpoint folder for all scans.
    """
    path, fmt = find_review_rows(spark, data_dir)
    if fmt == "csv":
        key = spark.sparkContext.applicationId, path, input_version(spark, path)
        if key not in _STORED:
            _STORED[key] = stored_csv_reviews(spark, path)
        path = _STORED[key]
    return read_review_rows(spark, path)


def read_reviews_typed(raw: DataFrame) -> DataFrame:
    """Bind the six raw columns by position to a typed schema.

    row_num bigint, user_name string, rating float, comment string, game_id
    int, game_name string. Numbers must be plain decimals (outer spaces
    ignored) within the type's range, else they become null; no row is dropped.
    """
    c = raw.columns
    if len(c) != 6:
        raise ValueError(f"expected 6 raw columns, got {len(c)}")
    return raw.select(
        parse_signed_integral(F.col(c[0]), "bigint").alias("row_num"),
        F.col(c[1]).cast("string").alias("user_name"),
        parse_decimal(F.col(c[2]), "float").alias("rating"),
        F.col(c[3]).cast("string").alias("comment"),
        parse_signed_integral(F.col(c[4]), "int").alias("game_id"),
        F.col(c[5]).cast("string").alias("game_name"),
    )


def write_csv(df: DataFrame, path: str, *, overwrite: bool = False, header: bool = True) -> None:
    """Write headered CSV part files that read back with the same text.

    Fails if the folder exists unless ``overwrite``. One part file per
    partition, so a multi-line read stays parallel across files.
    """
    opts = _csv_options(False)
    opts.pop("multiLine")
    opts["header"] = "true" if header else "false"
    df.write.mode("overwrite" if overwrite else "errorifexists").options(**opts).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str | StructType,
                   multi_line: bool = True) -> DataFrame:
    """Read headered CSV part files with a fixed schema bound by position."""
    return spark.read.options(**_csv_options(multi_line)).schema(schema).csv(path)
