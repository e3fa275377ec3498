"""Cleaning rules for raw review rows.

A raw row is kept when
  * user_name is not null (an empty name is a valid name),
  * game_id is ASCII digits only with value at most 2147483647 ('007' is 7),
  * rating, outer spaces ignored, is a finite decimal from 0 to 10 inclusive.

Each rule is one parse expression evaluated once per row; the report, the
clean table and the quarantine are all projections of the same parsed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludorank.functions.parsing import parse_rating, parse_unsigned_int
from ludorank.sources.reviews import RAW_REVIEW_COLUMNS

REJECTION_REASONS = ["null_user", "bad_game_id", "bad_rating"]


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add the parsed game id and rating and one flag per failed rule."""
    return (raw
            .withColumn("_game_id", parse_unsigned_int("game_id"))
            .withColumn("_rating", parse_rating("rating"))
            .withColumn("null_user", F.col("user_name").isNull())
            .withColumn("bad_game_id", F.col("_game_id").isNull())
            .withColumn("bad_rating", F.col("_rating").isNull()))


def is_kept() -> F.Column:
    """True for rows of ``with_parsed_fields`` that pass every rule."""
    return ~(F.col("null_user") | F.col("bad_game_id") | F.col("bad_rating"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Kept rows as (user_name, game_id int, rating double, game_name); repeats kept."""
    parsed = with_parsed_fields(raw)
    return (parsed.where(is_kept())
            .select("user_name", F.col("_game_id").alias("game_id"),
                    F.col("_rating").alias("rating"), "game_name"))


def report_metrics(parsed: DataFrame) -> list:
    """Aggregates of the cleaning report over rows from ``with_parsed_fields``."""
    return [F.count(F.lit(1)).alias("rows_read"),
            F.count_if(is_kept()).alias("rows_kept"),
            F.count_if(F.col("null_user")).alias("null_user"),
            F.count_if(F.col("bad_game_id")).alias("bad_game_id"),
            F.count_if(F.col("bad_rating")).alias("bad_rating")]


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row of counts: read, kept, rejected, and failures per rule.

    A row failing several rules counts under each rule but once as rejected.
    One aggregate pass with partial aggregation on every partition.
    """
    parsed = with_parsed_fields(raw)
    report = parsed.agg(*report_metrics(parsed))
    return report.select(
        "rows_read", "rows_kept",
        (F.col("rows_read") - F.col("rows_kept")).alias("rows_rejected"),
        "null_user", "bad_game_id", "bad_rating")


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Every rejected raw row, unchanged, with the failed rules in fixed order."""
    parsed = with_parsed_fields(raw)
    reasons = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in REJECTION_REASONS]),
        lambda x: x.isNotNull())
    return (parsed.where(~is_kept())
            .select(*RAW_REVIEW_COLUMNS, reasons.alias("reasons")))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(how="any", subset=columns)


def validate_training_rows(reviews: DataFrame) -> DataFrame:
    """Usable training triples: ids and rating present, rating within 0..10."""
    return (reviews
            .where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull()
                   & F.col("rating").isNotNull() & ~F.isnan("rating")
                   & F.col("rating").between(0.0, 10.0))
            .select("user_id", "game_id", "rating"))


def project_rating_triples(reviews: DataFrame) -> DataFrame:
    """The (user_id, game_id, rating) triples a model trains on; nothing filtered."""
    return reviews.select("user_id", "game_id", "rating")


def number_rows(raw: DataFrame) -> DataFrame:
    """Prefix each row with a unique 64-bit row_id; ids are unique, not consecutive.

    ``monotonically_increasing_id`` encodes partition and position, so it needs
    no shuffle and no coordination between tasks.
    """
    return raw.select(F.monotonically_increasing_id().alias("row_id"), *raw.columns)
