"""Raw review rows to the clean reviews table, with dense reviewer ids.

Plan: two pruned scans of the raw export (four of six columns; the
free-text comment is never read). The first builds the reviewer index and,
through an observation, the cleaning report; the second feeds the id join. The index is a checkpointed,
range-partitioned table (see ``ludorank.operators.indexing``); it is joined
back with a size-checked broadcast, or with hot reviewers split off when it
is too large to broadcast. The clean table is written once, read back and
its row count checked; everything downstream reads the stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from ludorank.operators.cleaning import clean_reviews, is_kept, report_metrics, with_parsed_fields
from ludorank.operators.indexing import frequency_index
from ludorank.operators.joins import BROADCAST_ROW_LIMIT, lookup_join
from ludorank.sources.reviews import read_review_rows, stored_csv_reviews
from ludorank.sources.tables import WriteAudit, write_parquet_audited

CLEAN_COLUMNS = ["user_name", "game_id", "rating", "game_name", "user_id"]


@dataclass(frozen=True)
class PreparedReviews:
    """The report of the cleaning pass, the write audit and the stored table."""

    report: dict
    audit: WriteAudit

    @property
    def reviews(self) -> DataFrame:
        return self.audit.table


def index_reviewers(cleaned: DataFrame) -> DataFrame:
    """(user_name, review_count, user_id): dense ids by review count, then name."""
    return frequency_index(cleaned, "user_name", "user_id", count_col="review_count")


def attach_user_ids(cleaned: DataFrame, index: DataFrame, kept_rows: int,
                    broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Clean rows with their reviewer's id, in the clean reviews column order."""
    reviewers = index.count()
    joined = lookup_join(cleaned, index.select("user_name", "review_count", "user_id"),
                         "user_name", dim_rows=reviewers, weight_col="review_count",
                         total_weight=kept_rows, broadcast_limit=broadcast_limit)
    return joined.select(*CLEAN_COLUMNS)


def clean_with_ids(raw: DataFrame,
                   broadcast_limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, dict]:
    """Clean reviews with user ids (not yet stored) and the cleaning report.

    The report is observed on the scan that builds the reviewer index, so it
    costs no pass of its own; the id join scans the raw rows once more.
    """
    parsed = with_parsed_fields(raw)
    observation = Observation("cleaning_report")
    observed = parsed.observe(observation, *report_metrics(parsed))
    index = index_reviewers(observed.where(is_kept()).select("user_name"))
    report = {k: int(v) for k, v in observation.get.items()}
    report["rows_rejected"] = report["rows_read"] - report["rows_kept"]
    return attach_user_ids(clean_reviews(raw), index, report["rows_kept"], broadcast_limit), report


def prepare_reviews(raw: DataFrame, out_path: str, overwrite: bool = False) -> PreparedReviews:
    """Clean, index and store the reviews; fails if ``out_path`` exists unless ``overwrite``.

    The write audit compares the rows written with the rows read back; the
    written count must also equal the report's kept count.
    """
    reviews, report = clean_with_ids(raw)
    audit = write_parquet_audited(reviews, out_path, overwrite=overwrite)
    if not (audit.matches and audit.written_rows == report["rows_kept"]):
        raise RuntimeError(f"clean reviews write audit failed: {audit.written_rows} written, "
                           f"{audit.reread_rows} read back, {report['rows_kept']} kept")
    return PreparedReviews(report, audit)


def import_reviews(spark: SparkSession, csv_path: str, out_path: str, names: dict[str, str] | None = None,
                   overwrite: bool = False) -> PreparedReviews:
    """As `prepare_reviews`, from headered CSV files whose columns are found by name.

    ``names`` gives the header names that differ from those of a raw export,
    such as ``{"game_id": "ID"}``.
    """
    return prepare_reviews(read_review_rows(spark, stored_csv_reviews(spark, csv_path, names)), out_path, overwrite)


def index_game_names(reviews: DataFrame) -> DataFrame:
    """(game_name, name_count, name_index) over non-null names, dense by frequency."""
    return frequency_index(reviews, "game_name", "name_index", count_col="name_count") \
        .select("game_name", "name_count", "name_index")
