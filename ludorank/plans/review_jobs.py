"""Batch jobs over a data folder's raw review export and request logs.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``review_rows``,
``directory_requests`` and ``rec_requests`` Parquet tables. Jobs that need
clean reviews share one review store per application (see
``ludorank.plans.store``). The SQL constants state each job's result over
the same tables in plain SQL (DuckDB dialect, tables as views by name); the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.functions.formatting import json_record
from ludorank.operators import catalog, cleaning, directory, profiling, quality
from ludorank.operators.evaluation import holdout_coverage, split_ratings
from ludorank.operators.recommend import unrated_candidates, user_candidates, user_history
from ludorank.plans.prepare import index_game_names
from ludorank.plans.store import ReviewStore, new_store, open_store
from ludorank.session import scratch_path
from ludorank.sources.reviews import (CLEAN_REVIEW_DDL, read_csv_typed, raw_reviews,
                                      read_reviews_typed, write_csv)
from ludorank.sources.tables import audit_frame, read_table, write_parquet_audited

# ---------------------------------------------------------------- results stated in SQL
CLEAN_REVIEWS_CTE = r"""
WITH cleaned AS (
  SELECT user_name, TRY_CAST(game_id AS INTEGER) AS game_id,
         TRY_CAST(trim(rating) AS DOUBLE) AS rating, game_name
  FROM review_rows
  WHERE user_name IS NOT NULL
    AND regexp_full_match(game_id, '[0-9]+') AND TRY_CAST(game_id AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 0 AND 10
), user_index AS (
  SELECT user_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, user_name) - 1 AS INTEGER) AS user_id
  FROM cleaned GROUP BY user_name
), reviews AS (
  SELECT user_name, game_id, rating, game_name, user_id FROM cleaned JOIN user_index USING (user_name)
), name_stats AS (
  SELECT game_id, game_name, count(*) AS review_count, avg(rating) AS avg_rating
  FROM reviews GROUP BY game_id, game_name
), items AS (
  SELECT game_id, game_name, review_count, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY review_count DESC, game_name ASC NULLS LAST) AS rn
    FROM name_stats WHERE game_id > 0) WHERE rn = 1
), users AS (
  SELECT user_id, user_name, count(*) AS review_count, avg(rating) AS avg_rating
  FROM reviews GROUP BY user_id, user_name
)
"""

VALIDITY_CTE = r"""
WITH flags AS (
  SELECT *, user_name IS NULL AS null_user,
         NOT coalesce(regexp_full_match(game_id, '[0-9]+') AND TRY_CAST(game_id AS INTEGER) IS NOT NULL, false) AS bad_game_id,
         NOT coalesce(regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 0 AND 10, false) AS bad_rating
  FROM review_rows)
"""

CLEAN_REVIEWS_SQL = CLEAN_REVIEWS_CTE + "SELECT * FROM reviews"
CLEANING_REPORT_SQL = VALIDITY_CTE + """
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (null_user OR bad_game_id OR bad_rating)) AS rows_kept,
       count(*) FILTER (WHERE null_user OR bad_game_id OR bad_rating) AS rows_rejected,
       count(*) FILTER (WHERE null_user) AS null_user,
       count(*) FILTER (WHERE bad_game_id) AS bad_game_id,
       count(*) FILTER (WHERE bad_rating) AS bad_rating
FROM flags"""
QUARANTINE_SQL = VALIDITY_CTE + """
SELECT row_num, user_name, rating, comment, game_id, game_name,
       list_filter([CASE WHEN null_user THEN 'null_user' END,
                    CASE WHEN bad_game_id THEN 'bad_game_id' END,
                    CASE WHEN bad_rating THEN 'bad_rating' END], lambda x: x IS NOT NULL) AS reasons
FROM flags WHERE null_user OR bad_game_id OR bad_rating"""
READ_TYPED_SQL = r"""
SELECT CASE WHEN regexp_full_match(trim(row_num), '[+-]?[0-9]+') THEN TRY_CAST(trim(row_num) AS BIGINT) END AS row_num,
       user_name,
       CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(rating) AS FLOAT))
            THEN TRY_CAST(trim(rating) AS FLOAT) END AS rating,
       comment,
       CASE WHEN regexp_full_match(trim(game_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(game_id) AS INTEGER) END AS game_id,
       game_name
FROM review_rows"""
TRAINING_ROWS_SQL = CLEAN_REVIEWS_CTE + "SELECT user_id, game_id, rating FROM reviews"
ITEM_NAME_STATS_SQL = CLEAN_REVIEWS_CTE + "SELECT * FROM name_stats"
ITEM_CATALOG_SQL = CLEAN_REVIEWS_CTE + "SELECT * FROM items"
USER_TABLE_SQL = CLEAN_REVIEWS_CTE + "SELECT * FROM users"
ELIGIBLE_GAMES_SQL = CLEAN_REVIEWS_CTE + "SELECT * FROM items WHERE review_count >= 200"
ITEM_NAME_CONFLICTS_SQL = CLEAN_REVIEWS_CTE + """
, multi AS (
  SELECT *, count(*) OVER (PARTITION BY game_id) AS names,
         row_number() OVER (PARTITION BY game_id ORDER BY review_count DESC, game_name ASC NULLS LAST) AS rn,
         max(review_count) OVER (PARTITION BY game_id) AS top
  FROM name_stats WHERE game_id > 0)
SELECT game_id, game_name, review_count, rn = 1 AS chosen,
       count(*) FILTER (WHERE review_count = top) OVER (PARTITION BY game_id) >= 2 AS tied
FROM multi WHERE names >= 2"""
KEY_SUBSET_SQL = CLEAN_REVIEWS_CTE + "SELECT DISTINCT user_id FROM reviews ORDER BY user_id LIMIT 3"
USER_HISTORY_SQL = CLEAN_REVIEWS_CTE + "SELECT * FROM reviews WHERE user_id = 0"
USER_CANDIDATES_SQL = CLEAN_REVIEWS_CTE + """
, own AS (SELECT game_id, avg(rating) AS rating FROM reviews WHERE user_id = 0 GROUP BY game_id)
SELECT i.game_id, i.game_name, i.review_count, i.avg_rating, 0 AS user_id,
       (SELECT user_name FROM users WHERE user_id = 0) AS user_name, coalesce(own.rating, -1.0) AS rating
FROM items i LEFT JOIN own USING (game_id) WHERE i.review_count >= 200"""
UNRATED_CANDIDATES_SQL = CLEAN_REVIEWS_CTE + """
SELECT * FROM items i WHERE review_count >= 200
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = 0 AND r.game_id = i.game_id)"""
SPLIT_SIDE = ("CASE WHEN ('0x' || substr(md5(concat_ws('|', 'split42', user_id, game_id)), 1, 8))::BIGINT "
              "% 10000 < 8000 THEN 'train' ELSE 'test' END")
SPLIT_RATINGS_SQL = CLEAN_REVIEWS_CTE + f"SELECT {SPLIT_SIDE} AS side, user_id, game_id, rating FROM reviews"
HOLDOUT_COVERAGE_SQL = CLEAN_REVIEWS_CTE + f"""
, split AS (SELECT {SPLIT_SIDE} AS side, user_id, game_id FROM reviews),
tr AS (SELECT * FROM split WHERE side = 'train'), te AS (SELECT * FROM split WHERE side = 'test'),
flag AS (SELECT te.*, user_id IN (SELECT user_id FROM tr) AS ku, game_id IN (SELECT game_id FROM tr) AS ki FROM te)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE ku AND ki) AS scorable_rows,
       count(*) FILTER (WHERE NOT (ku AND ki)) AS dropped_rows,
       count(DISTINCT user_id) FILTER (WHERE NOT ku) AS cold_users,
       count(DISTINCT game_id) FILTER (WHERE NOT ki) AS cold_games
FROM flag"""
INDEX_GAME_NAMES_SQL = CLEAN_REVIEWS_CTE + """
SELECT game_name, count(*) AS name_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, game_name) - 1 AS INTEGER) AS name_index
FROM reviews WHERE game_name IS NOT NULL GROUP BY game_name"""
REPEATED_PAIRS_SQL = CLEAN_REVIEWS_CTE + """
SELECT user_id, game_id, count(*) AS times, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM reviews GROUP BY user_id, game_id HAVING count(*) >= 2"""
USER_NAME_LIST_SQL = CLEAN_REVIEWS_CTE + "SELECT DISTINCT user_id, user_name FROM reviews"
DISTINCT_GAMES_SQL = CLEAN_REVIEWS_CTE + "SELECT DISTINCT game_id FROM reviews"
DATASET_COUNTS_SQL = CLEAN_REVIEWS_CTE + """
SELECT count(*) AS reviews, count(DISTINCT user_id) AS users, count(DISTINCT game_id) AS games,
       count(DISTINCT (user_id, game_id)) AS pairs,
       count(*) - count(DISTINCT (user_id, game_id)) AS repeated_reviews
FROM reviews"""
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} = '') AS empty_count, count(*) AS rows FROM review_rows"
    for c in ["row_num", "user_name", "rating", "comment", "game_id", "game_name"])
RATING_SUMMARY_SQL = CLEAN_REVIEWS_CTE + """
SELECT count(rating) AS rating_count, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min_rating, max(rating) AS max_rating FROM reviews"""
USER_ACTIVITY_CTE = CLEAN_REVIEWS_CTE + """
, activity AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_name) AS INTEGER) AS rank,
         user_name, count(*) AS rating_count, sum(rating) AS rating_sum
  FROM reviews GROUP BY user_name
), hist AS (
  SELECT rating_count AS ratings_per_user, count(*) AS users, rating_count * count(*) AS total_ratings
  FROM activity GROUP BY rating_count
)
"""
USER_ACTIVITY_SQL = USER_ACTIVITY_CTE + "SELECT * FROM activity"
ACTIVITY_HISTOGRAM_SQL = USER_ACTIVITY_CTE + "SELECT * FROM hist"
CUMULATIVE_ACTIVITY_SQL = USER_ACTIVITY_CTE + """
, running AS (
  SELECT ratings_per_user AS rating_count,
         CAST(sum(total_ratings) OVER (ORDER BY ratings_per_user) AS BIGINT) AS running_ratings,
         sum(total_ratings) OVER () AS all_ratings
  FROM hist)
SELECT user_name, rating_count, running_ratings, 100.0 * running_ratings / all_ratings AS running_pct
FROM activity JOIN running USING (rating_count)"""
MOST_ACTIVE_USERS_SQL = CLEAN_REVIEWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id,
       count(*) AS review_count
FROM reviews GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10"""
FIRST_REVIEWS_SQL = CLEAN_REVIEWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY user_name NULLS FIRST, game_id NULLS FIRST, rating NULLS FIRST,
                               game_name NULLS FIRST, user_id NULLS FIRST) AS INTEGER) AS rank, *
FROM reviews
ORDER BY user_name NULLS FIRST, game_id NULLS FIRST, rating NULLS FIRST, game_name NULLS FIRST,
         user_id NULLS FIRST LIMIT 10"""
TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
SEARCH_EXACT_SQL = CLEAN_REVIEWS_CTE + f"""
SELECT d.request_id, u.user_id, u.user_name, u.review_count, u.avg_rating
FROM directory_requests d JOIN users u ON u.user_name = {TRIM.format('d.search_key')}
WHERE d.search_key IS NOT NULL AND {TRIM.format('d.search_key')} <> ''"""
SEARCH_CONTAINS_SQL = CLEAN_REVIEWS_CTE + f"""
SELECT d.request_id, u.user_id, u.user_name
FROM directory_requests d JOIN users u
  ON contains(upper(u.user_name), upper({TRIM.format('d.search_key')}))
WHERE d.search_key IS NOT NULL AND {TRIM.format('d.search_key')} <> ''"""
PAGE_SQL_BODY = """
SELECT d.request_id, u.user_id, u.user_name, u.review_count, u.avg_rating
FROM directory_requests d JOIN users u
  ON u.user_id >= CAST(coalesce(per_page, 10) AS BIGINT) * (coalesce(page, 1) - 1)
 AND u.user_id < CAST(coalesce(per_page, 10) AS BIGINT) * coalesce(page, 1)
WHERE d.search_key IS NULL AND coalesce(page, 1) >= 1 AND coalesce(per_page, 10) >= 1"""
LIST_USERS_PAGE_SQL = CLEAN_REVIEWS_CTE + PAGE_SQL_BODY
SERVE_DIRECTORY_SQL = CLEAN_REVIEWS_CTE + f"""
, pages AS ({PAGE_SQL_BODY}),
searches AS (
  SELECT d.request_id, u.user_id, u.user_name, u.review_count, u.avg_rating
  FROM directory_requests d JOIN users u ON u.user_name = {TRIM.format('d.search_key')}
  WHERE d.search_key IS NOT NULL AND {TRIM.format('d.search_key')} <> '')
SELECT request_id, 'page' AS kind, user_id, user_name, review_count, avg_rating FROM pages
UNION ALL
SELECT request_id, 'search' AS kind, user_id, user_name, review_count, avg_rating FROM searches"""
LOOKUP_USER_ID_SQL = CLEAN_REVIEWS_CTE + f"""
, req AS (SELECT DISTINCT request_id, {TRIM.format('user_name')} AS typed FROM rec_requests)
SELECT r.request_id, u.user_id, u.user_name FROM req r JOIN users u ON u.user_name = r.typed
WHERE r.typed <> ''"""
AUDIT_WRITE_SQL = CLEAN_REVIEWS_CTE + """
SELECT count(*) AS written_rows, count(*) AS reread_rows, true AS matches FROM reviews"""


# ---------------------------------------------------------------- helpers
def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reviews(spark, data_dir)


def _store(spark: SparkSession, data_dir: str) -> ReviewStore:
    return open_store(spark, data_dir)


def _user_label(store: ReviewStore, user_id: int) -> str | None:
    row = store.users.where(F.col("user_id") == user_id).select("user_name").first()
    return row["user_name"] if row else None


# ---------------------------------------------------------------- cleaning
def prepare_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, index and write the reviews to a fresh store; return the stored rows.

    The write fails if the folder exists, is read back and count-checked;
    later jobs of the application derive their tables from this store.
    """
    return new_store(spark, data_dir).reviews


def cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and rejected, with counts per failed rule."""
    return cleaning.cleaning_report(_raw(spark, data_dir))


def quarantine_rejected_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their reasons, written to a quarantine table and read back."""
    path = scratch_path(spark, "quarantine")
    cleaning.quarantine_rejected(_raw(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_reviews_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows bound to the typed schema by position."""
    return read_reviews_typed(_raw(spark, data_dir))


def validate_training_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable (user_id, game_id, rating) rows of the stored reviews."""
    return cleaning.validate_training_rows(_store(spark, data_dir).reviews)


def project_rating_triples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training triples of the stored reviews."""
    return cleaning.project_rating_triples(_store(spark, data_dir).reviews)


def number_review_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a unique 64-bit row id."""
    return cleaning.number_rows(_raw(spark, data_dir))


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and empty strings per raw column."""
    return profiling.null_counts(_raw(spark, data_dir))


# ---------------------------------------------------------------- catalog
def item_name_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per (game_id, game_name) of the clean reviews."""
    return catalog.item_name_stats(_store(spark, data_dir).reviews)


def item_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games seen under several names, each name's count, the catalog's choice and ties."""
    return catalog.item_name_conflicts(_store(spark, data_dir).reviews)


def build_item_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog (written, read back and count-checked)."""
    return _store(spark, data_dir).items


def build_user_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reviewer table (written, read back and count-checked)."""
    return _store(spark, data_dir).users


def eligible_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog games with at least 200 reviews, the default serving threshold."""
    return catalog.eligible_games(_store(spark, data_dir).items)


def user_name_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewer's (user_id, user_name), for directory pickers."""
    return catalog.user_name_list(_store(spark, data_dir).reviews)


def distinct_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game id present in the clean reviews, 0 included."""
    return catalog.distinct_games(_store(spark, data_dir).reviews)


def index_game_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids for game names by frequency, as reviewer ids are assigned."""
    return index_game_names(_store(spark, data_dir).reviews)


def rows_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer row as one typed JSON object; null fields left out."""
    users = _store(spark, data_dir).users
    return users.select("user_id", json_record("user_id", "user_name", "review_count",
                                               "avg_rating").alias("json"))


def rank_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with ratings adjusted for each game's reviewers, and ranks of games with at least 200 reviews."""
    store = _store(spark, data_dir)
    return quality.rank_games(store.reviews, store.items)


# ---------------------------------------------------------------- profiling
def dataset_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct reviewers, games and pairs, and rows repeating a pair."""
    return profiling.dataset_counts(_store(spark, data_dir).reviews)


def rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of clean ratings."""
    return profiling.rating_summary(_store(spark, data_dir).reviews)


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and their sum per reviewer name, with a busiest-first rank."""
    return profiling.user_activity(_store(spark, data_dir).reviews)


def activity_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers and their ratings together per ratings-per-reviewer value."""
    return profiling.activity_histogram(profiling.user_activity(_store(spark, data_dir).reviews))


def cumulative_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer, ratings held by reviewers at or below their activity, and its share."""
    return profiling.cumulative_activity(profiling.user_activity(_store(spark, data_dir).reviews))


def most_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reviewers with the most clean reviews."""
    return profiling.most_active_users(_store(spark, data_dir).reviews)


def first_reviews_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten clean reviews in reviewer-name order."""
    return profiling.first_reviews_by_name(_store(spark, data_dir).reviews)


def key_subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three smallest reviewer ids, to seed batch recommendation for a subset."""
    return profiling.key_subset(_store(spark, data_dir).reviews, "user_id", 3)


def repeated_pairs_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-game pairs rated more than once, with the spread of their ratings."""
    return profiling.repeated_pairs_report(_store(spark, data_dir).reviews)


# ---------------------------------------------------------------- one reviewer
def user_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review of reviewer 0, the most active reviewer."""
    return user_history(_store(spark, data_dir).reviews, 0)


def user_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible games with reviewer 0's own ratings."""
    store = _store(spark, data_dir)
    return user_candidates(store.items, store.reviews, 0, _user_label(store, 0))


def unrated_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible games reviewer 0 has not rated."""
    store = _store(spark, data_dir)
    return unrated_candidates(store.items, store.reviews, 0)


# ---------------------------------------------------------------- splits
def split_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its reproducible 'train' or 'test' side."""
    return split_ratings(_store(spark, data_dir).reviews)


def holdout_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the split, how many a model trained on the rest can score, cold ids."""
    return holdout_coverage(split_ratings(_store(spark, data_dir).reviews))


# ---------------------------------------------------------------- directory
def _directory_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_requests")


def search_users_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory searches answered with reviewers whose whole name is the trimmed key."""
    return directory.search_users_exact(_store(spark, data_dir).users, _directory_requests(spark, data_dir))


def search_users_contains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory searches answered with reviewers whose name contains the key, any case."""
    return directory.search_users_contains(_store(spark, data_dir).users,
                                           _directory_requests(spark, data_dir))


def list_users_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-less directory requests answered with their page of reviewers, busiest first."""
    store = _store(spark, data_dir)
    pages = _directory_requests(spark, data_dir).where(F.col("search_key").isNull())
    return directory.page_users(store.users, pages, store.reviewer_count)


def serve_directory_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages for key-less requests, exact search otherwise; answers also written as JSON lines."""
    store = _store(spark, data_dir)
    reqs = _directory_requests(spark, data_dir)
    pages = directory.page_users(store.users, reqs.where(F.col("search_key").isNull()),
                                 store.reviewer_count).withColumn("kind", F.lit("page"))
    found = directory.search_users_exact(store.users, reqs).withColumn("kind", F.lit("search"))
    cols = ["request_id", "kind", "user_id", "user_name", "review_count", "avg_rating"]
    answers = pages.select(*cols).unionByName(found.select(*cols))
    path = scratch_path(spark, "directory-answers")
    answers.write.mode("errorifexists").json(path)
    return spark.read.schema(
        "request_id bigint, kind string, user_id int, user_name string, "
        "review_count bigint, avg_rating double").json(path)


def lookup_user_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommendation request's typed name resolved to a reviewer id."""
    return directory.lookup_user_ids(_store(spark, data_dir).users,
                                     read_table(spark, data_dir, "rec_requests"))


# ---------------------------------------------------------------- exports
def export_reviews_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews as headered CSV parts and read them back."""
    reviews = _store(spark, data_dir).reviews
    path = scratch_path(spark, "reviews-csv")
    write_csv(reviews, path)
    back = read_csv_typed(spark, path, CLEAN_REVIEW_DDL, multi_line=True)
    if back.count() != _store(spark, data_dir).report["rows_kept"]:
        raise RuntimeError("CSV export read back a different row count")
    return back


def audit_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews and compare written and reread counts."""
    audit = write_parquet_audited(_store(spark, data_dir).reviews, scratch_path(spark, "audit"))
    return audit_frame(spark, audit.written_rows, audit.reread_rows)


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows that have a reviewer name, a game id and a rating."""
    return cleaning.drop_incomplete(read_reviews_typed_job(spark, data_dir), ["user_name", "game_id", "rating"])
