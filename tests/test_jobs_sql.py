"""Batch jobs against SQL statements of their results, on the small and the odd folders."""

import pytest

from helpers import assert_same_rows, duck
from ludorank.plans import review_jobs as rj

JOBS = [
    (rj.prepare_reviews_job, rj.CLEAN_REVIEWS_SQL),
    (rj.cleaning_report_job, rj.CLEANING_REPORT_SQL),
    (rj.read_reviews_typed_job, rj.READ_TYPED_SQL),
    (rj.validate_training_rows_job, rj.TRAINING_ROWS_SQL),
    (rj.item_name_stats_job, rj.ITEM_NAME_STATS_SQL),
    (rj.item_name_conflicts_job, rj.ITEM_NAME_CONFLICTS_SQL),
    (rj.build_item_catalog_job, rj.ITEM_CATALOG_SQL),
    (rj.build_user_table_job, rj.USER_TABLE_SQL),
    (rj.eligible_games_job, rj.ELIGIBLE_GAMES_SQL),
    (rj.key_subset_job, rj.KEY_SUBSET_SQL),
    (rj.user_history_job, rj.USER_HISTORY_SQL),
    (rj.user_candidates_job, rj.USER_CANDIDATES_SQL),
    (rj.unrated_candidates_job, rj.UNRATED_CANDIDATES_SQL),
    (rj.split_ratings_job, rj.SPLIT_RATINGS_SQL),
    (rj.holdout_coverage_job, rj.HOLDOUT_COVERAGE_SQL),
    (rj.index_game_names_job, rj.INDEX_GAME_NAMES_SQL),
    (rj.repeated_pairs_report_job, rj.REPEATED_PAIRS_SQL),
    (rj.user_name_list_job, rj.USER_NAME_LIST_SQL),
    (rj.distinct_games_job, rj.DISTINCT_GAMES_SQL),
    (rj.dataset_counts_job, rj.DATASET_COUNTS_SQL),
    (rj.null_counts_job, rj.NULL_COUNTS_SQL),
    (rj.rating_summary_job, rj.RATING_SUMMARY_SQL),
    (rj.user_activity_job, rj.USER_ACTIVITY_SQL),
    (rj.activity_histogram_job, rj.ACTIVITY_HISTOGRAM_SQL),
    (rj.cumulative_activity_job, rj.CUMULATIVE_ACTIVITY_SQL),
    (rj.most_active_users_job, rj.MOST_ACTIVE_USERS_SQL),
    (rj.first_reviews_by_name_job, rj.FIRST_REVIEWS_SQL),
    (rj.search_users_exact_job, rj.SEARCH_EXACT_SQL),
    (rj.search_users_contains_job, rj.SEARCH_CONTAINS_SQL),
    (rj.list_users_page_job, rj.LIST_USERS_PAGE_SQL),
    (rj.serve_directory_requests_job, rj.SERVE_DIRECTORY_SQL),
    (rj.lookup_user_id_job, rj.LOOKUP_USER_ID_SQL),
    (rj.export_reviews_csv_job, rj.CLEAN_REVIEWS_SQL),
    (rj.audit_write_job, rj.AUDIT_WRITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).toPandas(), duck(data_dir).execute(sql).df())
