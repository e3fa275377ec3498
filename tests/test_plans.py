"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from helpers import reviews_frame
from ludorank.operators import profiling
from ludorank.operators.cleaning import clean_reviews
from ludorank.operators.recommend import recommend_for_all_users, user_history
from ludorank.plans.store import open_store
from ludorank.sources.reviews import read_review_rows

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def store(spark, data_root):
    return open_store(spark, f"{data_root}/sf0.001")


def test_history_filter_reaches_the_scan(store):
    assert "EqualTo(user_id,7)" in plan(user_history(store.reviews, 7))


def test_cleaning_scan_never_reads_comments(spark, data_root):
    text = plan(clean_reviews(read_review_rows(spark, f"{data_root}/sf0.001/review_rows.parquet")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("comment" not in line for line in schema)


def test_top_lists_use_a_bounded_sort(store):
    assert "TakeOrderedAndProject" in plan(profiling.most_active_users(store.reviews))


def test_ranking_scores_in_batches_without_pairs(spark, store):
    from ludorank.operators.factors import FactorModel
    from ludorank.operators.training import train_als
    model = train_als(store.reviews.select("user_id", "game_id", "rating"), max_iter=2)
    assert isinstance(model, FactorModel)
    text = plan(recommend_for_all_users(model, 10))
    assert "MapInPandas" in text and not any(n in text for n in NESTED)


def test_repeated_pairs_are_shuffled_once_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_TASK_ROWS", 10)
    rows = [(f"u{i % 60}", i % 60, 5.0 + i // 120, "g", i % 60) for i in range(1000)]
    report = profiling.repeated_pairs_report(reviews_frame(spark, rows))
    assert plan(report).count("hashpartitioning") == 1
    assert "hashpartitioning(user_id" in plan(report) and ", 100)" in plan(report)
    assert report.count() == 60
