"""Stored builds are opened again and serve; raw exports are read by header name."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from ludorank.operators.catalog import item_catalog, user_table
from ludorank.operators.cleaning import clean_reviews
from ludorank.operators.recommend import recommend_for_all_users, score_pairs
from ludorank.plans.model_jobs import serve_rec_requests_job
from ludorank.plans.prepare import import_reviews, prepare_reviews
from ludorank.plans.store import build_store, load_store, update_store
from ludorank.sources import reviews
from ludorank.sources.reviews import RAW_REVIEW_COLUMNS, raw_reviews


def test_a_stored_build_is_opened_without_training(spark, data_root, scratch, monkeypatch):
    root = f"{scratch}/store"
    counts = {r.table_name: r.row_count for r in build_store(raw_reviews(spark, f"{data_root}/sf0.001"), root, rank=2).collect()}
    monkeypatch.setattr("ludorank.plans.store.train_als", None)
    store = load_store(spark, root)
    assert store.reviews.count() == counts["reviews"]
    assert (store.row_count("items"), store.row_count("users")) == (counts["items"], counts["users"])
    assert recommend_for_all_users(store.model(), 1).count() == counts["user_factors"]

    store.keep_tuned(store.model())
    pairs = store.reviews.select("user_id", "game_id").distinct()
    tuned = load_store(spark, root).tuned_model
    assert tuned.same_factors(store.model())
    assert score_pairs(tuned, pairs).count() == pairs.count()


def test_models_with_other_vectors_differ(spark, data_root, scratch):
    build_store(raw_reviews(spark, f"{data_root}/sf0.001"), f"{scratch}/store", rank=2)
    model = load_store(spark, f"{scratch}/store").model()
    assert not model.same_factors(model.for_user(0))


def test_csv_exports_are_read_by_header_name(spark, data_root, scratch):
    rows = raw_reviews(spark, f"{data_root}/sf0.001")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.select(*reversed(RAW_REVIEW_COLUMNS)).write.options(**options).csv(f"{scratch}/review_rows.csv")
    got = raw_reviews(spark, scratch)
    assert got.columns == RAW_REVIEW_COLUMNS
    assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()


def test_an_import_equals_prepared_reviews(spark, data_root, scratch):
    rows = raw_reviews(spark, f"{data_root}/odd")
    names = {"user_name": "user", "game_id": "ID", "row_num": "rowNum"}
    renamed = rows.withColumnsRenamed(names).select("ID", "game_name", "comment", "rating", "user", "rowNum")
    renamed.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/export")
    got, want = import_reviews(spark, f"{scratch}/export", f"{scratch}/imported", names), prepare_reviews(rows, f"{scratch}/prepared")
    assert got.report == want.report
    assert got.reviews.exceptAll(want.reviews).isEmpty() and want.reviews.exceptAll(got.reviews).isEmpty()
    with pytest.raises(ValueError, match="user_name"):
        import_reviews(spark, f"{scratch}/export", f"{scratch}/other")


def test_a_csv_export_is_read_once_and_then_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(reviews, "ROWS_PER_FILE", 10)
    rows = [(str(i), "made up", "7", "two\nlines", "1", "Game") for i in range(35)]
    export = spark.createDataFrame(rows, RAW_REVIEW_COLUMNS).coalesce(1)
    export.write.options(header=True, escape='"').csv(f"{scratch}/review_rows.csv")
    got = raw_reviews(spark, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    assert len(got.inputFiles()) == 4
    assert sorted(raw_reviews(spark, scratch).inputFiles()) == sorted(got.inputFiles())
    export.limit(5).write.mode("overwrite").options(header=True, escape='"').csv(f"{scratch}/review_rows.csv")
    assert raw_reviews(spark, scratch).count() == 5


def test_the_trained_model_answers_the_request_log(spark, data_root):
    answers = serve_rec_requests_job(spark, f"{data_root}/sf0.001")
    assert answers.where("rank = 1").count() == answers.select("request_id").distinct().count() > 0


def test_an_update_equals_a_full_build(spark, data_root, scratch):
    raw = raw_reviews(spark, f"{data_root}/sf0.001")
    part = F.right("row_num", F.lit(1))
    exports = [raw.where(part < 6), raw.where(part.between(6, 7)), raw.where(part > 7)]
    build_store(exports[0], f"{scratch}/updated", rank=4)
    ids = {r.user_name: r.user_id for r in load_store(spark, f"{scratch}/updated").users.collect()}
    for export in exports[1:]:
        entry = update_store(export, f"{scratch}/updated")
        assert entry["rmse_after"] < entry["rmse_before"]
        assert update_store(export.repartition(3), f"{scratch}/updated") is None
        store = load_store(spark, f"{scratch}/updated")
        now = {r.user_name: r.user_id for r in store.users.collect()}
        assert now.items() >= ids.items() and sorted(now.values()) == list(range(len(now)))
        ids = now
    reviews = clean_reviews(raw).withColumn("user_id", F.lit(0))
    assert_same_rows(store.items.toPandas(), item_catalog(reviews).toPandas())
    assert_same_rows(store.users.drop("user_id").toPandas(), user_table(reviews).drop("user_id").toPandas())
    assert store.model().user_count() == len(ids)
    assert store.model().item_count() == reviews.select("game_id").distinct().count()
    assert score_pairs(store.model(num_blocks=None), store.reviews).count() == reviews.count()


def test_a_rebuilt_store_forgets_updates(spark, data_root, scratch):
    raw = raw_reviews(spark, f"{data_root}/sf0.001")
    build_store(raw.where("row_num like '%1'"), f"{scratch}/store", rank=2)
    update_store(raw.where("row_num like '%2'"), f"{scratch}/store")
    build_store(raw.where("row_num like '%3'"), f"{scratch}/store", overwrite=True, rank=2)
    assert load_store(spark, f"{scratch}/store").reviews.count() == clean_reviews(raw.where("row_num like '%3'")).count()
