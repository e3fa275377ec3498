"""The review store: clean reviews, game catalog, reviewer table and model under one root.

Everything downstream of cleaning reads these stored tables, never the raw
export again, so each expensive step (cleaning, id assignment, training)
runs once per data refresh and its lineage ends at a stored table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.operators.catalog import catalog_from_name_stats, item_catalog, item_name_stats, merge_stats, user_table
from ludorank.operators.cleaning import clean_reviews
from ludorank.operators.factors import FactorModel
from ludorank.operators.indexing import dense_rank_by
from ludorank.operators.training import DEFAULT_REG, continue_training, train_als
from ludorank.plans.prepare import attach_user_ids, prepare_reviews
from ludorank.session import input_version, join_path, path_exists, scratch_path
from ludorank.sources.reviews import find_review_rows, raw_reviews
from ludorank.sources.tables import write_parquet_audited


def _check(audit, what: str) -> DataFrame:
    if not audit.matches:
        raise RuntimeError(f"{what} write audit failed: {audit.written_rows} written, "
                           f"{audit.reread_rows} read back")
    return audit.table


def write_audited(df: DataFrame, path: str, what: str) -> DataFrame:
    """Write a table and read it back; raises RuntimeError if the row counts differ."""
    return _check(write_parquet_audited(df, path), what)


@dataclass
class ReviewStore:
    """Stored tables of one build; catalog, users and model are built on first use."""

    root: str
    reviews: DataFrame
    report: dict
    overwrite: bool = False
    _tables: dict = field(default_factory=dict, repr=False)

    def _stored(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            audit = write_parquet_audited(build(), join_path(self.root, name), overwrite=self.overwrite)
            self._tables[name] = _check(audit, name)
            self._tables[f"{name}_rows"] = audit.reread_rows
        return self._tables[name]

    @property
    def items(self) -> DataFrame:
        """The game catalog table."""
        return self._stored("items", lambda: item_catalog(self.reviews))

    @property
    def users(self) -> DataFrame:
        """The reviewer table."""
        return self._stored("users", lambda: user_table(self.reviews))

    def row_count(self, name: str) -> int:
        getattr(self, name)
        return self._tables[f"{name}_rows"]

    @property
    def reviewer_count(self) -> int:
        return self.row_count("users")

    def model(self, **params) -> FactorModel:
        """The rating model trained on all clean reviews with ``params``, saved under the root.

        The first model goes to ``root/model``; a model with other parameters
        goes next to it as ``root/model-2``, ``root/model-3`` and so on.
        """
        key = "model:" + repr(sorted((k, v) for k, v in params.items() if v is not None))
        if key not in self._tables:
            fitted = train_als(self.reviews.select("user_id", "game_id", "rating"), **params)
            models = sum(1 for k in self._tables if k.startswith("model:"))
            path = join_path(self.root, "model" if models == 0 else f"model-{models + 1}")
            fitted.save(path, overwrite=self.overwrite)
            stored = FactorModel.load(self.reviews.sparkSession, path)
            if not fitted.same_factors(stored):
                raise RuntimeError(f"the model stored in {path} differs from the fitted one")
            self._tables[key] = stored
        return self._tables[key]

    def _tuned_paths(self) -> tuple[list[str], str]:
        """Where tuned models are, oldest first, and where the next one goes."""
        found, path = [], join_path(self.root, "tuned-model")
        while path_exists(self.reviews.sparkSession, path):
            found.append(path)
            path = join_path(self.root, f"tuned-model-{len(found) + 1}")
        return found, path

    @property
    def has_tuned_model(self) -> bool:
        return bool(self._tuned_paths()[0])

    def keep_tuned(self, model: FactorModel) -> str:
        """Save a tuned model under the root, beside earlier ones, and return its path."""
        _, path = self._tuned_paths()
        model.save(path)
        return path

    @property
    def tuned_model(self) -> FactorModel:
        """The tuned model saved last."""
        found, path = self._tuned_paths()
        if not found:
            raise FileNotFoundError(f"no tuned model in {path}")
        return FactorModel.load(self.reviews.sparkSession, found[-1])


def build_review_store(raw: DataFrame, root: str, overwrite: bool = False) -> ReviewStore:
    """Clean and store the reviews under ``root``; other tables follow on demand."""
    prepared = prepare_reviews(raw, join_path(root, "reviews"), overwrite=overwrite)
    return ReviewStore(root, prepared.reviews, prepared.report, overwrite)


def _read_json(spark: SparkSession, path: str) -> dict | None:
    """A small JSON file that `write_json` completed, or None."""
    return json.loads(spark.read.text(path).first()[0]) if path_exists(spark, join_path(path, "_SUCCESS")) else None


def write_json(spark: SparkSession, path: str, content: dict, overwrite: bool = False) -> None:
    """A small JSON file, complete once it has its `_SUCCESS` mark."""
    line = spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1)
    line.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def store_updates(spark: SparkSession, root: str) -> tuple[str, list[dict]]:
    """Where updates of the store's present build are listed, and those applied, oldest first.

    An update without a folder is part of the build's own tables.
    """
    build = _read_json(spark, join_path(root, "build"))
    listed, found = join_path(root, "updates", build["id"] if build else "first"), []
    while update := _read_json(spark, join_path(listed, str(len(found) + 1))):
        found.append(update)
    return listed, found


def load_store(spark: SparkSession, root: str) -> ReviewStore:
    """Open a store that ``build_store`` wrote, in this or an earlier application, with all updates applied since.

    Nothing is cleaned or trained again: ``model()`` without parameters is the stored model.
    """
    _, updates = store_updates(spark, root)
    folders = [root, *(join_path(root, u["folder"]) for u in updates if u["folder"])]
    reviews = spark.read.parquet(*(join_path(f, "reviews") for f in folders))
    store = ReviewStore(root, reviews, {"rows_kept": reviews.count()})
    for name in ("items", "users"):
        table = spark.read.parquet(join_path(folders[-1], name))
        store._tables |= {name: table, f"{name}_rows": table.count()}
    store._tables["model:[]"] = FactorModel.load(spark, join_path(folders[-1], "model"))
    return store


def _digest(export: DataFrame) -> str:
    """Names the rows of an export, whatever their order."""
    row = F.xxhash64(*(F.col(c).cast("string") for c in export.columns))
    return "-".join(map(str, export.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()))


def _new_reviews(store: ReviewStore, export: DataFrame) -> DataFrame:
    """Clean rows of a later export. Known reviewers keep their ids, new ones get the next, most rows first."""
    clean = clean_reviews(export)
    counts = clean.groupBy("user_name").agg(F.count(F.lit(1)).alias("review_count"))
    known = store.users.select("user_name", "user_id")
    free = (store.users.agg(F.max("user_id")).first()[0] or 0) + 1 if store.row_count("users") else 0
    new = dense_rank_by(counts.join(known, "user_name", "left_anti"), [F.desc("review_count"), F.asc("user_name")], "place")
    index = counts.join(known, "user_name").unionByName(
        new.select("user_name", "review_count", (F.col("place") + free).cast("int").alias("user_id")))
    return attach_user_ids(clean, index, clean.count())


def update_store(export: DataFrame, root: str, rounds: int = 2, reg_param: float = DEFAULT_REG) -> dict | None:
    """Bring a stored build up to date with a later export of raw review rows.

    The export's clean rows are stored beside the earlier ones, which aren't
    written again; catalog and reviewer table are merged from their statistics,
    and training continues from the stored vectors over all reviews. All of it is
    written to a folder of its own and counts only once the update is listed,
    so a failed one leaves the store as it was, and of two at a time one fails.

    Returns the listed entry, with the model's RMSE on the export's rows before
    and after, or None if an export with the same rows was applied already.
    Raises RuntimeError if training didn't lower that error.
    """
    spark, digest = export.sparkSession, _digest(export)
    listed, updates = store_updates(spark, root)
    if any(u["export"] == digest for u in updates):
        return None
    store, name = load_store(spark, root), f"update-{uuid.uuid4().hex[:12]}"
    folder = join_path(root, name)
    write = lambda df, table: write_audited(df, join_path(folder, table), table)

    rows = write(_new_reviews(store, export), "reviews")
    write(merge_stats(store.users, user_table(rows)), "users")
    old = spark.read.parquet(join_path(root, updates[-1]["folder"], "name_stats")) if updates and updates[-1]["folder"] else item_name_stats(store.reviews)
    write(catalog_from_name_stats(write(merge_stats(old, item_name_stats(rows)), "name_stats")), "items")

    before, triples = store.model(), ["user_id", "game_id", "rating"]
    after = continue_training(before, store.reviews.select(*triples).unionByName(rows.select(*triples)), rounds, reg_param)
    after.save(join_path(folder, "model"))
    scored = after.transform(before.transform(rows.select(*triples)).withColumnRenamed("prediction", "earlier"))
    error = lambda c: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(c), 2)))
    rmse_before, rmse_after = scored.agg(error("earlier"), error("prediction")).first()
    if rmse_before is not None and not rmse_after < rmse_before:
        raise RuntimeError(f"training on all reviews left the error on the new ones at {rmse_after}, from {rmse_before}")
    entry = {"export": digest, "folder": name, "rmse_before": rmse_before, "rmse_after": rmse_after}
    write_json(spark, join_path(listed, str(len(updates) + 1)), entry)
    return entry


_OPEN: dict[tuple, ReviewStore] = {}


def _store_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names the application and the state of the folder's reviews, so replaced data is read anew."""
    return spark.sparkContext.applicationId, data_dir, input_version(spark, find_review_rows(spark, data_dir)[0])


def open_store(spark: SparkSession, data_dir: str) -> ReviewStore:
    """The store built from ``data_dir``'s review_rows in this application.

    Built once per application and state of the input files under the shared checkpoint
    folder, then reused by every query of the session.
    """
    key = _store_key(spark, data_dir)
    if key not in _OPEN:
        _OPEN[key] = new_store(spark, data_dir)
    return _OPEN[key]


def new_store(spark: SparkSession, data_dir: str) -> ReviewStore:
    """Clean ``data_dir``'s review_rows into a fresh store; later queries of the
    application reuse it unless one was already open for that folder."""
    store = build_review_store(raw_reviews(spark, data_dir), scratch_path(spark, "store"))
    _OPEN.setdefault(_store_key(spark, data_dir), store)
    return store


def build_store(raw: DataFrame, root: str, overwrite: bool = False, **model_params) -> DataFrame:
    """One job: reviews, items, users and model under ``root``, with stored row counts.

    Fails if ``root`` exists unless ``overwrite``. Each table is read back
    and its count checked before the next step uses it.
    """
    spark = raw.sparkSession
    if not overwrite and path_exists(spark, root):
        raise FileExistsError(f"store root exists: {root}")
    store = build_review_store(raw, root, overwrite)
    model = store.model(**model_params)
    counts = [("reviews", store.report["rows_kept"]),
              ("items", store.row_count("items")),
              ("users", store.row_count("users")),
              ("user_factors", model.user_count()),
              ("item_factors", model.item_count())]
    write_json(spark, join_path(root, "build"), {"id": uuid.uuid4().hex[:12]}, overwrite)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
