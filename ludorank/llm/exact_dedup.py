"""Exact duplicates of texts, with frequent texts handled apart from the rest.

A digest that very many rows share would send them all to one task. So a
Misra-Gries summary of `COUNTERS` counters per task finds every digest that
may hold a large share of the rows. The exact size and winner of each are then
counted (a grouped aggregate that combines before the shuffle), and this short
table is broadcast: rows with a frequent digest are settled where they are
read. Only the remaining digests, each of at most 2 / COUNTERS of all rows,
are shuffled to meet their like.

Texts are equal when their UTF-8 bytes are; a null counts as an empty text.
The largest document id of a group wins; ids may repeat, and a row without an
id wins only where no row of its group has one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludorank.llm.staging import stage
from ludorank.sources.tables import read_table

COUNTERS = 1024


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Misra-Gries over one task's digests: a count falls short by at most rows / COUNTERS."""
    held: Counter[bytes] = Counter()
    for batch in batches:
        counted = batch.column("digest").value_counts()
        held.update(dict(zip(counted.field("values").to_pylist(), counted.field("counts").to_pylist())))
        if len(held) > COUNTERS:
            # Taking the same amount off every count drops at least all but COUNTERS of them.
            least = held.most_common(COUNTERS + 1)[-1][1]
            held = Counter({k: n - least for k, n in held.items() if n > least})
    yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                     ["digest", "seen"])


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Every digest of over 2 / COUNTERS of all rows, and at most COUNTERS digests in all."""
    rows = digests.count()
    return (digests.select("digest").mapInArrow(_summarise, "digest binary, seen bigint")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") > rows / COUNTERS).select("digest"))


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256))


def _winners(digests: DataFrame) -> DataFrame:
    """digest, keep_id and group_size of the frequent digests; at most COUNTERS rows."""
    frequent = stage(frequent_digests(digests), "frequent")
    return stage(digests.join(F.broadcast(frequent), "digest").groupBy("digest")
                 .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "winners")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = stage(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest")), "digests")
    winners = _winners(digests)
    settled = digests.join(F.broadcast(winners), "digest")
    alike = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("keep_id", F.max("doc_id").over(alike))
            .withColumn("group_size", F.count(F.lit(1)).over(alike)))
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each text, columns as they were.

    Losers of frequent texts go before the shuffle. Of rows that repeat the
    winner's id and text, one stays.
    """
    own = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest"))
    winners = _winners(stage(own.select("doc_id", "digest"), "digests"))
    left = (own.join(F.broadcast(winners.select("digest", "keep_id", F.lit(True).alias("frequent"))), "digest", "left")
            .where(F.col("frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    order = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("doc.*")


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts in the whole ``documents`` table."""
    return exact_copies(read_table(spark, data_dir, "documents"))
