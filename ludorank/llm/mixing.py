"""Mixing sources of documents to target weights by repetition.

Each source gets a target number of words: its weight's share of all words,
but at most `MOST_REPEATS` times what it has, the excess going to the others by
weight. The target over the source's own words is its repetition rate. Every
document is emitted floor(rate) times, plus once more with a probability equal
to the fraction, drawn from a hash of its id, so that reruns agree. A source of
few or very unequal documents could miss its target by chance; so `SEEDS` seeds
are tried for each source, and the one that comes nearest is used.

A null source is a source of its own. Documents without words (null and empty
texts included) have size 0 and follow their source's rate like any other; a
source without words at all has rate 0. Rows that repeat an id share its draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludorank.llm.staging import stage
from ludorank.sources.tables import read_table

MOST_REPEATS = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Stored rows (doc_id, source, size in words), one for each document."""
    return stage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")), "sizes")


def source_totals(sized: DataFrame) -> DataFrame:
    """Words per source: source, source_size."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def cyclic_weights(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: sources in code-point order, null last, take the weights in turn.

    One task orders the sources, of which there is one row each.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                    (place % len(weights) + 1).cast("int")))


def repetition_rates(weighted: DataFrame) -> DataFrame:
    """Add ``target`` and ``rate`` to a table of (source, source_size, weight).

    The weight's worth in words rises until the capped and uncapped targets
    together make up all words; each pass caps at least one more source, and
    only three sums leave the table.
    """
    weighted = stage(weighted, "sources")
    most, worth = MOST_REPEATS * F.col("source_size"), 0.0
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    while True:
        capped = most <= worth * F.col("weight")
        full, free = weighted.agg(F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))).first()
        now = (total - (full or 0)) / free if free else worth
        if now <= worth:
            break
        worth = now
    target = F.least(most.cast("double"), worth * F.col("weight"))
    return (weighted.withColumn("target", target)
            .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_REPEATS)), target / F.col("source_size")))
                        .otherwise(0.0)))


def copies_of(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document is emitted at a repetition rate."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def seeded_rates(sized: DataFrame, weighted: DataFrame) -> DataFrame:
    """Stored repetition rates with each source's ``seed``: source, source_size, weight, target, rate, seed."""
    rates = stage(repetition_rates(weighted), "rates")
    named = rates.withColumnRenamed("source", "_source")
    taken = [F.sum(F.col("size") * copies_of(F.col("doc_id"), F.col("rate"), F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)]
    tried = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source").agg(F.first("target").alias("goal"), *taken)
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("goal")), F.lit(k).alias("seed")) for k in range(SEEDS)])
    seeds = tried.select("_source", F.array_min(misses)["seed"].alias("seed"))
    return stage(rates.join(seeds, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "seeds")


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixture: every document as often as its source's rate has it, columns as they were."""
    rated = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), F.col(source_col).alias("_from")).join(
        rates.select("source", "rate", "seed"), F.col("_from").eqNullSafe(F.col("source")))
    turns = F.array_repeat(F.lit(0), copies_of(F.col("_id"), F.col("rate"), F.col("seed")))
    return rated.select("_doc", F.explode(turns)).select("_doc.*")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies and the words taken."""
    sized = document_sizes(docs, id_col, source_col, text_col)
    rates = seeded_rates(sized, cyclic_weights(source_totals(sized), weights)).withColumnRenamed("source", "_source")
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies_of(F.col("doc_id"), F.col("rate"), F.col("seed")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixing_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mixture of weights 1, 2, 3 in turn takes each row of ``documents``."""
    return mixing_plan(read_table(spark, data_dir, "documents"))
