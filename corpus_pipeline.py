"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is
stored before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm import exact_dedup, language_id, mixing, near_dedup, tokens
from ludorank.llm.staging import stage
from ludorank.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the labelled ones teach."""
    # Documents can be long; batches of ten thousand, the default, would strain the workers' memory.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    models = language_id.train(docs)
    # Documents may have a column of any name, so they are kept apart from the answer.
    rows = docs.select(F.struct("*").alias("document"), "text")
    return language_id.identify(rows, models).where("not language.rejected").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of words follow weights 1, 2, 3 in turn."""
    sized = mixing.document_sizes(docs)
    return mixing.mix(docs, mixing.seeded_rates(sized, mixing.cyclic_weights(mixing.source_totals(sized))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text again."""
    both = tokens.encode_and_decode(docs.select("doc_id", "source", "lang", "text"), tokens.default_vocabulary())
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "source", "lang", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", whole.alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
