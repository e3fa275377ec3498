"""Licence scan by diagonal voting.

Every text's words are hashed in rolling pairs and joined to the positions of
the same pairs in a short list of licence phrases. A pair at word p of the text
and word q of a phrase votes for the phrase to start at p - q, its diagonal; a
phrase that stands in the text in full gets all its votes on one diagonal. For
long phrases, votes on neighbouring diagonals are added up, so that an inserted
or missing word doesn't hide them. The words of each span are then compared
with the phrase: equal for a full match, at most three tenths of the
characters edited for a near one.

Words are runs of letters a-z, digits and non-ASCII characters after A-Z is
lower-cased. Null and empty texts have no words and no licence. Everything is
done per row, so ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludorank.sources.tables import read_table

# The phrases every scan counts, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# More names and opening words of common licences.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "apache license version 2 0": "apache-2.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
}
NEAR_WORDS = 8  # phrases of as many words may match nearly
NEAR_VOTES = 0.6
NEAR_EDITS = 0.3
_END = 0  # hash that stands for the end of a text, which every row reaches


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _pair_hashes(words: str) -> Column:
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _positions(spark: SparkSession, base: dict[str, str], more: dict[str, str]) -> DataFrame:
    """hash, phrase, label, base, n_pairs and place for each word pair of each phrase, and the end mark."""
    rows = [(phrase, label, k == 0) for k, group in enumerate((base, more)) for phrase, label in group.items()]
    phrases = spark.createDataFrame(rows, "phrase string, label string, base boolean").withColumn("words", F.split("phrase", " "))
    n = F.size("words") - 1
    pairs = (phrases.select("phrase", "label", "base", n.alias("n_pairs"), F.posexplode(F.slice(_pair_hashes("words"), 1, n)).alias("place", "hash")))
    end = spark.range(1).select(F.lit(None).cast("string").alias("phrase"), F.lit(None).cast("string").alias("label"),
                                F.lit(False).alias("base"), F.lit(0).alias("n_pairs"), F.lit(0).alias("place"), F.lit(_END).cast("long").alias("hash"))
    return pairs.unionByName(end)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  base: dict[str, str] = BASE_PHRASES, more: dict[str, str] = MORE_PHRASES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and ``spans``, an array of (label, base, start, likeness) by start.

    Phrases are lower-case words with single spaces, two or more each.
    """
    worded = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), _words(F.col(text_col)).alias("words"))
    pairs = worded.select("row", "doc_id", "words", F.posexplode(
        F.concat(_pair_hashes("words"), F.array(F.lit(_END).cast("long")))).alias("at", "hash"))
    start = F.col("at") - F.col("place")
    span = F.concat_ws(" ", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n_pairs") + 1))
    # The phrases are a fixed short list.
    votes = (pairs.join(F.broadcast(_positions(docs.sparkSession, base, more)), "hash")
             .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "phrase", "label", "base", "n_pairs",
                     start.cast("long").alias("start"), F.when(F.col("phrase").isNotNull(), span).alias("span")))
    keys = ["row", "doc_id", "n_words", "phrase", "label", "base", "n_pairs"]
    diagonals = votes.groupBy(*keys, "start", "span").agg(F.count(F.lit(1)).alias("votes"))
    along = Window.partitionBy("row", "phrase").orderBy("start")
    beside = sum(F.when(F.abs(F.col("start") - near("start").over(along)) <= 2, near("votes").over(along)).otherwise(0)
                 for near in (F.lag, F.lead))
    likeness = 1 - F.levenshtein("span", "phrase") / F.greatest(F.length("span"), F.length("phrase"))
    exact = F.col("span") == F.col("phrase")
    nearly = (~F.col("base") & (F.col("n_pairs") >= NEAR_WORDS - 1) & (F.col("votes") + F.col("beside") >= NEAR_VOTES * F.col("n_pairs"))
              & (likeness >= 1 - NEAR_EDITS))
    found = F.when(exact | nearly, F.struct("start", "label", "base", likeness.alias("likeness")))
    return (diagonals.withColumn("beside", beside).groupBy("row", "doc_id", "n_words")
            .agg(F.sort_array(F.collect_list(found)).alias("spans")).drop("row"))


def summarise_licenses(scanned: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The score is the likeness of the best span, 0 without any.
    """
    base = F.filter("spans", lambda s: s["base"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.get(base, F.lit(0))["start"].alias("first_word"),
        F.get(base, F.size(base) - 1)["start"].alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["likeness"])), F.lit(0.0)).alias("score"))


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases in every text of ``documents``."""
    return summarise_licenses(scan_licenses(read_table(spark, data_dir, "documents")))
