"""Skew-split joins, batch catalog refresh, streaming serving and incremental factors."""

import glob
import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from helpers import assert_same_rows
from ludorank.operators.catalog import item_name_stats
from ludorank.operators.joins import lookup_join
from ludorank.sources.reviews import read_review_rows


def test_hot_keys_split_off_give_the_same_join(spark):
    fact = spark.createDataFrame([("hot", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(6000)],
                                 "name string, v int").repartition(7)
    dim = fact.groupBy("name").agg(F.count(F.lit(1)).alias("w")).withColumn("id", F.length("name"))
    plain = fact.join(dim, "name").toPandas()
    split = lookup_join(fact, dim, "name", dim_rows=51, weight_col="w", total_weight=9000,
                        broadcast_limit=10)
    assert_same_rows(split.select(*plain.columns).toPandas(), plain)


def test_prepare_with_hot_reviewers_split_off_matches_broadcast(spark, data_root):
    from ludorank.plans.prepare import clean_with_ids
    raw = read_review_rows(spark, f"{data_root}/odd/review_rows.parquet")
    wide, report = clean_with_ids(raw)
    split, _ = clean_with_ids(raw, broadcast_limit=10)
    assert split.count() == report["rows_kept"]
    assert_same_rows(split.toPandas(), wide.toPandas())
