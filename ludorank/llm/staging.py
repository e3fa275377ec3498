"""Intermediate tables in the shared checkpoint folder.

A staged table cuts lineage: later steps read it instead of computing it
again, and it outlives any executor. Staged tables stay until the checkpoint
folder is cleaned, since the DataFrames an operation returns read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludorank.session import scratch_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and return the stored table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(keys: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a staged table of fixed-width keys for broadcast if it has at most ``max_rows`` rows.

    Beyond that it is returned as it is, and the join shuffles.
    """
    return F.broadcast(keys) if keys.limit(max_rows + 1).count() <= max_rows else keys


def join_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` with a staged table on doc_id, which may be null, and text_hash: a semi or anti join."""
    keys = small(keys.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("like")))
    return rows.join(keys, (F.col("text_hash") == F.col("like")) & F.col("doc_id").eqNullSafe(F.col("of")), how)


def without_repeats(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with one left of each doc_id and text_hash in ``repeated``, a staged table; only these are shuffled."""
    return join_keys(rows, repeated, "left_anti").union(
        join_keys(rows, repeated, "left_semi").dropDuplicates(["doc_id", "text_hash"]))
