"""Dense 0-based ids by descending frequency, ties by key in code-point order.

This is the ordering MLlib's ``StringIndexer`` uses by default, but the fit
here never holds the keys on the driver and never runs a global window in a
single task:

1. count rows per key (hash aggregate with map-side partial counts, so a key
   holding a third of all rows costs no more than any other);
2. range-partition the per-key counts on (count desc, key asc) and sort
   within partitions; the partitions are then globally ordered;
3. stamp every row with ``monotonically_increasing_id``, which encodes
   (partition, position), and write the stamped table to the shared
   checkpoint folder in the same pass. Range boundaries are sampled, so the
   stamps must be fixed by one evaluation; the written table fixes them and
   cuts the lineage;
4. the per-partition row counts (one row per partition) give each
   partition's offset, which is broadcast back.

Spark string ordering compares UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludorank.session import scratch_path

_POSITION_BITS = 33


def frequency_index(df: DataFrame, key: str, index_col: str, count_col: str = "key_count") -> DataFrame:
    """One row per distinct non-null ``key``: key, its row count and its dense index.

    Index 0 is the most frequent key; ties go to the smaller key. The result
    is backed by a table written to the checkpoint folder and is stable
    across evaluations.
    """
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias(count_col)))
    ranked = dense_rank_by(counts, [F.desc(count_col), F.asc(key)], index_col)
    return ranked.withColumn(index_col, F.col(index_col).cast("int"))


def dense_rank_by(df: DataFrame, order: list, index_col: str, keep: list[str] | None = None) -> DataFrame:
    """Append a gap-free 0-based bigint ``index_col`` following ``order`` (must be a total order).

    With ``keep`` only these columns are stored and returned; the others serve the order alone.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rank")
    # One pass: range-partition, sort each partition, stamp (partition,
    # position) and write. The stamps are fixed in the written table, so later
    # reads may split or reorder its files freely.
    (df.repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .select(*(keep or df.columns), F.monotonically_increasing_id().alias("_mid"))
     .write.parquet(path))
    located = (spark.read.parquet(path)
               .withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    # One row per partition: a proven-small table, safe to broadcast.
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")))
            .drop("_mid", "_part", "_pos", "_offset"))
