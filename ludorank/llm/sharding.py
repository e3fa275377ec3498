"""Shards of bounded size by extendible hashing.

Documents are hashed, and a directory over the leading bits of the hash says
which shard each belongs to. It starts with one bucket; only buckets over the
byte limit are split on one more bit, until every shard fits. Small shards keep
short prefixes, so growing the data splits some shards and leaves the rest.

The hash covers id and text, so rows that merely share an id part; identical
rows can't, and a shard that holds nothing but copies of one row, or one
document over the limit, is the only kind that may exceed it (``over_limit``).
Null ids and texts hash like any other value and have no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm.staging import small, stage
from ludorank.sources.tables import read_table

SHARD_BYTES = 16 << 20
BITS_AT_ONCE = 12


def _prefix(bits: Column | int) -> Column:
    """The hash's leading bits as a number; 0 for no bits."""
    return F.expr(f"if({bits} = 0, 0L, shiftrightunsigned(hash, 64 - {bits}))")


def directory(hashed: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Shards (depth, prefix, shard_bytes, shard_rows) for rows of (hash, bytes).

    Bytes are summed per long prefix first; shorter prefixes add those sums up.
    A prefix is a shard if it fits and the one a bit shorter doesn't. What
    doesn't fit even at the longest prefix is looked at again with more bits.
    """
    shards, low, left = None, 0, hashed
    while True:
        high = min(low + BITS_AT_ONCE, 64)
        leaves = stage(left.groupBy(_prefix(high).alias("leaf"))
                       .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"),
                            F.min("hash").alias("least"), F.max("hash").alias("most")), "leaves")
        levels = (leaves.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
                  .withColumn("prefix", F.expr(f"if(depth = 0, 0L, shiftrightunsigned(leaf, {high} - depth))"))
                  .groupBy("depth", "prefix")
                  .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
                       F.min("least").alias("least"), F.max("most").alias("most")))
        # Nothing can part rows of one hash.
        levels = stage(levels.withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("least") == F.col("most"))), "levels")
        split = levels.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
        found = levels.where("fits")
        top = found.where(F.col("depth") == 0)
        below = (found.withColumn("above", F.shiftrightunsigned("prefix", 1))
                 .join(split, ["depth", "above"], "left_semi"))
        cols = ["depth", "prefix", "shard_bytes", "shard_rows"]
        now = top.select(*cols).unionByName(below.select(*cols))
        shards = now if shards is None else shards.unionByName(now)
        more = levels.where((F.col("depth") == high) & ~F.col("fits")).select(F.col("prefix").alias("open"))
        if more.isEmpty():
            return stage(shards, "directory")
        left = left.join(more, _prefix(high) == F.col("open"), "left_semi")
        low = high


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``shard``: name, depth, bytes, rows, over_limit.

    The name is the shard's hash prefix in binary digits; it's empty if one shard holds all.
    """
    text = F.col(text_col).cast("string")
    hash_of = F.xxhash64(F.col(id_col), text)
    sizes = stage(docs.select(hash_of.alias("hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")), "hashes")
    shards = directory(sizes, limit)
    # The lookup table is indexed by as many bits as the number of shards asks
    # for. A shorter prefix fills several of its cells; longer ones share a cell.
    bits = max(shards.count(), 1).bit_length()
    cells = F.when(F.col("depth") >= bits, F.array(F.expr(f"shiftright(prefix, greatest(depth - {bits}, 0))"))).otherwise(
        F.expr(f"sequence(shiftleft(prefix, greatest({bits} - depth, 0)), shiftleft(prefix + 1, greatest({bits} - depth, 0)) - 1)"))
    name = F.expr("if(depth = 0, '', right(lpad(bin(prefix), 64, '0'), depth))")
    entries = shards.select(F.explode(cells).alias("_cell"), F.col("depth").alias("_depth"), F.col("prefix").alias("_prefix"), F.struct(
        name.alias("name"), F.col("depth"), F.col("shard_bytes").alias("bytes"), F.col("shard_rows").alias("rows"),
        (F.col("shard_bytes") > limit).alias("over_limit")).alias("_shard"))
    keyed = docs.select(F.struct("*").alias("_doc"), hash_of.alias("_hash"),
                        F.shiftrightunsigned(hash_of, 64 - bits).alias("_key"))
    own = F.expr("if(_depth = 0, 0L, shiftrightunsigned(_hash, 64 - _depth)) = _prefix")
    return (keyed.join(small(entries, 100_000), (F.col("_key") == F.col("_cell")) & own)
            .select("_doc.*", F.col("_shard").alias("shard")))


def assign_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``: doc_id, shard, depth, shard_bytes, shard_rows, over_limit."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", F.col("shard.name").alias("shard"), "shard.depth", F.col("shard.bytes").alias("shard_bytes"),
                         F.col("shard.rows").alias("shard_rows"), "shard.over_limit")
