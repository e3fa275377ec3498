"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are bags of weighted terms, one for each dimension. A shard of vectors
keeps them term by term, so it knows the most that each term can add to a
query's score. For a block of queries the terms are ordered by that bound. The
last terms that together can't lift a vector to a query's current k-th score
are non-essential: only the others are summed for all vectors of the shard, and
the rest is looked up for those that can still compete, fewer after each step.

The k-th score to beat comes from one shard that every query searches first.
All other shards are then searched independently, and their best k are merged.
Queries and vectors meet in blocks of bounded size, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludorank.llm.staging import stage
from ludorank.sources.tables import read_table

SHARD_ROWS = 2048
BLOCK_QUERIES = 16_384
QUERIES_AT_ONCE = 256
PROBED_TERMS = 4
UNBEATEN = -(1 << 63)

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def integer_terms(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down; null for vectors that are null or hold null, NaN or infinity."""
    x = F.transform(vector, lambda v: v.cast("double"))
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~unusable, F.transform(x, lambda v: F.floor(v * factor).cast("long")))


def _matrix(terms: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, those of shorter vectors filled up with zeros."""
    sizes, values = terms.value_lengths().to_numpy(), terms.flatten().to_numpy()
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Places of queries and of their best k vectors, with scores; none below the query's floor.

    Rows are integer vectors. A vector with the query's id isn't found.
    """
    largest = max((abs(int(f(x))) for x in (queries, vectors) if x.size for f in (np.min, np.max)), default=0)
    exact = np.float64 if 2 * largest * largest * queries.shape[1] < 1 << 53 else object
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    most = np.maximum(queries * vectors.max(axis=0, initial=0), queries * vectors.min(axis=0, initial=0))
    order = np.argsort(-most.sum(axis=0), kind="stable")
    queries, vectors, most = queries[:, order], vectors[:, order], most[:, order]
    # What the terms from each place on can add at most.
    rest = np.concatenate([np.cumsum(most[:, ::-1], axis=1)[:, ::-1], np.zeros((len(most), 1), exact)], axis=1)
    essential = int((rest >= floors[:, None]).sum(axis=1).clip(max=len(order)).max(initial=0))

    scores = queries[:, :essential] @ vectors[:, :essential].T
    rivals = (scores + rest[:, essential, None] >= floors[:, None]) & (query_ids[:, None] != ids)
    q, v = np.nonzero(rivals)
    score = scores[q, v]
    for at in range(essential, len(order), PROBED_TERMS):
        to = min(at + PROBED_TERMS, len(order))
        score = score + (queries[q, at:to] * vectors[v, at:to]).sum(axis=1)
        still = score + rest[q, to] >= floors[q]
        q, v, score = q[still], v[still], score[still]
    score = score.clip(UNBEATEN, (1 << 63) - 1).astype(np.int64) if exact is object else score.astype(np.int64)
    order = np.lexsort((ids[v], ~score, q))  # ~ turns the order round without overflow
    q, v, score = q[order], v[order], score[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return q[top], v[top], score[top]


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best k of each shard for each query. Queries come with ``block`` and ``shards``, vectors with ``shard`` and ``blocks``."""
    def search(group: pa.Table) -> pa.Table:
        width = max(group.column("terms").combine_chunks().value_lengths().to_numpy(), default=0)
        sides = [group.filter(group.column("asks") if asks else pc.invert(group.column("asks"))).combine_chunks() for asks in (True, False)]
        (query_ids, ids), (asked, terms) = ([s.column(c) for s in sides] for c in ("id", "terms"))
        query_ids, ids, floors = query_ids.to_numpy(), ids.to_numpy(), sides[0].column("floor").to_numpy()
        vectors, found = _matrix(terms.combine_chunks(), width), []
        for at in range(0, len(query_ids), QUERIES_AT_ONCE):
            own = slice(at, at + QUERIES_AT_ONCE)
            q, v, score = best_in_shard(_matrix(asked.slice(at, QUERIES_AT_ONCE).combine_chunks(), width), query_ids[own], floors[own], vectors, ids, k)
            found.append((query_ids[own][q], ids[v], score))
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    asking = queries.select("id", "terms", "floor", F.lit(True).alias("asks"), "block", F.explode("shards").alias("shard"))
    asked = vectors.select("id", "terms", F.lit(0).cast("long").alias("floor"), F.lit(False).alias("asks"), F.explode("blocks").alias("block"), "shard")
    return asking.unionByName(asked).groupBy("block", "shard").applyInArrow(search, _FOUND)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Per query its ``k`` vectors of highest inner product: query_id, rank from 1, vec_id and score.

    Both tables have a bigint ``id`` and an array of bigint ``terms``; more
    columns are ignored. Ties go to the smaller id. A vector with the query's
    own id isn't found; with fewer others than ``k``, all are. Rows without id or
    terms take no part, and of rows that repeat an id only the one with the
    smallest terms does. Missing terms of shorter vectors are zeros. Scores
    beyond 64 bits become the nearest number of 64 bits.
    """
    own = lambda rows: rows.where("id is not null and terms is not null").groupBy("id").agg(F.min("terms").alias("terms"))
    vectors, queries = stage(own(vectors), "vectors"), stage(own(queries), "queries")
    shards, blocks = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, SHARD_ROWS), (queries, BLOCK_QUERIES)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    numbers = lambda start, n: F.sequence(F.lit(start), F.lit(n - 1)) if n > start else F.array().cast("array<int>")
    vectors = vectors.withColumns({"shard": part(shards), "blocks": numbers(0, blocks)})
    queries = queries.withColumn("block", part(blocks))

    first = stage(_search(queries.withColumns({"floor": F.lit(UNBEATEN), "shards": numbers(0, 1)}), vectors.where("shard = 0"), k), "first-shard")
    floors = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("found")).where(F.col("found") >= k)
    floored = (queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left")
               .withColumns({"floor": F.coalesce("kth", F.lit(UNBEATEN)), "shards": numbers(1, shards)}))
    found = first.unionByName(_search(floored, vectors.where("shard > 0"), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth of the ``embeddings``, by id, the 20 others of highest inner product, in 64ths."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), integer_terms(F.col("embedding"), 64).alias("terms"))
    return top_k(vectors.where("id % 20 = 0"), vectors, 20)
