"""Exact top-k search against brute force over small made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludorank.llm import topk_search
from ludorank.llm.topk_search import best_in_shard, integer_terms, top_k

ROWS = "id bigint, terms array<bigint>"


def plain(queries, vectors, k):
    out = []
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors.items() if v != q)
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up(n, width, draw):
    """Mostly sparse vectors, many of them equal, some short, and some far longer than others."""
    rows = {i: [draw.choice([0, 0, draw.randrange(-9, 10)]) for _ in range(width)] for i in range(n)}
    return rows | {n + i: [3] * width for i in range(40)} | {n + 50: [], n + 51: [7], n + 52: [500] * width}


@pytest.mark.parametrize("shard, block", [(2048, 16_384), (20, 7)])
def test_equals_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", block)
    vectors = made_up(200, 12, random.Random(8))
    queries = {i: x for i, x in vectors.items() if i % 9 == 0}
    table = lambda rows: spark.createDataFrame([(*r, "extra") for r in rows.items()], ROWS + ", score string")
    assert sorted(map(tuple, top_k(table(queries), table(vectors), 5).collect())) == plain(queries, vectors, 5)


def test_pruning_loses_nothing():
    """With the k-th score as floor, a shard still gives every vector that reaches it."""
    vectors = np.array([x for x in made_up(500, 16, random.Random(2)).values() if len(x) == 16])
    ids, queries = np.arange(len(vectors)), vectors[::7]
    scores = np.where(ids[::7, None] == ids, -(1 << 40), queries @ vectors.T)
    floors = np.sort(scores, axis=1)[:, -4]
    q, v, score = best_in_shard(queries, ids[::7], floors, vectors, ids, len(ids))
    assert sorted(zip(q, v)) == sorted(zip(*np.nonzero(scores >= floors[:, None])))
    assert (score == scores[q, v]).all()


def test_odd_rows(spark):
    big = 1 << 62
    rows = [(1, [big, 1]), (2, [big, 2]), (3, None), (None, [1, 1]), (4, [5, 5]), (4, [0, 5]), (4, [0, 5])]
    table = spark.createDataFrame(rows, ROWS)
    got = sorted(map(tuple, top_k(table, table, 9).collect()))
    limit = (1 << 63) - 1
    assert got == [(1, 1, 2, limit), (1, 2, 4, 5), (2, 1, 1, limit), (2, 2, 4, 10), (4, 1, 2, 10), (4, 2, 1, 5)]
    assert top_k(table.limit(0), table, 3).isEmpty() and top_k(table, table.limit(0), 3).isEmpty()


def test_terms_are_rounded_down(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("-inf")],), ([None, 1.0],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(integer_terms(F.col("v"), 64)).collect()
    assert [r[0] for r in got] == [[32, -1], None, None, None, None, []]
