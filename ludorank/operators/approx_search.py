"""Approximate top-k games per reviewer by cluster-pruned inner-product search.

Exact top-k scores every reviewer against every game. Here games are grouped
by MLlib k-means over their factor vectors. For a reviewer u and a cluster
with centre c and radius R (the largest distance of a member from c), every
member v satisfies u.v <= u.c + |u| R, so clusters can be ranked by this upper
bound and only the best few searched.

Reviewers are range-partitioned by their best cluster, so an Arrow batch
holds reviewers that want the same clusters; each batch is scored against the
union of its reviewers' top clusters only, and the exact top-k is taken over
those candidates, visiting clusters best bound first and stopping as soon as
no remaining cluster can change any reviewer's top k. Returned scores are
exact dot products; an optional ``probe`` budget caps the clusters visited,
trading recall for a hard bound on work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ludorank.operators.factors import FactorModel
from ludorank.operators.joins import BROADCAST_ROW_LIMIT
from ludorank.operators.recommend import recommend_for_all_users
from ludorank.operators.topk import add_better, as_matrix, keep_best

MAX_CLUSTERS = 1024


def _clusters(items: DataFrame, n_items: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    k = max(1, min(MAX_CLUSTERS, int(math.sqrt(n_items))))
    vec = items.select("id", "features", array_to_vector("features").alias("v"))
    model = KMeans(k=k, seed=seed, featuresCol="v", predictionCol="cluster", maxIter=20).fit(vec)
    centres = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    return model.transform(vec).select("id", "features", "cluster"), centres


def approx_recommend_for_all_users(model: FactorModel, k: int = 10, probe: int | None = None,
                                   seed: int = 42) -> DataFrame:
    """user_id, rank, game_id, prediction: top-k by a pruned search, exact scores.

    Clusters are visited best bound first until no unvisited cluster can beat
    any reviewer's k-th score, so without ``probe`` the result is the exact
    top-k (ties may pick other games of equal score). ``probe`` caps the
    clusters visited per batch, bounding work at the cost of recall.
    """
    spark = model.user_factors.sparkSession
    n_items = model.item_count()
    if n_items > BROADCAST_ROW_LIMIT:
        # Too many games to hold on every executor: rank exactly, in chunks.
        return recommend_for_all_users(model, k)
    items, centres = _clusters(model.item_factors, n_items, seed)
    n_clusters = len(centres)
    pdf = items.toPandas().sort_values("id")
    ids = pdf["id"].to_numpy(dtype=np.int64)
    vecs = as_matrix(pdf["features"], centres.shape[1])
    member = pdf["cluster"].to_numpy(dtype=np.int64)
    radius = np.zeros(n_clusters)
    np.maximum.at(radius, member, np.linalg.norm(vecs - centres[member], axis=1))
    bc = spark.sparkContext.broadcast({"ids": ids, "vecs": vecs, "member": member,
                                       "centres": centres, "radius": radius,
                                       "offset": float(model.offset)})

    def best_cluster(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        d = bc.value
        for b in batches:
            u = as_matrix(b["features"], d["vecs"].shape[1])
            bound = u @ d["centres"].T + np.linalg.norm(u, axis=1)[:, None] * d["radius"][None, :]
            yield b.assign(best=np.argmax(bound, axis=1).astype(np.int32) if len(b) else [])

    users = model.user_factors.select("id", "features").mapInPandas(
        best_cluster, "id int, features array<float>, best int")
    # Reviewers wanting the same clusters end up in the same Arrow batches.
    # The id splits a cluster that many reviewers prefer over several tasks.
    ordered = users.repartitionByRange("best", "id").sortWithinPartitions("best", "id")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        d = bc.value
        members = [np.flatnonzero(d["member"] == j) for j in range(len(d["radius"]))]
        for b in batches:
            if len(b) == 0:
                continue
            u = as_matrix(b["features"], d["vecs"].shape[1])
            bound = u @ d["centres"].T + np.linalg.norm(u, axis=1)[:, None] * d["radius"][None, :]
            want = min(k, len(d["ids"]))
            best_s = np.full((len(b), 0), -np.inf, dtype=np.float32)
            best_c = np.zeros((len(b), 0), dtype=np.int64)
            visited = 0
            order = np.argsort(-bound.max(axis=0))
            step = max(1, len(order) // 8)
            for g in range(0, len(order), step):
                if best_s.shape[1] >= want:
                    rest = bound.max(axis=1) + d["offset"]
                    # Every unvisited member scores at most ``rest``: the top-k is final.
                    if np.all(best_s[:, want - 1] >= rest.astype(np.float32)):
                        break
                    if probe is not None and visited >= probe:
                        break
                group = order[g:g + step]
                bound[:, group] = -np.inf
                rows = np.concatenate([members[j] for j in group])
                visited += len(group)
                if len(rows) == 0:
                    continue
                s = (u @ d["vecs"][rows].T + d["offset"]).astype(np.float32)
                if best_s.shape[1] == want:
                    add_better(best_s, best_c, s, d["ids"][rows])
                    continue
                all_s = np.concatenate([best_s, s], axis=1)
                all_c = np.concatenate([best_c, np.broadcast_to(d["ids"][rows], s.shape)], axis=1)
                best_s, best_c = keep_best(all_s, all_c, min(want, all_s.shape[1]))
            n = best_s.shape[1]
            yield pd.DataFrame({"user_id": np.repeat(b["id"].to_numpy(), n).astype(np.int32),
                                "rank": np.tile(np.arange(1, n + 1), len(b)).astype(np.int32),
                                "game_id": best_c.reshape(-1).astype(np.int32),
                                "prediction": best_s.reshape(-1)})

    return ordered.mapInPandas(search, "user_id int, rank int, game_id int, prediction float")
