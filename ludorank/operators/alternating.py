"""Alternating least squares that reads the ratings once per round.

The ratings are stored once with one row per reviewer, who has one entry per
game at most. A round is one pass over that table: each task gets all game
vectors, solves its reviewers, and adds what they contribute to the games'
normal equations. Only these sums are shuffled, so a round moves some numbers
per game and task, however many reviewers there are, and no reviewer's vector
leaves its task before training has ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludorank.session import in_session, scratch_path, single_use_session

# Numbers that a task holds for the sums of games; more games take several passes a round.
_SUM_CELLS = 1 << 25
# Numbers shuffled by packing above which its files are deleted as soon as it ends.
_KEPT_CELLS = 1 << 26
# Games whose sums travel as one row.
_SLICE = 1024


_COLUMNS = {"id": np.int32, "entries": np.int32, "place": np.int32, "n": np.float64, "total": np.float64,
            "squares": np.float64, "fold": np.int32}


@dataclass(frozen=True)
class PackedRatings:
    """Stored ratings; each row holds the packed `_COLUMNS` of some thousand reviewers.

    These are the reviewers' ids and numbers of entries, then the entries' positions
    in ``game_ids``, rows, rating sums, sums of squares and folds. ``rounds`` is the
    same table for the rounds of training, whose shuffle files are deleted as each ends.
    """

    table: DataFrame
    rounds: DataFrame
    game_ids: np.ndarray


@dataclass(frozen=True)
class Fit:
    """Sums over the reviewers solved for some game vectors; ``held`` ones are over the fold left out."""

    squared_error: float
    penalty: float
    rows: int
    held_squared_error: float
    held_rows: int


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = {c: col.flatten() if pa.types.is_list(col.type) else col for c, col in zip(batch.schema.names, batch.columns)}
        yield pa.RecordBatch.from_pydict({c: pa.array([flat[c].to_numpy().astype(t).tobytes()], pa.binary()) for c, t in _COLUMNS.items()})


def pack_ratings(triples: DataFrame, user_col: str, item_col: str, rating_col: str, game_limit: int,
                 blocks: int, fold: Column | None = None) -> PackedRatings | None:
    """Store the ratings for `item_step`, or return None if there are more games than ``game_limit``."""
    spark = triples.sparkSession
    rows = triples.select(F.col(user_col).cast("int").alias("id"), F.col(item_col).cast("int").alias("game"),
                          F.col(rating_col).cast("double").alias("rating"),
                          (F.lit(-1) if fold is None else fold).cast("int").alias("fold"))
    missing = F.count_if(F.col("id").isNull() | F.col("game").isNull() | F.col("rating").isNull())
    games = rows.groupBy("game").agg(missing.alias("missing"), F.count(F.lit(1)).alias("rows"))
    found = games.agg(F.count(F.lit(1)), F.sum("missing"), F.sum("rows")).first()
    if not found[0]:
        raise ValueError("no ratings to train on")
    if found[1]:
        raise ValueError(f"{found[1]} ratings lack a {user_col}, {item_col} or {rating_col}")
    if found[0] > game_limit:
        return None
    single_use = single_use_session(spark)
    if found[2] * len(_COLUMNS) > _KEPT_CELLS:
        rows = in_session(rows, single_use)
    ids = np.sort(games.select("game").toPandas()["game"].to_numpy(dtype=np.int32))
    places = spark.createDataFrame(pa.table({"game": ids, "place": np.arange(len(ids), dtype=np.int32)}))
    # Ratings are shuffled once: a reviewer's pairs are where all of the reviewer's ratings are.
    pairs = (rows.repartition(blocks, "id").groupBy("id", "game")
             .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("rating").alias("total"),
                  F.sum(F.col("rating") * F.col("rating")).alias("squares"), F.min("fold").alias("fold"))
             .join(F.broadcast(places), "game"))
    entries = ["place", "n", "total", "squares", "fold"]
    path = scratch_path(spark, "packed-ratings")
    (pairs.groupBy("id").agg(F.collect_list(F.struct(*entries)).alias("e"))
     .select("id", F.size("e").alias("entries"), *(F.col(f"e.{c}").alias(c) for c in entries))
     .mapInArrow(_pack, ", ".join(f"{c} binary" for c in _COLUMNS)).write.parquet(path))
    return PackedRatings(spark.read.parquet(path), single_use.read.parquet(path), ids)


def start_vectors(games: int, rank: int, seed: int) -> np.ndarray:
    """Random vectors of length 1, one per game."""
    v = np.random.default_rng(seed).normal(size=(games, rank))
    return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)


def _width(rank: int) -> int:
    return rank * (rank + 1) // 2 + rank + 1


def _systems(vectors: np.ndarray, which: np.ndarray, n: np.ndarray, total: np.ndarray, starts: np.ndarray) -> tuple:
    """Normal equations of each run of entries: the sums of n v v', of total v, and of n.

    ``which`` is the row of v in ``vectors``. Runs of one length are multiplied together.
    """
    rank, length = vectors.shape[1], np.diff(starts, append=len(which))
    left, right = np.empty((len(starts), rank, rank)), np.empty((len(starts), rank))
    by_length = np.argsort(length, kind="stable")
    for runs in np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1):
        at = starts[runs][:, None] + np.arange(length[runs[0]])
        v = vectors[which[at]].astype(np.float64)
        left[runs] = np.matmul((v * n[at][:, :, None]).transpose(0, 2, 1), v)
        right[runs] = np.matmul(total[at][:, None, :], v)[:, 0]
    return left, right, np.add.reduceat(n, starts)


def _solve(left: np.ndarray, right: np.ndarray, n: np.ndarray, reg: float) -> np.ndarray:
    """The least-squares vector of each of the `_systems`, with reg times n as its penalty."""
    penalty = reg * n[:, None, None] * np.eye(left.shape[1])
    return np.linalg.solve(left + penalty, right[:, :, None])[:, :, 0].astype(np.float32)


def _solved(batches: Iterator[pa.RecordBatch], games: np.ndarray, reg: float, held: int | None) -> Iterator[tuple]:
    """Per batch: reviewer ids, their vectors, and the entries trained on and held out, as (reviewer, place, n, total, squares)."""
    for packed in (row for batch in batches for row in zip(*batch.columns)):
        ids, length, *columns, fold = (np.frombuffer(b.as_buffer(), t) for b, t in zip(packed, _COLUMNS.values()))
        owner = np.repeat(np.arange(len(length)), length)
        entries = (owner, *columns)
        out = fold == held if held is not None else np.zeros(len(fold), dtype=bool)
        owner, place, n, total, squares = (c[~out] for c in entries)
        if not len(owner):
            continue
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        users = _solve(*_systems(games, place, n, total, starts), reg)
        row = np.full(len(length), -1)
        row[owner[starts]] = np.arange(len(starts))
        apart = tuple(c[out] for c in entries)
        apart = (row[apart[0]], *apart[1:])
        scored = (apart[0] >= 0) & ~np.isnan(games[apart[1], 0])
        yield (ids[owner[starts]], users, (row[owner], place, n, total, squares),
               tuple(c[scored] for c in apart))


def _squared_error(users: np.ndarray, games: np.ndarray, entries: tuple) -> float:
    """Sum of (rating - prediction)^2 over all rows that the entries stand for."""
    row, place, n, total, squares = entries
    p = np.einsum("ij,ij->i", users[row], games[place], dtype=np.float64)
    return float(np.sum(squares - 2 * p * total + n * p * p))


def item_step(packed: PackedRatings, games: np.ndarray, reg: float, held: int | None = None,
              solve_games: bool = True) -> tuple[np.ndarray, Fit]:
    """Solve all reviewers for the given game vectors, then all games for those reviewers.

    Returns the new game vectors and how well the reviewers fit the given ones.
    Ratings of the fold ``held`` take no part; a game without others gets NaN.
    Without ``solve_games`` only the fit is measured.
    """
    count, rank = games.shape
    upper = np.triu_indices(rank)
    room = max(_SLICE, _SUM_CELLS // _width(rank) // _SLICE * _SLICE)
    shared = packed.rounds.sparkSession.sparkContext.broadcast(games)
    new, fit = np.full((count, rank), np.nan, dtype=np.float32), None

    for low in range(0, count if solve_games else 1, room):
        high = min(low + room, count) if solve_games else low

        def add_up(batches: Iterator[pa.RecordBatch], low=low, high=high) -> Iterator[pa.RecordBatch]:
            vectors = shared.value
            sums, stats = np.zeros((high - low, _width(rank))), np.zeros(5)
            for _, users, entries, apart in _solved(batches, vectors, reg, held):
                row, place, n, total, _ = entries
                if low == 0:
                    n_user = np.bincount(row, n)
                    stats += [_squared_error(users, vectors, entries), n_user @ np.square(users, dtype=np.float64).sum(axis=1)
                              + n @ np.square(vectors[place], dtype=np.float64).sum(axis=1), n.sum(),
                              _squared_error(users, vectors, apart), apart[2].sum()]
                order = np.argsort(place, kind="stable") if solve_games else place[:0]
                order = order[slice(*np.searchsorted(place[order], (low, high)))]
                if len(order):
                    starts = np.flatnonzero(np.diff(place[order], prepend=-1))
                    left, right, rows = _systems(users, row[order], n[order], total[order], starts)
                    sums[place[order[starts]] - low] += np.hstack([left[:, upper[0], upper[1]], right, rows[:, None]])
            parts = [(-1, stats.tobytes())]
            parts += [(s, sums[s - low:s - low + _SLICE].astype(np.float32).tobytes()) for s in range(low, high, _SLICE)]
            for part in parts:
                yield pa.RecordBatch.from_pylist([dict(zip(("slice", "sums"), part))], pa.schema({"slice": pa.int32(), "sums": pa.binary()}))

        def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            if key[0] < 0:
                return pd.DataFrame({"slice": [-1], "result": [sum(np.frombuffer(b) for b in parts["sums"]).tobytes()]})
            total = sum(np.frombuffer(b, dtype=np.float32).astype(np.float64) for b in parts["sums"]).reshape(-1, _width(rank))
            vectors, rated = np.full((len(total), rank), np.nan, dtype=np.float32), total[:, -1] > 0
            total = total[rated]
            left = np.empty((len(total), rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = total[:, :len(upper[0])]
            vectors[rated] = _solve(left, total[:, len(upper[0]):-1], total[:, -1], reg)
            return pd.DataFrame({"slice": [key[0]], "result": [vectors.tobytes()]})

        sums = packed.rounds.mapInArrow(add_up, "slice int, sums binary")
        for at, result in sums.groupBy("slice").applyInPandas(finish, "slice int, result binary").collect():
            if at >= 0:
                part = np.frombuffer(result, dtype=np.float32).reshape(-1, rank)
                new[at:at + len(part)] = part
            elif low == 0:
                error, penalty, rows, held_error, held_rows = np.frombuffer(result)
                fit = Fit(float(error), float(reg * penalty), int(rows), float(held_error), int(held_rows))
    shared.destroy()
    return new, fit


def factor_tables(packed: PackedRatings, games: np.ndarray, reg: float) -> tuple[DataFrame, DataFrame]:
    """Stored tables (id, features) of the reviewers, solved for the given game vectors, and of the games."""
    spark, rank = packed.table.sparkSession, games.shape[1]
    shared = spark.sparkContext.broadcast(games)

    def table(ids: np.ndarray, vectors: np.ndarray) -> dict:
        ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * rank)
        return {"id": pa.array(ids, pa.int32()), "features": pa.ListArray.from_arrays(ends, pa.array(vectors.ravel(), pa.float32()))}

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, users, *_ in _solved(batches, shared.value, reg, None):
            yield pa.RecordBatch.from_pydict(table(ids, users))

    stored = []
    for side, rows in (("user", packed.table.mapInArrow(solve, "id int, features array<float>")),
                       ("item", spark.createDataFrame(pa.table(table(packed.game_ids, games))))):
        path = scratch_path(spark, f"{side}-vectors")
        rows.write.parquet(path)
        stored.append(spark.read.parquet(path))
    shared.destroy()
    return stored[0], stored[1]
