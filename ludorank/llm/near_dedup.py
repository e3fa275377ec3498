"""Near-duplicate documents by min-max hashing of word shingles.

Two documents are linked when their sets of five-word shingles
(`ludorank.llm.shingles`) share at least `SIMILAR_PERCENT` of their union, or
another share that the caller sets; a group is everything reachable over links,
and its smallest document id names it.

1. Each text becomes a signature of 128 permutations of its shingle hashes.
   Both the smallest and the largest value under a permutation are kept, so
   256 unbiased samples of the similarity cost 128 evaluations. Groups of
   samples form band keys, as long as two sets just similar enough share none
   of them with probability `MISSED` at most: 42 keys of six samples for 80%,
   32 keys of eight for 85%.
2. Texts with the same set are one node from here on, however many there are.
3. Every node is compared with the smallest node it shares a band key with,
   which joins most groups at a cost linear in their size.
4. Where a band key's nodes are still in different groups, they meet in blocks
   of bounded size inside tasks, and each leaves with its closest partner by
   signature. That joins most of what is left of a large group.
5. Nodes still apart from others with their band key are joined on their rarest
   shingles. Two sets just similar enough can't differ in all of these, so pages
   that share a template, but not enough of it to be linked, never meet. Of the
   pairs found, those with a common band key remain.
6. Each link of steps 3 to 5 is confirmed on the two full sets.

Ids may be null or repeated and texts null, empty or very long: a document
without words has the empty set and is linked with nothing, not even with its
like; a document without an id can link others but never names a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm.components import components
from ludorank.llm.shingles import mix, shingle_sets, slices
from ludorank.llm.staging import join_keys, small, stage, without_repeats
from ludorank.sources.tables import read_table

SIMILAR_PERCENT = 80
PERMUTATIONS = 128
SAMPLES = 2 * PERMUTATIONS
MISSED = 1e-4
BLOCK_NODES = 1024
COUNTERS = 1 << 17
OFTEN = 100

_FACTORS = np.random.Generator(np.random.PCG64(21)).integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)


def band_samples(percent: int) -> int:
    """The most samples a band key may hold for sets of this similarity to share one, but for `MISSED` of them."""
    if not 5 <= percent <= 100:
        raise ValueError(f"the similarity must be from 5 to 100 percent, not {percent}")
    return max(n for n in range(1, SAMPLES + 1) if (1 - (percent / 100) ** n) ** (SAMPLES // n) <= MISSED)


def estimate_floor(percent: int) -> float:
    """Four standard deviations of an estimate from all samples below this similarity."""
    similar = percent / 100
    return similar - 4 * (similar * (1 - similar) / SAMPLES) ** 0.5


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each set under each permutation; zeros for empty sets."""
    full = np.diff(bounds) > 0
    out = np.zeros((len(bounds) - 1, SAMPLES), dtype=np.uint32)
    if full.any():
        short, at = (values >> np.uint64(32)).astype(np.uint32), bounds[:-1][full]
        for k, factor in enumerate(_FACTORS):
            permuted = short * factor
            out[full, 2 * k] = np.minimum.reduceat(permuted, at)
            out[full, 2 * k + 1] = np.maximum.reduceat(permuted, at)
    return out


def band_keys(signature: np.ndarray, length: int) -> np.ndarray:
    """One 32-bit key for each group of ``length`` samples."""
    bands = SAMPLES // length
    groups = signature[:, :bands * length].astype(np.uint64).reshape(len(signature), bands, length)
    key = np.zeros(groups.shape[:2], dtype=np.uint64)
    for k in range(length):
        key = mix(key + groups[:, :, k])
    return (key >> np.uint64(32)).astype(np.uint32)


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """128 bits that identify a set: two sums of its scrambled members."""
    sums = np.zeros((len(bounds) - 1, 2), dtype=np.uint64)
    full = np.diff(bounds) > 0
    if full.any():
        for k in (0, 1):
            sums[full, k] = np.add.reduceat(mix(values + np.uint64(k + 1)), bounds[:-1][full])
    return [x.tobytes() for x in sums]


_SKETCH = ("row bigint, doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, "
           "bands array<int>, samples binary")


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            values, bounds = shingle_sets(texts.slice(a, b - a))
            signature = signatures(values, bounds)
            bands = band_keys(signature, length).view(np.int32)
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([
                part.column("row"), part.column("doc_id"), part.column("text_hash"),
                pa.array(np.diff(bounds)), pa.array(_set_keys(values, bounds), pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel()),
                pa.array([x.tobytes() for x in signature.astype(np.uint8)], pa.binary()),
            ], ["row", "doc_id", "text_hash", "n_shingles", "set_key", "bands", "samples"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            values, bounds = shingle_sets(texts.slice(a, b - a))
            yield pa.RecordBatch.from_arrays([
                batch.column("node").slice(a, b - a),
                pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))], ["node", "members"])


def _closest(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by unit, each node with its closest partner of another group, if their signatures are close."""
    for rows, cuts in _whole_units(batches):
        yield _partners(rows, cuts, percent)


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of one or more whole units, and where each unit begins and ends in them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        unit = rest.column("unit").to_numpy()
        cuts = np.flatnonzero(unit[1:] != unit[:-1]) + 1
        if len(cuts):
            yield rest.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            rest = rest.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _partners(rows: pa.Table, cuts: np.ndarray, percent: int) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    node, group, size = (rows.column(c).to_numpy() for c in ("node", "comp", "n_shingles"))
    samples = np.frombuffer(b"".join(rows.column("samples").to_pylist()), np.uint8).reshape(len(node), -1)
    least = estimate_floor(percent) * samples.shape[1]
    best, partner = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        for i in range(a, b - 1):
            j = np.arange(i + 1, b)
            j = j[(group[j] != group[i]) & (100 * np.minimum(size[j], size[i]) >= percent * np.maximum(size[j], size[i]))]
            alike = (samples[j] == samples[i]).sum(axis=1)
            close = alike >= least
            j, alike = j[close], alike[close]
            if len(j):
                nearer = alike > best[j]
                best[j[nearer]], partner[j[nearer]] = alike[nearer], i
                if alike.max() > best[i]:
                    best[i], partner[i] = alike.max(), j[alike.argmax()]
    found = np.flatnonzero(best)
    return pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(node[partner[found]])], ["a", "b"])


def _slots(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) % np.uint64(COUNTERS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many members of all sets fall to each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount(_slots(batch.column("members").flatten().to_numpy()), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest members of each set: as many as it can lack of a similar set, and one more.

    ``rest`` is how many members the set has from this one on, in order of frequency.
    """
    for batch in batches:
        for node, members in zip(batch.column("node").to_pylist(), batch.column("members")):
            values = members.values.to_numpy()
            first = len(values) - -(-percent * len(values) // 100) + 1
            order = np.lexsort((values, counts[_slots(values)]))[:first]
            yield pa.RecordBatch.from_arrays([
                pa.array(values[order]), pa.array(np.full(first, node)), pa.array(np.full(first, len(values))),
                pa.array(len(values) - np.arange(first))], ["member", "node", "size", "rest"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one, two = (sets.select(F.col("node").alias(x), F.col("members").alias(f"of_{x}")) for x in ("a", "b"))
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
            .select("a", "b"))


def _undecided(meetings: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes and their groups (comp) by band key, where a key's nodes aren't in one group yet."""
    placed = (meetings.join(groups, "node", "left")
              .select("bucket", "node", F.coalesce("root", "node").alias("comp")))
    apart = (placed.groupBy("bucket").agg(F.min("comp").alias("low"), F.max("comp").alias("high"), F.count(F.lit(1)).alias("size"))
             .where("low != high").select("bucket", "size"))
    return placed.join(apart, "bucket")


def _closest_pairs(undecided: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each undecided node with its closest partner in a block of every band key."""
    # The blocks of a large key differ from those of the next, so nodes apart in one can meet in another.
    block = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("size") / BLOCK_NODES))
    units = undecided.select("node", "comp", F.xxhash64("bucket", block).alias("unit"))
    rows = units.join(sketches.drop("bands"), "node").repartition("unit").sortWithinPartitions("unit")
    pairs = rows.mapInArrow(lambda batches: _closest(batches, percent), "a bigint, b bigint")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _rare_pairs(undecided: DataFrame, sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of undecided nodes of different groups that share a band key and can be similar enough.

    With members in order of frequency, a pair shares at most what follows its
    first common member in either set. So the smaller set of a similar pair has
    that member among its very rarest, and members that a whole template shares
    bring no pairs. Frequencies come from a fixed number of counters; members
    that share a counter only make the order less sharp.
    """
    nodes = stage(undecided.select("node", "comp").distinct(), "undecided")
    open_sets = sets.join(nodes.select("node"), "node")
    used = open_sets.mapInArrow(_count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[used.column("slot").to_numpy()] = used.column("n").to_numpy()
    rarest = stage(open_sets.mapInArrow(lambda batches: _rarest(batches, counts, percent),
                                        "member bigint, node bigint, size bigint, rest bigint").join(nodes, "node"), "rarest")
    one, two = rarest.alias("one"), rarest.alias("two")
    smaller = one.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    met = smaller.join(two, (F.col("one.member") == F.col("two.member")) & (F.col("one.comp") != F.col("two.comp"))
                       & (F.struct("one.size", "one.node") < F.struct("two.size", "two.node"))
                       & ((100 + percent) * F.least("one.rest", "two.rest") >= percent * (F.col("one.size") + F.col("two.size"))))
    pairs = met.select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct()
    of_a, of_b = (sketches.select(F.col("node").alias(x), F.col("bands").alias(f"bands_{x}")) for x in ("a", "b"))
    same_key = F.exists(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), lambda same: same)
    return pairs.join(of_a, "a").join(of_b, "b").where(same_key).select("a", "b")


def _grouped(docs: DataFrame, id_col: str, text_col: str, similar_percent: int) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles and comp, its group, which is null without words."""
    length = band_samples(similar_percent)
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    hashed = own.withColumn("text_hash", F.xxhash64("text"))
    rows = stage(hashed.withColumn("row", F.monotonically_increasing_id()).mapInArrow(lambda batches: _sketch(batches, length), _SKETCH), "sketches")
    copies = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("size"))
    nodes = rows.join(copies.select(F.col("node").alias("row")), "row", "left_semi")

    met = nodes.select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "key")).select(
        "node", F.shiftleft(F.col("band").cast("long"), 32).bitwiseOR(
            F.col("key").cast("long").bitwiseAND(0xFFFFFFFF)).alias("bucket"))
    shared = (met.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
              .where("pivot != last").select("bucket", "pivot"))
    meetings = stage(met.join(shared, "bucket"), "meetings")
    candidates = stage(meetings.select("node").distinct()
                       .join(rows.withColumnRenamed("row", "node"), "node").drop("set_key"), "candidates")
    wanted = small(candidates.select("node", "text_hash", F.col("doc_id").alias("of")))
    texts = (hashed.join(wanted, (hashed.text_hash == wanted.text_hash) & hashed.doc_id.eqNullSafe(wanted.of))
             .select("node", "text"))
    sets = stage(texts.mapInArrow(_sets, "node bigint, members array<bigint>"), "sets")

    stars = meetings.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    groups = components(_confirmed(stars, sets, similar_percent))
    sketches = candidates.select("node", "n_shingles", "bands", "samples")
    pairs = _closest_pairs(_undecided(meetings, groups), sketches, similar_percent)
    groups = components(groups.union(_confirmed(pairs, sets, similar_percent)))
    pairs = _rare_pairs(_undecided(meetings, groups), sets, sketches, similar_percent)
    groups = components(groups.union(_confirmed(pairs, sets, similar_percent)))

    rooted = copies.join(groups, "node", "left").select("set_key", "size", F.coalesce("root", "node").alias("comp"))
    # Sets of many rows are looked up by broadcast, so that no task gets all rows of one.
    often = small(stage(rooted.where(F.col("size") > OFTEN).select("set_key", "comp"), "frequent-sets"))
    own = rows.select("doc_id", "text_hash", "n_shingles", "set_key")
    placed = own.join(often, "set_key").unionByName(
        own.join(often, "set_key", "left_anti").join(rooted.where(F.col("size") <= OFTEN).drop("size"), "set_key", "left"))
    return stage(placed.drop("set_key"), "placed")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two texts are linked from a similarity of ``similar_percent`` on.
    ``component_id`` is the smallest id of the document's group, ``kept``
    whether it is the document's own; a document without words is its own
    group. Rows that repeat an id get the same answer each.
    """
    placed = _grouped(docs, id_col, text_col, similar_percent)
    # Stored first, so that a very large group's rows can be split over tasks when they are named.
    names = stage(placed.where("comp is not null").groupBy("comp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size"))
                  .where("size > 1").select("comp", "first"), "names")
    component = F.coalesce("first", "doc_id")
    return (placed.join(small(names), "comp", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents with one left of each near-duplicate group, columns as they were.

    The smallest id of a group stays; of its rows with that id, those with one
    text, and of rows that repeat both, one. A row without an id stays only
    where no row of its group has one.
    """
    placed = _grouped(docs, id_col, text_col, similar_percent).where("comp is not null")
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    first = stage(placed.groupBy("comp").agg(F.min(own).alias("first"), F.count(F.lit(1)).alias("size"))
                  .where("size > 1").select("comp", "first"), "survivors")
    copies = stage(placed.join(small(first), "comp").groupBy("doc_id", "text_hash", (own == F.col("first")).alias("stays"))
                   .agg(F.count(F.lit(1)).alias("times")).where("not stays or times > 1"), "copies")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))
    left = join_keys(rows, copies.where("not stays"), "left_anti")
    return without_repeats(left, copies.where("stays")).select("doc.*")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, from a similarity of 85% on."""
    return near_copies(read_table(spark, data_dir, "documents"), similar_percent=85)
