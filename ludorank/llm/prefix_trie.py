"""The prefix trie of conversations, by block hashing.

Conversations that begin with the same turns share a path from the root: each
distinct sequence of first turns is one node. The trie shows which prefixes
recur (system prompts, stock openings, resampled answers) and how many bytes
of text sharing them saves.

1. Turns are numbered and reduced to 128-bit digests; the texts aren't needed
   any more. A prefix is the exclusive or of its turns' digests, each scrambled
   with its position, so sums over parts of a conversation add up.
2. Equal conversations become one, however many there are.
3. The rest is cut into blocks of `BLOCK_TURNS` turns, and conversations are
   grouped by the digest up to the end of each block. Where all that share a
   prefix go on with the same block, its turns form an unbranched chain and
   every node of it has the block's members.
4. Only where different blocks follow one prefix are turns compared inside
   them, one row for each distinct block.

What a node needs to know of its subtree is a sum over its members. So nodes
are never visited level by level, and the number of steps doesn't depend on
the length of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludorank.llm.staging import stage
from ludorank.operators.indexing import dense_rank_by

BLOCK_TURNS = 8
PIECE_BLOCKS = 1024
IDS_AT_ONCE = 10_000
NODE = ["depth", "mark_a", "mark_b"]
ABOVE = ["above_a", "above_b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Per turn: conv_id, position from 0, two halves of a digest of role and text, and n_bytes of the text.

    ``conversations`` has conv_id, turn, role and text; more columns are ignored.
    Turns are ordered by ``turn``, null first, then by role and text; null role
    and text count as empty. Repeated rows are turns of their own. Rows without
    conv_id belong to no conversation and are left out. A conversation may be of
    any length: its turns needn't fit one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")).cast("binary"))
    half = lambda start: F.conv(F.substring(digest, start, 16), 16, -10).cast("long")
    rows = rows.select("*", half(1).alias("digest_a"), half(17).alias("digest_b"), F.octet_length("text").cast("long").alias("n_bytes"))
    placed = dense_rank_by(rows, [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "place",
                           keep=["conv_id", "digest_a", "digest_b", "n_bytes"])
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("place") - F.col("first")).alias("position"), "digest_a", "digest_b", "n_bytes")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of numbered turns (see `numbered_turns`).

    ``conv_ids`` has the conv_id of every conversation; it is needed only if
    some have no turns, which makes them members of the root alone. Positions
    of a conversation run from 0 without gaps.

    conv_id: the smallest id among the node's members, which are the
    conversations that begin with its turns; depth; parent_conv_id: the
    parent's conv_id, null for the root; n_convs: members; n_children;
    n_leaves: childless nodes in the subtree; saved_bytes: over the subtree,
    the last text's bytes times the members beyond the first; ends_sha256:
    digest of the ids of the members that end here, ascending and
    comma-joined. Without conversations there is no node.
    """
    marked = turns.select("conv_id", "position", "n_bytes", F.xxhash64("position", "digest_a", "digest_b").alias("mark_a"),
                          F.xxhash64("digest_b", "digest_a", "position").alias("mark_b"))
    whole = marked.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("mark_a").alias("mark_a"),
                                          F.bit_xor("mark_b").alias("mark_b"), F.sum("n_bytes").alias("total"))
    if conv_ids is not None:
        whole = conv_ids.select("conv_id").distinct().join(whole, "conv_id", "left").fillna(0, [*NODE, "total"])
    whole = stage(whole, "conversations")
    texts = stage(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"), F.max("total").alias("total")),
                  "distinct-conversations")

    blocks = stage(_blocks(marked.join(texts.select("conv_id"), "conv_id", "left_semi")), "blocks")
    paths = blocks.select("conv_id", *NODE)
    distinct = blocks.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"))
    distinct = blocks.join(distinct, ["conv_id", *NODE]).select(*NODE, "start", *ABOVE, "nodes")
    forks = distinct.groupBy("start", *ABOVE).agg(F.count(F.lit(1)).alias("ways")).where("ways > 1")
    distinct = stage(distinct.join(forks, ["start", *ABOVE], "left").select(*NODE, "nodes", F.col("ways").isNotNull().alias("forked")), "distinct-blocks")

    shape = _over_members(paths, distinct, texts, {"owner": (F.min, F.col("conv_id")), "n_convs": (F.sum, F.col("copies"))})
    root = texts.agg(F.min("conv_id").alias("owner"), F.sum("copies").alias("n_convs")).where("owner is not null")
    nothing = {c: F.lit(0).cast("long") for c in (*NODE, *ABOVE, "before", "n_bytes")}
    nodes = stage(shape.unionByName(root.select("*", *(v.alias(k) for k, v in nothing.items()))), "trie-nodes")

    # A conversation owns the nodes of which it is the smallest member: its path from some depth on.
    tops = nodes.groupBy("owner").agg(F.min_by(F.struct("depth", *ABOVE, "before"), "depth").alias("top")).select("owner", "top.*")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark_a").alias("above_a"), F.col("mark_b").alias("above_b"), F.col("owner").alias("parent"))
    tops = stage(tops.join(parents, ["depth", *ABOVE], "left").withColumnRenamed("depth", "top_depth"), "trie-tops")
    lengths = texts.select(F.col("conv_id").alias("owner"), F.col("depth").alias("length"))
    leaves = texts.join(nodes.select(*NODE, "n_convs"), NODE).select("conv_id", F.col("n_convs") == F.col("copies"))
    sums = (texts.join(leaves.toDF("conv_id", "leaf"), "conv_id").join(tops.select(F.col("owner").alias("conv_id"), "before"), "conv_id", "left")
            .select("conv_id", F.col("leaf").cast("long").alias("leaf"),
                    (F.coalesce("before", "total") + (F.col("copies") - 1) * F.col("total")).alias("shared")))
    sums = stage(sums, "conversation-sums")
    below = _over_members(paths, distinct, sums, {"n_leaves": (F.sum, F.col("leaf")), "shared": (F.sum, F.col("shared"))}).select(*NODE, "n_leaves", "shared")
    below = below.unionByName(sums.agg(F.sum("leaf").alias("n_leaves"), F.sum("shared").alias("shared"))
                              .select(*(F.lit(0).cast("long").alias(c) for c in NODE), "n_leaves", "shared"))
    branches = (tops.where("top_depth > 0").groupBy((F.col("top_depth") - 1).alias("depth"), F.col("above_a").alias("mark_a"), F.col("above_b").alias("mark_b"))
                .agg(F.count(F.lit(1)).alias("branches")))

    known = (nodes.join(below, NODE).join(branches, NODE, "left").join(_ends(whole), NODE, "left")
             .join(tops.select("owner", "top_depth", "parent", F.col("before").alias("top_before")), "owner").join(lengths, "owner"))
    goes_on = (F.col("length") > F.col("depth")).cast("long")
    return known.select(
        F.col("owner").alias("conv_id"), "depth",
        F.when(F.col("depth") > F.col("top_depth"), F.col("owner")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branches", F.lit(0)) + goes_on).alias("n_children"), "n_leaves",
        # Members but the owner share what comes before their own nodes; what comes before this node isn't in its subtree.
        (F.col("shared") - F.col("top_before") - F.col("before") * (F.col("n_convs") - 1)).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _blocks(marked: DataFrame) -> DataFrame:
    """Blocks of turns: conv_id, the node at the end, the depth and marks where it starts, and its nodes."""
    turn = F.struct("position", "mark_a", "mark_b", "n_bytes")
    blocks = (marked.groupBy("conv_id", F.floor(F.col("position") / BLOCK_TURNS).alias("block"))
              .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.bit_xor("mark_a").alias("own_a"), F.bit_xor("mark_b").alias("own_b"),
                   F.sum("n_bytes").alias("own_bytes")).withColumn("piece", F.floor(F.col("block") / PIECE_BLOCKS)))
    # What comes before a block, first inside pieces of a bounded number of blocks, then over the pieces.
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {"above_a": (F.bit_xor, "own_a"), "above_b": (F.bit_xor, "own_b"), "bytes": (F.sum, "own_bytes")}
    inside = blocks.select("*", *(F.coalesce(f(c).over(earlier(["conv_id", "piece"], "block")), F.lit(0)).alias(k) for k, (f, c) in sums.items()))
    pieces = blocks.groupBy("conv_id", "piece").agg(*(f(c).alias(c) for f, c in sums.values()))
    carried = (pieces.select("conv_id", "piece", *(f(c).over(earlier(["conv_id"], "piece")).alias(f"far_{k}") for k, (f, c) in sums.items()))
               .where("piece > 0"))
    far = {k: F.coalesce(f"far_{k}", F.lit(0)) for k in sums}
    placed = (inside.join(carried, ["conv_id", "piece"], "left")
              .withColumns({c: F.col(c).bitwiseXOR(far[c]) for c in ABOVE} | {"bytes": F.col("bytes") + far["bytes"], "start": F.col("turns")[0]["position"]}))

    def node(i: Column) -> Column:
        """The node after the block's first i turns."""
        upto = lambda k, field, start: F.aggregate(F.slice("turns", 1, k), start, lambda x, t: x.bitwiseXOR(t[field]))
        marks = [upto(k, f"mark_{x}", F.col(f"above_{x}")).alias(name) for k, names in ((i, NODE[1:]), (i - 1, ABOVE)) for x, name in zip("ab", names)]
        before = F.aggregate(F.slice("turns", 1, i - 1), F.col("bytes"), lambda x, t: x + t["n_bytes"])
        return F.struct((F.col("start") + i).alias("depth"), *marks, before.alias("before"), F.element_at("turns", i)["n_bytes"].alias("n_bytes"))

    return (placed.withColumn("nodes", F.transform(F.sequence(F.lit(1), F.size("turns")), node))
            .select("conv_id", (F.col("start") + F.size("turns")).alias("depth"), F.col("above_a").bitwiseXOR(F.col("own_a")).alias("mark_a"),
                    F.col("above_b").bitwiseXOR(F.col("own_b")).alias("mark_b"), "start", *ABOVE, "nodes"))


def _over_members(paths: DataFrame, distinct: DataFrame, values: DataFrame, sums: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """Every node but the root, with aggregates of its members' ``values``, which has a row for each distinct conversation.

    They are taken for whole blocks first; only blocks with siblings are then combined turn by turn.
    """
    blocks = (paths.join(values.drop(*NODE), "conv_id").groupBy(*NODE).agg(*(f(c).alias(k) for k, (f, c) in sums.items()))
              .join(distinct, NODE).select("forked", *sums, F.explode("nodes").alias("node")).select("forked", *sums, "node.*"))
    same = [*ABOVE, "before", "n_bytes"]
    forked = blocks.where("forked").groupBy(*NODE).agg(*(f(k).alias(k) for k, (f, _) in sums.items()), *(F.max(c).alias(c) for c in same))
    return blocks.where("not forked").select(*NODE, *sums, *same).unionByName(forked)


def _ends(whole: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and comma-joined.

    A digest needs its bytes in order. So ids are sorted over all tasks and
    joined to long pieces there; one task then digests a node's pieces as they come.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), IDS_AT_ONCE):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, IDS_AT_ONCE).columns))
                found = [(*node, ids[0], ",".join(map(str, ids))) for node, own in groupby(rows, lambda r: r[:3]) for ids in [[r[3] for r in own]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])
        for batch in batches:
            for *node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, state.hexdigest()))
                now, state = node, hashlib.sha256(ids.encode())
            if done:
                yield pack()
                done = []
        if now:
            done.append((*now, state.hexdigest()))
            yield pack()

    schema = "depth bigint, mark_a bigint, mark_b bigint, "
    order = [*NODE, "conv_id"]
    pieces = (whole.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join_ids, schema + "first bigint, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, schema + "ends_sha256 string")
