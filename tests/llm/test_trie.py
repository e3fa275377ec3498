"""The prefix trie against one built node by node in plain Python. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ludorank.llm import prefix_trie as module
from ludorank.llm.prefix_trie import numbered_turns, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations):
    """Every node from lists of (role, text), as tuples in the order of the operator's columns."""
    members, children, nodes = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[path]]
        ends = ",".join(map(str, sorted(c for c in members[path] if len(conversations[c]) == len(path))))
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        nodes[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                       sum(n[5] for n in below) or 1, saved + sum(n[6] for n in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(nodes.values())


def rows(conversations):
    return [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]


def nodes(spark, conversations):
    turns = numbered_turns(spark.createDataFrame(rows(conversations), TURNS))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted(map(tuple, prefix_trie(turns, ids).collect()))


@pytest.mark.parametrize("block, piece", [(8, 1024), (3, 2), (1, 1)])
def test_equals_a_trie_built_node_by_node(spark, monkeypatch, block, piece):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    monkeypatch.setattr(module, "PIECE_BLOCKS", piece)
    draw = random.Random(3)
    made = {c: [(draw.choice(["user", "assistant"]), draw.choice(["a", "é", "long " * 50, ""])) for _ in range(draw.randrange(7))] for c in range(60)}
    stem = [("user", f"turn {i}") for i in range(25)]
    made |= {100 + c: stem[:draw.randrange(26)] + [("user", "x")] * draw.randrange(3) for c in range(40)}
    made |= {200 + c: stem for c in range(30)}
    assert nodes(spark, made) == plain_trie(made)


def test_ends_of_many_copies_are_joined_over_batches(spark, monkeypatch):
    monkeypatch.setattr(module, "IDS_AT_ONCE", 7)
    made = {c: [("user", "same")] for c in range(500)} | {c: [] for c in range(500, 520)}
    assert nodes(spark, made) == plain_trie(made)


def test_odd_rows(spark):
    """Null turns come first, ties go by role and text, nulls are empty, repeated rows count, rows without an id don't."""
    odd = [(1, 5, "b", "second"), (1, None, None, "first"), (1, 5, "a", None), (2, 0, "", "first"), (2, 1, "a", ""), (2, 1, "a", ""), (None, 1, "a", "lost")]
    turns = numbered_turns(spark.createDataFrame([(*r, "extra") for r in odd], TURNS + ", position string"))
    assert turns.columns == ["conv_id", "position", "digest_a", "digest_b", "n_bytes"]
    want = plain_trie({1: [("", "first"), ("a", ""), ("b", "second")], 2: [("", "first"), ("a", ""), ("a", "")]})
    assert sorted(map(tuple, prefix_trie(turns).collect())) == want


def test_no_conversations(spark):
    assert prefix_trie(numbered_turns(spark.createDataFrame([], TURNS))).isEmpty()
