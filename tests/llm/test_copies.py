"""Exact and near duplicates against brute force on small made-up texts."""

import random
import re

import pyarrow as pa
import pytest

from ludorank.llm import exact_dedup, near_dedup
from ludorank.llm.components import components
from ludorank.llm.shingles import shingle_sets

DOCS = "doc_id bigint, text string, lang string, digest string, row int"


def shingles(text):
    """The set of five-word shingles, stated plainly."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Random words: a family of edited copies at many distances, exact copies, loners and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(150)]
    texts = []
    for k in range(60):
        copy = list(base)
        for _ in range(k % 6):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [texts[3]] * 5 + [" ".join(word() for _ in range(n)) for n in (1, 2, 4, 5, 6, 40)]
    texts += ["one two three", "One TWO\tthree", "one two four", "", None, " \n\t", "", "É é", "é É", "long " * 30_000]
    return texts


def test_shingle_sets_match_plain_python():
    texts = made_up_texts() + ["a b c", "x" * 3_000_000 + " y", "a b c d e f a b c d e f"]
    values, bounds = shingle_sets(pa.array(texts))
    assert [b - a for a, b in zip(bounds, bounds[1:])] == [len(shingles(t)) for t in texts]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_brute_force(spark, percent):
    texts = made_up_texts()
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, None, "x", i) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in near_dedup.near_copies(docs, similar_percent=percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())
    left = near_dedup.drop_near_copies(docs, similar_percent=percent)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group))


def test_large_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
    test_near_copies_match_brute_force(spark, 85)


def test_copies_from_80_percent_on_go_unless_told_otherwise(spark, scratch):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:50] + ["x"] + words[51:80] + ["y"] + words[81:])]
    a, b = map(shingles, texts)
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(i, t, None, "x", i) for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert [r.doc_id for r in near_dedup.drop_near_copies(docs).collect()] == [0]
    assert all(r.kept for r in near_dedup.near_copies_job(spark, scratch).collect())


def test_near_copies_go_by_row_where_ids_repeat(spark):
    words = [f"w{i}" for i in range(200)]
    near = [" ".join(words[:100 + k] + ["x" * k] + words[101 + k:]) for k in range(1, 4)]
    rows = [(1, near[0]), (1, near[0]), (1, near[1]), (1, "apart from all"), (2, near[2]), (2, "clean text"), (None, near[1]), (None, "no id"), (3, ""), (3, "")]
    left = near_dedup.drop_near_copies(spark.createDataFrame([(i, t, None, "x", k) for k, (i, t) in enumerate(rows)], DOCS)).collect()
    assert sum(r.text in near for r in left) == 1
    assert {r.doc_id for r in left if r.text in near} == {1}
    assert sorted(r.text for r in left if r.text not in near) == ["", "", "apart from all", "clean text", "no id"]


@pytest.mark.parametrize("percent", [0.8, 0, 101])
def test_similarities_out_of_range_are_refused(percent):
    with pytest.raises(ValueError, match="from 5 to 100"):
        near_dedup.band_samples(percent)


def test_each_node_leaves_with_its_closest_partner():
    texts = [t for t in made_up_texts()[:60:6]] + made_up_texts()[:60]
    values, bounds = shingle_sets(pa.array(texts))
    samples, size = near_dedup.signatures(values, bounds).astype("uint8"), bounds[1:] - bounds[:-1]
    n = len(texts)
    unit = pa.table({"node": range(n), "comp": range(n), "unit": [1] * n, "n_shingles": size,
                     "samples": [x.tobytes() for x in samples]}).to_batches()
    alike = lambda i, j: (samples[i] == samples[j]).sum() * (i != j and 100 * min(size[i], size[j]) >= 85 * max(size[i], size[j]))
    nearest = {r["a"]: r["b"] for part in near_dedup._closest(unit, 85) for r in part.to_pylist()}
    for i in range(n):
        best = max(alike(i, j) for j in range(n))
        assert (i in nearest) == (best >= near_dedup.estimate_floor(85) * near_dedup.SAMPLES)
        assert i not in nearest or alike(i, nearest[i]) == best


def test_pages_of_one_template_stay_apart_at_linear_cost(spark, monkeypatch):
    """800 made-up pages, 80% alike, and 20 that differ from one of these in a word."""
    template = " ".join(f"t{i}" for i in range(204))
    texts = [template + "".join(f" p{k}w{i}" for i in range(25)) for k in range(800)]
    texts += [texts[k].replace(f"p{k}w20", "x") for k in range(20)]
    confirmed, checked = near_dedup._confirmed, []

    def counting(pairs, sets, percent):
        checked.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_dedup, "_confirmed", counting)
    docs = spark.createDataFrame([(i, t, None, "x", i) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in near_dedup.near_copies(docs, similar_percent=85).collect()}
    assert got == {i: i % 800 for i in range(820)}
    assert sum(checked) < 10_000, checked


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7), (None, 3)], "a bigint, b bigint")
    assert {r.node: r.root for r in components(links).collect()} == {i: 0 for i in range(1, 41)} | {91: 90}


@pytest.mark.parametrize("counters", [2, 1024])
def test_exact_copies(spark, monkeypatch, counters):
    monkeypatch.setattr(exact_dedup, "COUNTERS", counters)
    texts = ["hot"] * 50 + ["a", "A", "a ", "a", None, "", "é", "é"]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)] + [(None, "hot", None, None, 2)], DOCS)
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs).collect()}
    same = lambda i: [j for j, t in enumerate(texts) if (t or "") == (texts[i] or "")]
    for i, text in enumerate(texts):
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (
            max(same(i)), len(same(i)) + (text == "hot"), i == max(same(i)))
    left = exact_dedup.drop_exact_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({max(same(i)) for i in range(len(texts))})


def test_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    for f in (exact_dedup.exact_copies, exact_dedup.drop_exact_copies, near_dedup.near_copies, near_dedup.drop_near_copies):
        assert f(none).count() == 0
