"""Mixing, sharding, fingerprints, languages, tokens and licences on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ludorank.llm import fingerprints, language_id, licenses, mixing, sharding, tokens

DOCS = "doc_id bigint, text string, source string, lang string, rate string, shard_bytes int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, l, "x", 1) for i, t, s, l in rows], DOCS)


def test_mixture_nears_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7 * (i % 3)), "abcd"[i % 4] if i % 5 else None, None) for i in range(2000)]
    rows += [(5000 + i, "tiny", "e", None) for i in range(3)] + [(6000, None, "f", None), (None, "", "a", None)]
    docs = frame(spark, rows)
    plan = mixing.mixing_plan(docs).toPandas()
    by = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (plan["taken"] <= 3 * plan["size"]).all()
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert by["target"]["e"] == 9 and by["taken"]["e"] == 9
    assert ((by["taken"] - by["target"]).abs() <= 0.02 * by["target"] + 1).all()
    assert plan.equals(mixing.mixing_plan(docs).toPandas())
    sized = mixing.document_sizes(docs)
    mixed = mixing.mix(docs, mixing.seeded_rates(sized, mixing.cyclic_weights(mixing.source_totals(sized))))
    assert mixed.columns == docs.columns
    assert mixed.count() == plan["copies"].sum()


def test_shards_fit_and_only_full_ones_split(spark):
    limit = 2000
    rows = [(i, "x" * (i * 37 % 400), "a", None) for i in range(3000)] + [(9000, "y" * 5000, None, None), (None, None, None, None)]
    rows += [(9001, "same" * 100, None, None)] * 30
    got = sharding.assign_shards(frame(spark, rows), limit).toPandas()
    assert len(got) == len(rows)
    shards = {}
    for r in got.itertuples():
        shards.setdefault(r.shard["name"], []).append((r.text or "", r.shard))
    for name, held in shards.items():
        size, shard = sum(len(t) for t, _ in held), held[0][1]
        assert (size, len(held), len(name)) == (shard["bytes"], shard["rows"], shard["depth"])
        assert size <= limit or (shard["over_limit"] and len({t for t, _ in held}) == 1)
        # Its parent was over the limit.
        assert sum(len(t) for n, h in shards.items() if n.startswith(name[:-1]) for t, _ in h) > limit
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)


def test_one_shard_and_no_rows(spark):
    assert [r.shard["name"] for r in sharding.assign_shards(frame(spark, [(1, "a", None, None)])).collect()] == [""]
    assert sharding.assign_shards(frame(spark, [])).count() == 0


def test_fingerprints_add_up(spark):
    texts = ["One. Two.\nThree!\nFour", "Four\nOne. Two.\nThree!", "Four\nOne. Two.", "Three!", "", None, "a " * 50_000]
    df = fingerprints.with_fingerprint(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), "text", "fp")
    fp = {r.doc_id: r.fp for r in df.collect()}
    assert fp[0] == fp[1] != fp[2] and fp[4] == fp[5]
    parts = spark.createDataFrame([(fp[0], fp[2], fp[3])], "a array<bigint>, b array<bigint>, c array<bigint>")
    both = parts.select(fingerprints.insert(F.col("b"), F.col("c")), fingerprints.delete(F.col("a"), F.col("c"))).first()
    assert list(both) == [fp[0], fp[2]]


def test_likeness_follows_shared_lines(spark):
    line = lambda k: f"line number {k} says {k * k}."
    text = lambda ks: "\n".join(map(line, ks))
    pairs = [(text(range(200)), text(range(s, 200 + s))) for s in (0, 50, 100, 300)] + [("", ""), ("", "a")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y")
    got = [r[0] for r in df.select(fingerprints.likeness(fingerprints.offsets(F.col("x")), fingerprints.offsets(F.col("y")))).collect()]
    assert got == pytest.approx([1, 0.75, 0.5, 0, 1, 0], abs=0.3)
    assert got[0] == 1 and got[1] > got[2] > got[3]


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    models = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.where(language_id.held_out()), models).toPandas()
    assert np.mean([r["lang"] == known for r, known in zip(found["language"], found["lang"])]) > 0.97
    assert not any(r["rejected"] for r in found["language"])
    odd = frame(spark, [(1, None, None, None), (2, "", None, None), (3, "12 + 3!", None, None), (4, "Погода сегодня хорошая", None, None), (5, "the", None, None)])
    got = {r.doc_id: r.language for r in language_id.identify(odd, models).collect()}
    assert [(got[i].lang, got[i].score, got[i].rejected) for i in (1, 2, 3)] == [("und", 0.0, True)] * 3
    assert got[4].rejected and got[5].lang == "en" and 0 < got[5].score <= 1


@pytest.mark.parametrize("lang", ["de", "en"])
def test_unlearned_languages_of_the_same_alphabet_are_rejected(spark, data_root, lang):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    models = language_id.train(docs.where(F.col("lang") != lang))
    found = language_id.identify(docs.where(F.col("lang") == lang), models)
    assert found.agg(F.avg(F.col("language.rejected").cast("int"))).first()[0] > 0.95


def test_unseen_texts_of_a_rare_language_are_kept(spark):
    # Made-up languages of random words, so that a text says little about the next one.
    draw = random.Random(4)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))
    rare = [chr(0x4E00 + i) for i in range(60)]
    rows = [(i, text("abcdefghijklm"), None, "common") for i in range(200)] + [(1000 + i, text(rare), None, "rare") for i in range(20)]
    rows.append((2000, "éèê", None, "single"))
    models = language_id.train(frame(spark, rows))
    unseen = frame(spark, [(i, text(rare), None, None) for i in range(50)] + [(99, "Погода сегодня хорошая", None, None)])
    found = {r.doc_id: r.language for r in language_id.identify(unseen, models).collect()}
    assert found.pop(99).rejected
    assert {(x.lang, x.rejected) for x in found.values()} == {("rare", False)}


def test_nothing_to_learn_from(spark):
    docs = frame(spark, [(1, "text", None, None)])
    assert language_id.identify(docs, language_id.train(docs)).first().language.lang == "und"


def test_tokens_equal_the_vocabularys_own_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    plain = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    texts = ["", None, "It's  \n\n a tést, they'll 漢字 🎉🎉 ½²Ⅷ　x", "\x00\x1c \t\r\n ", "<|endoftext|>", " " * 70, "ab" * 5000, "𝒳𝒴 1𝟚"]
    got = tokens.encode_and_decode(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), path).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()
    again = tokens.decode_ids(tokens.encode_texts(frame(spark, [(1, texts[2], None, None)]), path), path).first()
    assert again.decoded == texts[2].encode() and hashlib.sha256(again.ids).digest() == hashlib.sha256(got[2].ids).digest()


def test_huge_texts_are_encoded_in_parts(monkeypatch):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    text = "some words, again and again. " * 50
    whole = tokens.Encoder(ranks).encode([text])
    monkeypatch.setattr(tokens, "HUGE_TEXT", 10)
    monkeypatch.setattr(tokens, "PARTS_AT_ONCE", 7)
    assert tokens.Encoder(ranks).encode([text]) == whole


def test_licence_phrases(spark):
    texts = ["Under the MIT License, or CC-BY-NC 4.0. mit license", "GNU (General) Public; LICENSE", "gnu general license public", "", None, "mit",
             "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software", "é mit license"]
    got = licenses.summarise_licenses(licenses.scan_licenses(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])))
    rows = {r.doc_id: r for r in got.collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(at))
        assert (rows[i].first_word, rows[i].last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert rows[i].base_labels == ",".join(sorted({x for _, x in at}))
    assert rows[0].labels == "cc-by,cc-by-nc,mit" and rows[6].labels == "mit" and 0.7 <= rows[6].score < 1
