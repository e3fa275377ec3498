"""Token alignment against a plain comparison of token ends. All texts are made up for these tests."""

import functools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from ludorank.llm import alignment
from ludorank.llm.alignment import align_texts, common_ends, with_link_counts
from ludorank.llm.staging import stage


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL_VOCABULARY, alignment.PIECE_VOCABULARY)]


@functools.cache
def tokenizers(a, b):
    return Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)


def plain_groups(text, paths):
    """Groups of ids as two lists each, found by comparing the sets of byte offsets where tokens end."""
    if not text:
        return []
    a, b = tokenizers(*paths)
    a.encode_special_tokens = True
    found = a.encode(" " + text, add_special_tokens=False)
    # One byte for each character of a byte-level token.
    tokens = [[(i, len(t)) for i, t in zip(found.ids, found.tokens)],
              [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]]
    if ByteLevel().decode(found.tokens) != " " + text or b.decode(b.encode(text)) != text or "▁" in text:
        return []
    ends = [list(np.cumsum([n for _, n in t])) for t in tokens]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [[[i for (i, _), e in zip(t, own) if start < e <= end] for t, own in zip(tokens, ends)] for start, end in zip([0, *cuts], cuts)]


def made_up_texts():
    draw = random.Random(4)
    words = ["the", "Games", "élan", "日本語", "x1", "42", "  ", "\n", "don't", "🎲", "-->", "tokenization", "\t\t", "ß", "<|endoftext|>", "</s>", "<0x41>"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 80))) for _ in range(40)]
    return [*texts, *texts[:3], None, "", " ", "   ", "a", "▁ stands for a space", "é", "x" * 3000, "trailing  ", " leading", "\x00 zero", "a b 　c"]


@pytest.fixture(scope="module")
def expected(paths):
    return [plain_groups(t, paths) for t in made_up_texts()]


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_equals_a_plain_comparison(spark, paths, expected):
    texts = made_up_texts()
    times = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id bigint, text string, groups string")
    aligned = stage(align_texts(docs, *paths), "aligned")
    got, counts = ({r.doc_id: r for r in x.collect()} for x in (aligned, with_link_counts(aligned)))
    assert len(got) == len(counts) == len(texts)
    for i, groups in enumerate(expected):
        r = got[i]
        assert r.groups == as_text(groups), texts[i]
        assert (r.n_a, r.n_b) == tuple(sum(len(g[k]) for g in groups) for k in (0, 1))
        assert list(zip(r.linked_a, r.linked_b)) == [(a[-1], b[-1]) for a, b in groups]
        assert counts[i].count_sum == sum(times[a[-1], b[-1]] for a, b in groups)
        assert counts[i].n_best == sum(times[a[-1], b[-1]] == most[b[-1]] for a, b in groups)


@pytest.mark.parametrize("part, window, stretch", [(5, 40, 3), (1, 1, 1), (30, 1000, 512)])
def test_texts_cut_in_parts_have_the_same_groups(paths, expected, monkeypatch, part, window, stretch):
    for name, value in (("PART_CHARACTERS", part), ("WINDOW_BYTES", window), ("STRETCH_BYTES", stretch)):
        monkeypatch.setattr(alignment, name, value)
    aligner = alignment.Aligner(alignment.ByteLevelVocabulary(paths[0]), alignment.PieceVocabulary(paths[1]))
    rows = [r for some in aligner.align_column(pa.array(made_up_texts())) for r in some]
    assert [r[2] for r in rows] == list(map(as_text, expected))


def test_common_ends_of_random_offsets():
    draw = np.random.default_rng(1)
    a, b = (np.append(np.unique(draw.integers(1, 5000, n)), 5000) for n in (900, 1500))
    for starts in ([0], [0, 1, 2, 4999], range(0, 5000, 7)):
        at_a, at_b = common_ends(a, b, np.array(starts))
        assert list(a[at_a]) == list(b[at_b]) == sorted(set(a) & set(b))


def test_a_very_long_text_and_an_empty_table(spark, paths):
    text = "many words of a long text, " * 60_000
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = align_texts(docs, *paths).first()
    tokens = Tokenizer.from_file(paths[0]).encode(" " + text).ids
    assert row.n_a == len(tokens) and row.groups.count(";") + 1 == len(row.linked_a)
    assert with_link_counts(stage(align_texts(docs.limit(0), *paths), "aligned")).isEmpty()
