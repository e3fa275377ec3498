"""Alignment of the tokens that two tokenizers make of the same texts.

Where a token of each ends at the same byte, the text is cut: between two cuts
lie groups of tokens that stand for the same bytes, and the two tokens that end
at a cut are linked. Over a corpus, the links show which entries of the two
vocabularies correspond.

All texts of a batch are merged in lockstep. One numpy vector holds the place
of every text among its tokens of either kind; each step compares where all of
them end, notes links, moves the tokens that end first, and leaves out texts
that are done. Long texts take part as several stretches of bytes, so that no
text keeps the others waiting. Very long ones are also tokenized in parts, cut
where neither tokenizer joins characters.

How often each pair is linked is counted over the whole corpus. Of two tokens
that end together, the shorter one is the end of the longer one. So there are
never more pairs than both vocabularies have bytes, whatever the corpus, and the
counts are small enough for every task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ludorank.llm.staging import stage
from ludorank.llm.tokens import PATTERN
from ludorank.sources.tables import read_table

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PART_CHARACTERS = 1 << 16
WINDOW_BYTES = 1 << 18
STRETCH_BYTES = 256
LINKS_AT_ONCE = 1 << 18


class ByteLevelVocabulary:
    """A byte-level BPE tokenizer file whose ids follow its merges. Special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        # Bytes that print are written as themselves, the others, in order, as the alphabet's further characters.
        further = sorted(c for c in ByteLevel.alphabet() if ord(c) > 255)
        values = {c: ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        values |= zip(further, (b for b in range(256) if chr(b) not in values))
        special = tokenizer.get_added_tokens_decoder()
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if i not in special}
        self.sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self._ranks = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text after a space. Their bytes are always those of the text."""
        return [self._ranks.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class PieceVocabulary:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array(list(map(len, tokens)))
        self._bytes, self._at = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of each text after a space, or None if their bytes are others than its own."""
        ids = [np.array(i, np.uint32) for i in self._model.encode(texts, num_threads=1)]
        flat = np.concatenate(ids)
        sizes = self.sizes[flat]
        ends = np.cumsum(sizes)
        made = self._bytes[np.repeat(self._at[flat] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        cuts = np.append(0, ends)[np.cumsum([0, *map(len, ids)])]
        return [i if made[a:b] == b" " + t.encode() else None for i, t, a, b in zip(ids, texts, cuts, cuts[1:])]


def text_parts(text: str) -> Iterator[str]:
    """The text cut at single spaces that follow a visible character, each part long enough; the spaces go.

    No token has a space after another character, so the parts' tokens are those of the whole.
    """
    at = 0
    while (cut := re.compile(r"(?<=\S) ").search(text, at + PART_CHARACTERS)) if len(text) - at > PART_CHARACTERS else None:
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays of byte offsets that hold the same offset.

    ``starts`` are ascending offsets from 0 on; the stretches between them are merged in lockstep.
    """
    (a, stop_a), (b, stop_b) = ((f, np.append(f[1:], len(ends))) for ends in (ends_a, ends_b) for f in [np.searchsorted(ends, starts, side="right")])
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
        if not len(a):
            return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        found_a.append(a[together])
        found_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)


class Aligner:
    """Aligns the tokens of two vocabularies."""

    def __init__(self, a: ByteLevelVocabulary, b: PieceVocabulary):
        self._both = a, b
        self._names = [np.array([f"{i}{mark}" for i in range(max(len(a.sizes), len(b.sizes)))], dtype=object) for mark in ",|;"]

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text, ids of either kind in number, the groups as text, and linked ids; None if the tokens don't give the text again."""
        out: list[tuple | None] = [None] * len(texts)
        encoded = [v.encode(texts) for v in self._both] if texts else [[], []]
        right = [k for k, ids in enumerate(encoded[1]) if ids is not None]
        if not right:
            return out
        ids = [np.concatenate([x[k] for k in right]) for x in encoded]
        bounds = [np.cumsum([0, *(len(x[k]) for k in right)]) for x in encoded]
        sizes = np.array([len(texts[k].encode()) + 1 for k in right])
        first, stretches = np.cumsum(sizes) - sizes, -(-sizes // STRETCH_BYTES)
        number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        links = common_ends(*(np.cumsum(s[i]) for s, i in zip((v.sizes for v in self._both), ids)), np.repeat(first, stretches) + number * STRETCH_BYTES)

        # Each group's tokens of the first kind, then those of the second, in one row.
        (a, b), (end_a, end_b) = ids, links
        group_a, group_b = (np.repeat(np.arange(len(e)), np.diff(e, prepend=-1)) for e in links)
        commas, bars, semicolons = self._names
        row = np.empty(len(a) + len(b), dtype=object)
        row[np.arange(len(a)) + np.concatenate([[0], end_b + 1])[group_a]] = commas[a]
        row[np.arange(len(b)) + end_a[group_b] + 1] = commas[b]
        row[end_a + np.concatenate([[0], end_b[:-1] + 1])] = bars[a[end_a]]
        row[end_a + end_b + 1] = semicolons[b[end_b]]
        linked = np.searchsorted(end_a, bounds[0])
        for k, a0, a1, b0, b1, l0, l1 in zip(right, bounds[0], bounds[0][1:], bounds[1], bounds[1][1:], linked, linked[1:]):
            out[k] = a1 - a0, b1 - b0, "".join(row[a0 + b0:a1 + b1]), a[end_a[l0:l1]], b[end_b[l0:l1]]
        return out

    def align_column(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """What `align` gives for the rows of a column, some rows at a time; rows without tokens have empty results."""
        done, parts = 0, {}
        for window in _windows(texts):
            for (row, _), part in zip(window, self.align([p for _, p in window])):
                parts.setdefault(row, []).append(part)
            if window and (ready := window[-1][0]) > done:
                yield [_joined(parts.pop(r, [])) for r in range(done, ready)]
                done = ready
        if done < len(texts):
            yield [_joined(parts.pop(r, [])) for r in range(done, len(texts))]


def _windows(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Parts of the texts and their rows, up to a bounded size together."""
    window, held = [], 0
    for row, text in enumerate(texts):
        for part in text_parts(text.as_py()) if text.is_valid and text.as_py() else ():
            window.append((row, part))
            held += len(part) + 1
            if held >= WINDOW_BYTES:
                yield window
                window, held = [], 0
    yield window


def _joined(parts: list[tuple | None]) -> tuple:
    if not parts or None in parts:
        return 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    n_a, n_b, groups, a, b = zip(*parts)
    return sum(n_a), sum(n_b), "".join(groups)[:-1], np.concatenate(a), np.concatenate(b)


def align_texts(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                render: Callable[[str], str] = str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_a, n_b, groups, linked_a and linked_b.

    A is the byte-level vocabulary, B the sentencepiece one; both paths must be
    readable by every worker. ``groups`` has the ids of each group, like
    ``a1,a2|b1;a3|b2,b3``, or what ``render`` makes of that, since it is several
    times as long as the text; the linked arrays have the ids that end together, in
    order. A text that is null, empty, or not given again by the bytes of its
    tokens has no tokens. Rows that repeat an id are aligned each, other columns
    are ignored, and texts of any length are taken whole.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelVocabulary(byte_level_path), PieceVocabulary(piece_path))
        as_lists = lambda arrays: pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.array(np.concatenate(arrays), pa.int32()))
        for batch in batches:
            at = 0
            for rows in aligner.align_column(batch.column("text")):
                n_a, n_b, groups, a, b = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(rows)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(list(map(render, groups)), pa.string()),
                     as_lists(a), as_lists(b)], ["doc_id", "n_a", "n_b", "groups", "linked_a", "linked_b"])
                at += len(rows)

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(align, "doc_id bigint, n_a bigint, n_b bigint, groups string, linked_a array<int>, linked_b array<int>")


def _pairs(linked_a: pa.Array, linked_b: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked ids as one number for each pair, with the rows' numbers of links; a bounded number of links at a time."""
    sizes = linked_a.value_lengths().to_numpy()
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LINKS_AT_ONCE, side="right")))
        a, b = (c.slice(at, to - at).flatten().to_numpy() for c in (linked_a, linked_b))
        yield a.astype(np.int64) << 32 | b, sizes[at:to]
        at = to


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: a, b, times, and best, whether no pair with the same b has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for linked, _ in _pairs(*batch.columns):
                pairs, times = np.unique(linked, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)], ["a", "b", "times"])

    pairs = (aligned.select("linked_a", "linked_b").mapInArrow(count, "a bigint, b bigint, times bigint")
             .groupBy("a", "b").agg(F.sum("times").alias("times")))
    most = pairs.groupBy("b").agg(F.max("times").alias("most"))
    return pairs.join(most, "b").select("a", "b", "times", (F.col("times") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """A stored table from `align_texts` with counts in place of the linked ids.

    n_best: the links that are the best of their b; count_sum: all links' counts together.
    """
    # The pairs are bounded by the vocabularies (see above), so the driver can hand them to all tasks.
    known = link_counts(aligned).select(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), "times", "best").orderBy("pair").toArrow()
    pair, times, best = (known.column(c).to_numpy().astype(np.int64) for c in ("pair", "times", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for linked, sizes in _pairs(batch.column("linked_a"), batch.column("linked_b")):
                found, ends = np.searchsorted(pair, linked), np.cumsum([0, *sizes])
                sums = [pa.array(np.diff(np.append(0, np.cumsum(x[found]))[ends])) for x in (best, times)]
                rows = batch.slice(at, len(sizes))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *sums], [*kept, "n_best", "count_sum"])
                at += len(sizes)

    kept = [c for c in aligned.columns if c not in ("linked_a", "linked_b")]
    schema = StructType([f for f in aligned.schema if f.name in kept]).add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(look_up, schema)


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def align_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two vocabularies in the folder that TOKENIZER_DIR names over every text of ``documents``."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_VOCABULARY, PIECE_VOCABULARY))
    aligned = stage(align_texts(read_table(spark, data_dir, "documents"), *paths, render=_digest), "aligned")
    aligned = aligned.withColumn("n_links", F.size("linked_a").cast("long"))
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                                            F.col("groups").alias("groups_sha256"))
