"""Byte-level BPE encoding and decoding with sentencepiece.

A byte-level vocabulary (a rank file, or a dictionary from token bytes to
ranks) is turned into a sentencepiece BPE model without training anything:
every byte is written as one character, a token is a piece scored by its
negative rank, and texts are not normalised. The best-scored merge is then the
lowest-ranked one, so the ids are those of the vocabulary's own encoder.

Texts are split by a pattern first and every part is encoded by itself. Parts
repeat, so each task remembers the ids of the latest ones. Ids are
turned back into bytes by looking up each token.
"""

from __future__ import annotations

import base64
import codecs
import itertools
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm.shingles import slices
from ludorank.sources.tables import read_table

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 100_000
PARTS_AT_ONCE = 1 << 16
HUGE_TEXT = 1 << 22

# Bytes are written as characters of a block that has no white space or controls.
_AS_CHARACTERS = "".join(chr(0x4E00 + b) for b in range(256))


def _plain_class(what: str) -> str:
    """The characters up to U+FFFF of a Unicode class, as ranges for a bracket expression."""
    codes = np.array([ord(c) for c in regex.findall(what, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])))])
    cuts = np.flatnonzero(np.diff(codes) > 1)
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(codes[[0, *cuts + 1]], codes[[*cuts, -1]]))


def _plain(pattern: str) -> re.Pattern:
    """The same split for texts without characters beyond U+FFFF, over twice as fast."""
    letters, numbers, spaces = map(_plain_class, (r"\p{L}", r"\p{N}", r"\s"))
    for named, listed in ((r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]"), (r"\p{L}", f"[{letters}]"),
                          (r"\p{N}", f"[{numbers}]"), (r"\S", f"[^{spaces}]"), (r"\s", f"[{spaces}]")):
        pattern = pattern.replace(named, listed)
    return re.compile(pattern)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field in protocol-buffer wire format."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _spell(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _AS_CHARACTERS)[0]


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks, plus one unknown piece."""
    size = max(ranks.values()) + 1
    tokens: list[bytes | None] = [None] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    normal, unknown, unused = 1, 2, 5
    pieces = [_field(1, _spell(t).encode()) + _field(2, float(-i)) + _field(3, normal) if t is not None
              else _field(1, f"<unused {i}>".encode()) + _field(2, 0.0) + _field(3, unused) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    bpe = 2
    absent = (1 << 64) - 1  # -1: no such piece
    trainer = _field(3, bpe) + _field(4, size + 1) + _field(40, size) + b"".join(_field(n, absent) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self._split, self._plain_split = regex.compile(pattern), _plain(pattern)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text. Parts of many texts are looked up together, parts of a huge one in turn."""
        ids: list[list[bytes]] = []
        held: list[tuple[list[bytes], list[str]]] = []
        waiting = 0
        for text in texts:
            ids.append([])
            for parts in self._parts(text):
                held.append((ids[-1], parts))
                waiting += len(parts)
                if waiting >= PARTS_AT_ONCE:
                    self._look_up(held)
                    held, waiting = [], 0
        self._look_up(held)
        return [b"".join(x) for x in ids]

    def _parts(self, text: str) -> Iterator[list[str]]:
        split = self._plain_split if len(text.encode("utf-16-le")) == 2 * len(text) else self._split
        if len(text) <= HUGE_TEXT:
            yield split.findall(text)
            return
        matches = (m[0] for m in split.finditer(text))
        while parts := list(itertools.islice(matches, PARTS_AT_ONCE)):
            yield parts

    def _look_up(self, held: list[tuple[list[bytes], list[str]]]) -> None:
        wanted = set().union(*(parts for _, parts in held))
        if len(self._known) > REMEMBERED:
            self._known.clear()
        if new := list(wanted.difference(self._known)):
            ids = self._pieces.encode([_spell(p.encode()) for p in new], num_threads=1)
            self._known.update(zip(new, (struct.pack(f"<{len(i)}I", *i) for i in ids)))
        for out, parts in held:
            out.append(b"".join(map(self._known.__getitem__, parts)))


class Decoder:
    """Turns ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = np.empty(max(ranks.values()) + 1, dtype=object)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self._tokens[np.frombuffer(ids, "<u4")])


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a binary column ``ids``; a null text is encoded like an empty one, to no ids.

    ``vocabulary`` is the path of a rank file that every worker can read.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Encoder(read_ranks(vocabulary))
        for texts in batches:
            parts = [codec.encode(t.as_py() or "" for t in texts.slice(a, b - a)) for a, b in slices(texts)]
            yield pa.array([ids for part in parts for ids in part], pa.binary())

    return docs.withColumn("ids", F.arrow_udf(encode, "binary")(F.col(text_col).cast("string")))


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes its ids stand for; null has none."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Decoder(read_ranks(vocabulary))
        for ids in batches:
            yield pa.array((codec.decode(i.as_py() or b"") for i in ids), pa.binary(), size=len(ids))

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, as of `encode_texts` and `decode_ids`, in one pass over the texts."""
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(ranks := read_ranks(vocabulary)), Decoder(ranks)
        for texts in batches:
            ids = [x for a, b in slices(texts) for x in encoder.encode(t.as_py() or "" for t in texts.slice(a, b - a))]
            decoded = pa.array(map(decoder.decode, ids), pa.binary(), size=len(ids))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    coded = F.arrow_udf(code, "ids binary, decoded binary")(F.col(text_col).cast("string"))
    return docs.select(F.struct("*").alias("_doc"), coded.alias("_coded")).select("_doc.*", "_coded.*")


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, and digests of the ids and of the bytes decoded from them."""
    both = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return round_trip(read_table(spark, data_dir, "documents"), default_vocabulary())
