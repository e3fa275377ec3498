"""Word-shingle sets of many texts at once, with numpy over Arrow string buffers.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), with A-Z
lower-cased. A text's set holds its distinct five-word shingles; a text of one
to four words has its whole word sequence as the one element; a text without
words, an empty text and a null have the empty set.

Words and shingles are represented by 64-bit hashes. Texts are read as one
stream of bytes in chunks cut at white space, so memory follows the number of
words, not the length of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _random_words(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, n, dtype=np.uint64)


_BYTE_VALUE = _random_words(256, 11)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE = _random_words(SHINGLE_WORDS, 12) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer chunk needs them."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(n, _BASE, dtype=np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = np.uint64(pow(int(_BASE), -1, 1 << 64))
            cls.down = np.cumprod(steps, dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string array into runs of rows of about ``max_bytes`` of text, at least one row each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, side="right")))
        yield at, to
        at = to


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string array; nulls become empty texts."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (one more at the end)."""
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(raw)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    lasts = bounds[1:][bounds[1:] > 0] - 1
    stops[lasts] = inside[lasts]
    ends = np.flatnonzero(stops) + 1
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        # Whole words only: as many as fit a chunk, at least one.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK_BYTES, side="right")))
        lo, hi = starts[at], ends[to - 1]
        up, down = _Powers.upto(int(hi - lo) + 1)
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[raw[lo:hi]] * up[:-1], out=total[1:])
        s = starts[at:to] - lo
        out[at:to] = (total[ends[at:to] - lo] - total[s]) * down[s]
        at = to
    return mix(out), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, end to end, and each text's bounds in them."""
    words, bounds = word_hashes(*string_buffers(texts))
    counts = np.diff(bounds)
    n_raw = np.where(counts == 0, 0, np.maximum(counts - SHINGLE_WORDS + 1, 1))
    to = np.concatenate([[0], np.cumsum(n_raw)])
    # Position of each shingle's first word, and the end of its text.
    first = np.arange(to[-1]) + np.repeat(bounds[:-1] - to[:-1], n_raw)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    values = np.zeros(to[-1], dtype=np.uint64)
    short = np.repeat(counts < SHINGLE_WORDS, n_raw)
    length = np.repeat(counts, n_raw)
    for k in range(SHINGLE_WORDS):
        part = padded[first + k] * _PLACE[k]
        part[short & (length <= k)] = k
        values += part
    values = mix(values)
    for a, b in zip(to[:-1], to[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[to[:-1][n_raw > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[to]
