"""URL filtering with many wildcard rules at once.

All patterns are packed side by side into the bits of a few 64-bit words, one
bit for each character. A Shift-And automaton then moves every pattern one
character further with a shift, an AND and an OR, for a whole batch of URLs at
a time, however many patterns there are. A `*` stands for any run of characters
but `/`, and `**` for any run at all.

The canonical form of a URL is its host, from the first ``://`` up to the next
``/``, ``?`` or ``#``, with A-Z lower-cased, followed by its path up to ``?`` or
``#``. A null, or a URL without ``://``, has neither and matches no rule.

Host rules name a host and the start of a path, hold for all subdomains, and
the longest that fits decides. Where none does, wildcard patterns of known bad
names decide, and what they don't match is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.sources.tables import read_table

# (host, start of the path, verdict)
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Names of link farms, shops for pills and gambling sites, anywhere in the host, with and without a path.
BLOCKED_PATTERNS = tuple(f"*{name}*{path}" for name in ("spam", "cheap-", "pills", "casino", "porn", "viagra")
                         for path in ("", "/**"))

ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class WildcardAutomaton:
    """Shift-And masks of glob patterns; bit k of a pattern is its state after k characters."""

    on_byte: np.ndarray  # for each byte value, the states it leads to
    stays: np.ndarray  # states that a character keeps, where a wildcard stands: any but `/`, and `/`
    begin: np.ndarray
    finals: tuple[tuple[int, int], ...]  # word and bit of each pattern's last state

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> WildcardAutomaton:
        literals = [p.encode() for p in patterns]
        states = sum(len(p.replace(b"*", b"")) + 1 for p in literals)
        on_byte, stays, begin = (np.zeros((n, states // 64 + 1), np.uint64) for n in (256, 2, 1))
        finals, at = [], 0
        for pattern in literals:
            begin[0, at // 64] |= np.uint64(1 << at % 64)
            for k, char in enumerate(pattern):
                if char == ord("*"):
                    # The second star of a pair lets `/` through as well.
                    stays[int(pattern[k - 1:k] == b"*"), at // 64] |= np.uint64(1 << at % 64)
                else:
                    at += 1
                    on_byte[char, at // 64] |= np.uint64(1 << at % 64)
            finals.append((at // 64, at % 64))
            at += 1
        return cls(on_byte, stays, begin[0], tuple(finals))

    def match(self, texts: pa.Array) -> np.ndarray:
        """A row for each text, a column for each pattern: whether it matches the whole text."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")  # the texts not yet at their end come first
        start, length = bounds[:-1][order], length[order]
        state = np.tile(self.begin, (len(texts), 1))
        for k in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -k, side="left"))
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            char = raw[start[:live] + k]
            state[:live] = (moved & self.on_byte[char]) | (now & self.stays[(char == ord("/")).astype(int)])
        out = np.zeros((len(texts), len(self.finals)), dtype=bool)
        for j, (word, bit) in enumerate(self.finals):
            out[order, j] = (state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1
        return out


def canonical(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, both empty where there is no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, url_col: str = "url", host_rules: Sequence[tuple[str, str, str]] = HOST_RULES,
               blocked: Sequence[str] = BLOCKED_PATTERNS) -> DataFrame:
    """``pages`` with a struct column ``judged``: host, path, rule and verdict.

    ``rule`` is the host rule that decided, written as host and path, else null.
    """
    # The longest rule comes first, so the first that fits decides.
    rules = sorted(host_rules, key=lambda r: -len(r[0] + r[1]))
    names = np.array([host + path for host, path, _ in rules] + [None], dtype=object)
    verdicts = np.array([v for *_, v in rules] + ["allow", "block"], dtype=object)
    automaton = WildcardAutomaton.compile(
        [f"{host}{path}**" for host, path, _ in rules] + [f"*.{host}{path}**" for host, path, _ in rules] + list(blocked))

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            parts = [automaton.match(urls.slice(a, ROWS_AT_ONCE)) for a in range(0, len(urls), ROWS_AT_ONCE)]
            hits = np.concatenate(parts) if parts else np.zeros((0, len(automaton.finals)), bool)
            n = len(rules)
            fits = np.column_stack([hits[:, :n] | hits[:, n:2 * n], np.ones(len(hits), bool)])
            first = fits.argmax(axis=1)
            verdict = np.where(first < n, first, n + hits[:, 2 * n:].any(axis=1))
            yield pa.StructArray.from_arrays([pa.array(names[first], pa.string()), pa.array(verdicts[verdict], pa.string())],
                                             ["rule", "verdict"])

    judged = F.arrow_udf(judge, "rule string, verdict string")
    host, path = canonical(F.col(url_col))
    return (pages.select(F.struct("*").alias("_page"), host.alias("_host"), path.alias("_path"))
            .withColumn("_judged", judged(F.concat("_host", "_path")))
            .select("_page.*", F.struct(F.col("_host").alias("host"), F.col("_path").alias("path"),
                                        F.col("_judged.rule").alias("rule"), F.col("_judged.verdict").alias("verdict")).alias("judged")))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every url of ``pages``: page_id, host, path, rule, verdict."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")
