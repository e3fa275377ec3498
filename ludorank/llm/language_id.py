"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of `ORDER` characters over
lower-cased words (runs of letters, padded with spaces). The models lie in
sorted arrays of 64-bit n-gram keys, one row of log probabilities for all
languages beside each key. A text belongs to the language whose model gives the
lowest cross-entropy per character.

The models learn from a bounded sample: about `DOCS_PER_LANGUAGE` labelled
documents of each language, taken by a hash of the id. A part of the sample is
kept back to calibrate the rejection threshold: texts far less like their best
language than known texts of it are rejected. A rare language learns from all
its texts, and each fifth of them is calibrated on a model of the other four.

A text that is null or has no letter is ``und`` with score 0 and rejected;
so is every text if nothing was learned. Labels that are null are not learned
from. Of languages equally likely, the first in code-point order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm.shingles import mix, slices
from ludorank.sources.tables import read_table

ORDER = 4
DOCS_PER_LANGUAGE = 1000
RARE = 50  # labelled documents; a language with fewer learns from all of them
FOLDS = 5
DISCOUNT = 0.75
# Rejected: cross-entropy above this many times that of the hundredth part of
# known texts that fit their own language's model worst. With one of four
# languages left unlearned, 1.5 rejects at least 98.9% of its texts and at most
# 0.4% of the known ones; 2.0 rejects only 0.3% of English texts, 2.6% of German.
SLACK = 1.5
# The score is the posterior after as many characters of evidence.
EVIDENCE_CHARS = 20
UNKNOWN = "und"
SLICE_BYTES = 1 << 20  # of text at a time, as working arrays take about 60 times as much

_BITS = np.uint64(16)


class _Letters:
    """Which code points are letters; built once in each Python worker."""

    table: np.ndarray | None = None

    @classmethod
    def mask(cls, codes: np.ndarray) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        return cls.table[codes]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of all texts and where they stand.

    Returns the characters, one start and end per distinct word in them, and
    for each word in running text its text's number and its distinct word.
    """
    parts = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer("\n".join(parts).encode("utf-32-le"), np.uint32)
    inside = np.concatenate([[False], _Letters.mask(codes), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    text_end = np.cumsum([len(p) + 1 for p in parts])
    # A word's key sums a scrambled value for each character and its place in the word.
    begun = np.zeros(len(codes), np.int64)
    begun[start] = start
    place = np.arange(len(codes)) - np.maximum.accumulate(begun)
    value = mix(codes.astype(np.uint64) | (place.astype(np.uint64) + np.uint64(1)) << np.uint64(21))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    key = total[end] - total[start]
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    return codes, np.stack([start[first], end[first]]), np.searchsorted(text_end, start, side="right"), which


def _grams(codes: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams of `ORDER` characters of padded words, and each one's word."""
    length = spans[1] - spans[0] + 1  # the closing space is predicted too
    word = np.repeat(np.arange(len(length)), length)
    k = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    at, keys = spans[0][word] + k, np.zeros(len(word), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        here = at - back
        letter = (k >= back) & (here < spans[1][word])
        char = np.where(letter, codes[np.clip(here, 0, len(codes) - 1)] & 0xFFFF, 32).astype(np.uint64)
        keys = (keys << _BITS) | char
    return keys, word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial n-gram counts by language and by whether the text serves calibration."""
    for batch in batches:
        for a, b in slices(batch.column("text"), SLICE_BYTES):
            rows = batch.slice(a, b - a)
            for lang in rows.column("lang").unique().to_pylist():
                own = rows.filter(pc.equal(rows.column("lang"), lang))
                codes, spans, _, which = _words(own.column("text"))
                keys, word = _grams(codes, spans)
                times = np.bincount(which, minlength=spans.shape[1])
                grams, group = np.unique(keys, return_inverse=True)
                seen = np.bincount(group, weights=times[word], minlength=len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(seen)],
                                                 ["lang", "gram", "seen"])


@dataclass(frozen=True)
class LanguageModels:
    """Kneser-Ney models of several languages over shared sorted n-gram keys."""

    langs: tuple[str, ...]
    keys: tuple[np.ndarray, ...]  # by order, 1 first
    logs: tuple[np.ndarray, ...]  # log probability by key and language
    backoffs: tuple[np.ndarray, ...]  # by context length, 1 first: log weight of the shorter context
    contexts: tuple[np.ndarray, ...]
    ceilings: np.ndarray  # highest cross-entropy accepted, by language

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """From each language's distinct n-grams of the full order and their counts."""
        langs = tuple(sorted(counts))
        by_order = {n: [] for n in range(1, ORDER + 1)}
        for lang in langs:
            grams, seen = counts[lang]
            for n in range(ORDER, 0, -1):
                by_order[n].append((grams, seen))
                # Shorter n-grams count the different characters seen before them.
                grams, seen = np.unique(grams & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
        keys = tuple(np.unique(np.concatenate([g for g, _ in by_order[n]])) if langs else np.zeros(0, np.uint64)
                     for n in range(1, ORDER + 1))
        logs, backoffs, contexts = [], [], []
        lower = np.full((1, len(langs)), 1 / 65536)  # below single characters: all alike
        for n in range(1, ORDER + 1):
            context = np.unique(keys[n - 1] >> _BITS)
            own_context = np.searchsorted(context, keys[n - 1] >> _BITS)
            count = np.zeros((len(keys[n - 1]), len(langs)))
            for j, (grams, seen) in enumerate(by_order[n]):
                count[np.searchsorted(keys[n - 1], grams), j] = seen
            total, kinds = np.zeros((len(context), len(langs))), np.zeros((len(context), len(langs)))
            np.add.at(total, own_context, count)
            np.add.at(kinds, own_context, count > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            below = lower[np.searchsorted(keys[n - 2], keys[n - 1] & np.uint64((1 << 16 * (n - 1)) - 1))] if n > 1 else lower
            share = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[own_context]
            lower = share + weight[own_context] * below
            logs.append(np.log(lower).astype(np.float32))
            contexts.append(context)
            backoffs.append(np.log(weight).astype(np.float32))
        return cls(langs, keys, tuple(logs), tuple(backoffs), tuple(contexts), np.full(len(langs), np.inf))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the log probability of its last character after the others, by language."""
        out = np.zeros((len(grams), len(self.langs)), np.float32)
        left = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            gram = grams[left] & np.uint64((1 << 16 * n) - 1)
            found, at = _find(self.keys[n - 1], gram)
            out[left[found]] += self.logs[n - 1][at[found]]
            left, gram = left[~found], gram[~found]
            known, at = _find(self.contexts[n - 1], gram >> _BITS)
            out[left[known]] += self.backoffs[n - 1][at[known]]
        out[left] += np.float32(-np.log(65536))
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text by language, and its number of characters."""
        codes, spans, text, which = _words(texts)
        keys, word = _grams(codes, spans)
        grams, group = np.unique(keys, return_inverse=True)
        logs = self.log_probabilities(grams)[group]
        sums, chars = np.zeros((len(texts), len(self.langs))), np.bincount(text, (spans[1] - spans[0] + 1)[which], len(texts))
        for j in range(len(self.langs)):
            by_word = np.bincount(word, logs[:, j], spans.shape[1])
            sums[:, j] = np.bincount(text, by_word[which], len(texts))
        return -sums / np.maximum(chars, 1)[:, None], chars

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it's rejected, for each text."""
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, chars = self.entropies(texts)
        best, none = entropy.argmin(axis=1), chars == 0
        low = entropy.min(axis=1)
        score = 1 / np.exp(-(entropy - low[:, None]) * np.minimum(chars, EVIDENCE_CHARS)[:, None]).sum(axis=1)
        names = np.array(self.langs, dtype=object)[best]
        names[none] = UNKNOWN
        return names.tolist(), np.where(none, 0.0, score), none | (low > self.ceilings[best])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Models of the languages of ``labelled``, from about ``docs_per_language`` documents of each.

    The driver receives the sample's distinct n-grams and calibration
    entropies, both bounded by the sample.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels.fit({})
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))]), F.col("lang"))
    chosen = (known.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
              .withColumn("fold", F.pmod(F.shiftright("draw", 20), F.lit(FOLDS)).cast("string")))
    few = [k for k, n in sizes.items() if n < RARE]
    rare, kept_back = F.col("lang").isin(few), F.col("fold") == "0"
    models = _learn(chosen.where(~kept_back | rare))
    fits = _own_entropies(chosen.where(kept_back & ~rare), models)
    if few:
        # One model for each rare language and fold, named by both, that hasn't seen the fold.
        name = lambda fold: F.concat(fold, F.lit("/"), F.col("lang")).alias("lang")
        others = chosen.where(rare).withColumn("unseen", F.explode(F.array(*[F.lit(str(k)) for k in range(FOLDS)]))).where("unseen != fold")
        tried = _own_entropies(chosen.where(rare).select("text", name(F.col("fold"))), _learn(others.select("text", name(F.col("unseen")))))
        fits = fits.union(tried.select(F.expr("substring(lang, 3)"), "entropy"))
    worst = fits.groupBy("lang").agg(F.percentile_approx("entropy", 0.99).alias("high")).collect()
    high = {r["lang"]: r["high"] * SLACK for r in worst}
    # A language whose texts are all in one fold can't be calibrated on its own.
    return replace(models, ceilings=np.array([high.get(x, max(high.values(), default=np.inf)) for x in models.langs]))


def _learn(texts: DataFrame) -> LanguageModels:
    """A model for each ``lang`` of the texts."""
    counts = (texts.select("text", "lang").mapInArrow(_count, "lang string, gram bigint, seen bigint")
              .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas())
    return LanguageModels.fit({lang: (g["gram"].to_numpy().view(np.uint64)[(o := np.argsort(g["gram"].to_numpy().view(np.uint64)))],
                                      g["seen"].to_numpy()[o]) for lang, g in counts.groupby("lang")})


def _own_entropies(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """lang and entropy: the cross-entropy of each text under the model of its own ``lang``, if there is one."""
    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: j for j, lang in enumerate(models.langs)}
        for batch in batches:
            for a, b in slices(batch.column("text"), SLICE_BYTES):
                rows = batch.slice(a, b - a)
                entropy, chars = models.entropies(rows.column("text"))
                own = np.array([place.get(x, -1) for x in rows.column("lang").to_pylist()])
                use = (chars > 0) & (own >= 0)
                yield pa.RecordBatch.from_arrays([rows.column("lang").filter(pa.array(use)), pa.array(entropy[use, own[use]])], ["lang", "entropy"])

    return texts.select("text", "lang").mapInArrow(fits, "lang string, entropy double")


def identify(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: lang, score and rejected."""
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [models.predict(texts.slice(a, b - a)) for a, b in slices(texts, SLICE_BYTES)] or [([], np.zeros(0), np.zeros(0, bool))]
            names, scores, rejected = zip(*parts)
            yield pa.StructArray.from_arrays([pa.array(sum(names, []), pa.string()), pa.array(np.concatenate(scores)),
                                              pa.array(np.concatenate(rejected))], ["lang", "score", "rejected"])

    found = F.arrow_udf(predict, "lang string, score double, rejected boolean")
    return docs.withColumn("language", found(F.col(text_col).cast("string")))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of ``documents``: doc_id, held_out, lang_pred, score, rejected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.rejected")
