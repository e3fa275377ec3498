"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

A paragraph is a line of text. It's hashed to a wide vector of bits, the sum of
one random vector for the whole line and one for each of its sentences, and a
document's fingerprint is the sum of its paragraphs' vectors, component by
component modulo 2**11. So

- the order of paragraphs doesn't matter, and equal texts have equal
  fingerprints; other texts have other ones, save for a chance of about 2**-120;
- a paragraph is inserted or deleted by adding or subtracting its own
  fingerprint, without the rest of the document;
- two fingerprints tell how much of two documents is the same: around their
  means, the angle between the vectors is that between the documents'
  sentence counts, to about 0.09.

A fingerprint is an array of `WORDS` + 1 longs: the number of hashed units, then
the components, five to a long, each with a spare bit that takes the carry. A
null text has the fingerprint of an empty one. Only SQL functions are used, row
by row, so no text is too long for it and ids don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 24
LANES = 5
LANE_BITS = 12  # eleven and the spare one
MODULUS = 1 << LANE_BITS - 1

_EACH = sum(1 << LANE_BITS * k for k in range(LANES))
_KEEP = _EACH * (MODULUS - 1)
_SPARE = _EACH * MODULUS


def _units(text: Column) -> Column:
    """Hashes of a text's lines and of their sentences."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda x: F.xxhash64(F.lit(1), x))
    sentences = F.transform(F.split(text, r"(?<=[.!?])\s+|\n"), lambda x: F.xxhash64(F.lit(2), x))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.concat(lines, sentences))


def fingerprint_of_units(units: Column) -> Column:
    """The fingerprint of hashed units: their number and the sums of their bit vectors."""
    keep, each = F.lit(_KEEP).cast("long"), F.lit(_EACH).cast("long")

    def component(k: int) -> Column:
        bits = lambda unit: F.xxhash64(unit, F.lit(k)).bitwiseAND(each)
        return F.aggregate(units, F.lit(0).cast("long"), lambda total, unit: (total + bits(unit)).bitwiseAND(keep))

    return F.array(F.size(units).cast("long"), *map(component, range(WORDS)))


def with_fingerprint(df, text_col: str, out_col: str):
    """``df`` with the fingerprint of a text column."""
    return (df.withColumn("_units", _units(F.col(text_col)))
            .withColumn(out_col, fingerprint_of_units(F.col("_units"))).drop("_units"))


def insert(whole: Column, part: Column) -> Column:
    """Fingerprint after paragraphs with the fingerprint ``part`` were added."""
    return F.zip_with(_counted(whole), _counted(part), lambda a, b: F.when(a["k"] == 0, a["v"] + b["v"]).otherwise(
        (a["v"] + b["v"]).bitwiseAND(F.lit(_KEEP).cast("long"))))


def delete(whole: Column, part: Column) -> Column:
    """Fingerprint after paragraphs with the fingerprint ``part`` were removed."""
    # The spare bits are set before subtracting, so no component borrows from the next.
    return F.zip_with(_counted(whole), _counted(part), lambda a, b: F.when(a["k"] == 0, a["v"] - b["v"]).otherwise(
        (a["v"].bitwiseOR(F.lit(_SPARE).cast("long")) - b["v"]).bitwiseAND(F.lit(_KEEP).cast("long"))))


def _counted(fingerprint: Column) -> Column:
    return F.transform(fingerprint, lambda v, k: F.struct(v.alias("v"), k.alias("k")))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def offsets(fingerprint: Column) -> Column:
    """Twice each component less the number of units: its distance from the mean, in one array."""
    n = F.get(fingerprint, F.lit(0))
    lanes = F.transform(F.sequence(F.lit(0), F.lit(WORDS * LANES - 1)), lambda k: F.call_function(
        "shiftright", F.get(fingerprint, F.floor(k / LANES).cast("int") + 1), k % LANES * LANE_BITS).bitwiseAND(F.lit(MODULUS - 1).cast("long")))
    return F.transform(lanes, lambda c: F.pmod(2 * c - n + MODULUS, F.lit(2 * MODULUS)) - MODULUS)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """How much two documents share, from 0 to 1, given the `offsets` of their fingerprints.

    Equal ones give 1, also where both texts are empty; an empty text is unlike any other.
    """
    size = F.sqrt(_dot(a, a) * _dot(b, b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / size)))
