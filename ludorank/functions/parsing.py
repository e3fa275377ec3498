"""Column expressions that validate and parse raw text fields.

Every parser returns a Column that is null when the text is not acceptable,
so validity is always ``parsed.isNotNull()``. They are built only from Spark
SQL built-ins, so they stay inside whole-stage code generation and never
depend on the session's ANSI setting (``try_cast`` never throws).
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end with \z, as $ would also match before a final line break.
# Plain non-negative integer written with ASCII digits only; leading zeros allowed.
UNSIGNED_DIGITS = r"^[0-9]+\z"
# Integer with an optional sign.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Finite decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

RATING_MIN = 0.0
RATING_MAX = 10.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_unsigned_int(c: Column | str) -> Column:
    """ASCII digits only, value at most 2147483647, else null. ``'007'`` is 7."""
    c = _col(c)
    return F.when(c.rlike(UNSIGNED_DIGITS), c.try_cast("int"))


def parse_signed_integral(c: Column | str, type_name: str) -> Column:
    """Optional sign and digits, outer spaces ignored, within the type's range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast(type_name))


def _decimal_between(c: Column | str, type_name: str, lo: float, hi: float) -> Column:
    """A decimal number of the closed range [lo, hi], outer spaces ignored, else null.

    The value is named as few times as can be, since a filter on the result works it out again for each time.
    Casts ignore outer spaces by themselves.
    """
    v = _col(c).try_cast(type_name)
    return F.when(F.trim(_col(c)).rlike(DECIMAL_NUMBER) & v.between(lo, hi), v)


def parse_decimal(c: Column | str, type_name: str = "double") -> Column:
    """A finite decimal number, outer spaces ignored, else null.

    ``NaN``, ``Infinity``, ``7,5`` and ``8/10`` are rejected; so is a value
    that overflows the target type to infinity.
    """
    return _decimal_between(c, type_name, -sys.float_info.max, sys.float_info.max)


def parse_rating(c: Column | str, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """A finite decimal rating within the closed range [lo, hi], else null."""
    return _decimal_between(c, "double", max(lo, -sys.float_info.max), min(hi, sys.float_info.max))
