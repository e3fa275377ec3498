"""Display and encoding helpers."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _round_exact(values: pd.Series, digits: int) -> pd.Series:
    quantum = Decimal(1).scaleb(-digits)
    out = [None if v is None or v != v else
           float(Decimal(float(v)).quantize(quantum, rounding=ROUND_HALF_UP))
           for v in values]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _round_2dp(values: pd.Series) -> pd.Series:
    return _round_exact(values, 2)


def round_half_away(c: Column | str, digits: int = 2) -> Column:
    """Round a number's exact binary value to ``digits`` decimals, halves away from zero.

    Spark's ``round`` works on the shortest decimal that prints the double
    (2.675 rounds up), while the stored value 2.67499999... should round down.
    ``Decimal(float)`` sees the exact value, so this runs as an Arrow-batched
    helper; it is meant for display columns of bounded result sets.
    """
    if digits != 2:
        raise ValueError("only two decimals are supported")
    c = F.col(c) if isinstance(c, str) else c
    return _round_2dp(c.cast("double"))


def json_record(*cols: str) -> Column:
    """One JSON object per row with typed values; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
