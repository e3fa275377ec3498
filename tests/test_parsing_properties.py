"""The column parsers agree with a plain-Python statement of the same rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ludorank.functions.parsing import parse_rating, parse_unsigned_int

NUMBERISH = st.text(alphabet="0123456789+-.eE ,/naNIfity\t", max_size=12)


def _rating(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) and 0.0 <= v <= 10.0 else None


def _game_id(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v <= 2147483647 else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), NUMBERISH, st.text(max_size=6)), min_size=50, max_size=300))
def test_parsers_match_plain_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_rating("s").alias("r"), parse_unsigned_int("s").alias("g")).collect()
    for v, row in zip(values, got):
        assert row["r"] == _rating(v), v
        assert row["g"] == _game_id(v), v
