"""Period and value parsing agree with a plain-Python statement of the rules on generated texts."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.functions import parse_period, parse_value

_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")


def _value(text):
    if text is None:
        return None
    s = text.strip()
    if not _NUMBER.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def _period(text):
    if text is None:
        return None
    s = text.strip()
    if not _WHOLE.fullmatch(s):
        return None
    v = int(s.split(".")[0])
    return v if -(2**31) <= v < 2**31 else None


_pieces = st.sampled_from(["0", "1", "2", "9", "20", "2020", ".", "e", "E", "+", "-", " ", "\t", "\xa0",
                           "　", "a", "d", "NaN", "Q1", "YR", "00", "5", "e5", "e999"])
_texts = st.one_of(st.none(), st.lists(_pieces, max_size=6).map("".join))


@settings(max_examples=30, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=40))
def test_parsers_match_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_value(F.col("t")).alias("v"), parse_period(F.col("t")).alias("p")).collect()
    assert [r.v for r in got] == [_value(t) for t in texts]
    assert [r.p for r in got] == [_period(t) for t in texts]
