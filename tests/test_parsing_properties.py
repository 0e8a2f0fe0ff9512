"""The Spark parsers agree with a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderproof.functions import parse_date, parse_double, parse_whole_number

NUMBER = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")
DATE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
                  r"(?:Z|[+-]\d{2}(?::?\d{2})?)?)?")


def python_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    if NUMBER.fullmatch(t) or t.lower() == "nan":
        return float(t)
    return None


def python_whole(text):
    v = python_double(text)
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    r = math.floor(abs(v) + 0.5) * (1 if v >= 0 else -1)
    return r if -(2**31) <= r < 2**31 else None


def python_date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text.strip(" ").replace("/", "-"))
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


number_text = st.text(alphabet="0123456789.+-eE ,aN_%", max_size=8)
date_text = st.text(alphabet="0123456789-/ T:", max_size=14) | st.builds(
    lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}",
    st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 33), st.sampled_from("-/"),
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=200, max_size=200))
def test_numbers(spark, values):
    values += ["1.", ".5", "+.5", "1e3", " 2 ", "NaN", "nan", "1e400", "-0", "2.5", "-2.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_double("v").alias("d"), parse_whole_number("v").alias("q")).collect()
    for v, r in zip(values, rows):
        assert _same(r.d, python_double(v)), v
        assert r.q == python_whole(v), v


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=200, max_size=200))
def test_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_date("v").alias("d")).collect()
    for v, r in zip(values, rows):
        assert r.d == python_date(v), v
