"""Tolerant parsing and rounding of delivered text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderproof.functions import (
    cents,
    parse_date,
    parse_double,
    parse_flag,
    parse_whole_number,
    sum_cents,
)
from orderproof.functions.parsing import round_whole


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_dates_start_in_year_one(spark):
    rows = spark.createDataFrame([("0000-01-01",), ("0001-1-1",), ("9999/12/31",), ("2023-02-29",)], "t string")
    found = [r[0] for r in rows.select(parse_date("t").cast("string")).collect()]
    assert found == [None, "0001-01-01", "9999-12-31", None]


def test_dates(spark):
    import datetime as dt

    got = _one(
        spark,
        parse_date,
        ["2026/01/05", "2026-1-5", "2026-01", "2026-02-30", " 2026-03-04 ", "2026-05-06 junk",
         "2026-05-06 10:11:12", "2026-05-06T10:11", "31/12/2026", "not-a-date", "  ", None,
         "2024-02-29", "2026-13-01"],
    )
    assert got == [
        dt.date(2026, 1, 5), dt.date(2026, 1, 5), None, None, dt.date(2026, 3, 4), None,
        dt.date(2026, 5, 6), dt.date(2026, 5, 6), None, None, None, None,
        dt.date(2024, 2, 29), None,
    ]


def test_doubles(spark):
    got = _one(
        spark,
        parse_double,
        [" 10.00", "-1.00", "1.234,50", "12,90", "1e3", "N/A", "NaN", "", "5%", "1.5d", ".5", "2."],
    )
    assert got[:2] == [10.0, -1.0]
    assert got[2:4] == [None, None]
    assert got[4] == 1000.0 and got[5] is None and math.isnan(got[6])
    assert got[7:10] == [None, None, None]
    assert got[10:] == [0.5, 2.0]


def test_whole_numbers(spark):
    got = _one(
        spark,
        parse_whole_number,
        ["2.5", "2.0", "0.4", "1e1", " 2", "abc", "1_000", "-1", "-2.5", "0x10", None],
    )
    assert got == [3, 2, 0, 10, 2, None, None, -1, -3, None, None]


def test_flags(spark):
    got = _one(spark, parse_flag, ["TRUE", "False", "yes", "1", " false", None, "true"])
    assert got == [True, False, None, None, None, None, True]


@pytest.mark.parametrize(
    "value,expected", [(1.005, 1.0), (0.285, 0.28), (-0.125, -0.13), (2.675, 2.68), (1.0, 1.0)]
)
def test_cents_scale_then_round(spark, value, expected):
    assert _one(spark, cents, [value], "double") == [expected]


def test_impossible_times_and_line_breaks_do_not_parse(spark):
    texts = ["2024-01-05 99:99", "2024-01-05 24:00", "2024-01-05 23:59:60", "2024-01-05\n", "12\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.where(parse_date("t").isNotNull() | parse_double("t").isNotNull()).count() == 0
    good = spark.createDataFrame([("2024-01-05 7:30",), ("2024-01-05T23:59:59Z",)], "t string")
    assert good.where(parse_date("t").isNotNull()).count() == 2


def test_cent_totals_do_not_depend_on_partitions(spark):
    # Made-up amounts; a running total in doubles loses cents behind the large ones.
    rows = [(i % 3, float(x)) for i, x in enumerate([8e13, 0.01, -8e13, 0.07, 0.1, 0.2] * 500)]
    df = spark.createDataFrame(rows, "k int, amount double")
    found = {
        tuple(df.repartition(n).agg(sum_cents("amount")).first()) for n in (1, 3, 7)
    }
    assert found == {(190.0,)}


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([None, None], None),
        ([None, 1.25], 1.25),
        ([1.0, math.nan], math.nan),
        ([1.0, math.inf], math.inf),
        ([1e300, 2.0], 1e300),
    ],
)
def test_cent_totals_of_odd_amounts(spark, amounts, expected):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    found = df.agg(sum_cents("amount")).first()[0]
    assert found == expected or (math.isnan(expected) and math.isnan(found))


def test_whole_numbers_round_half_away_from_zero(spark):
    values = [0.5, -0.5, 1.5, 2.5, -2.5, 0.49999999999999994, -0.2, 4503599627370497.5, 1e300, float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [tuple(r) for r in df.select(round_whole("v"), F.round("v", 0)).collect()]
    assert [str(a) for a, _ in got] == [str(b) for _, b in got]
    assert [a for a, _ in got][:7] == [1.0, -1.0, 2.0, 3.0, -3.0, 0.0, 0.0]
    plan = df.select(cents("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "rint" in plan.lower() and "round(" not in plan
