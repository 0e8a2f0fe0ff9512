"""Payment suggestions against going down the ranking of all pairs."""

from __future__ import annotations

import datetime
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderproof.operators.matching import match_payments

START = datetime.date(2026, 1, 1)


def by_hand(payments, orders):
    ranked = []
    for (payment, amount, paid), (order, total, due) in itertools.product(set(payments), orders):
        gap = float(Decimal(repr(round((amount - total) * 100, 6))).quantize(Decimal(1), ROUND_HALF_UP)) / 100
        days = (paid - due).days
        if abs(gap) <= 0.05 and 0 <= days <= 45:
            ranked.append((abs(gap), days, payment, order, amount, total, gap))
    taken, found = set(), set()
    for _, days, payment, order, amount, total, gap in sorted(ranked):
        if not {("p", payment), ("o", order)} & taken:
            taken |= {("p", payment), ("o", order)}
            found.add((payment, order, amount, total, gap + 0.0, days))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_match_payments(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Made up: few prices and dates, so that many pairs tie, and payment IDs with several versions.
    day = lambda last: START + datetime.timedelta(days=rng.randrange(last))
    price = lambda: rng.choice([10.0, 10.01, 10.02, 10.05, 55.5])
    payments = [(f"P{rng.randrange(50):02}", price(), day(9)) for _ in range(60)]
    payments += payments[:5] + [("P98", float("nan"), START), ("P99", 10.0, START + datetime.timedelta(days=80))]
    # A hot price and date.
    payments += [(f"Q{at:02}", 99.0, START) for at in range(30)]
    orders = [(f"O{at:02}", price(), day(7)) for at in range(50)] + [("O97", float("nan"), START)]
    orders += [(f"R{at:02}", 99.0, START) for at in range(25)]
    number = itertools.count()

    def keep(df):
        path = f"{tmp_path}/{next(number)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = match_payments(
        spark.createDataFrame(payments, "payment_id string, payment_amount double, payment_date date"),
        spark.createDataFrame(orders, "order_id string, order_total double, order_date date"),
        keep,
    ).collect()
    usable = [row for row in payments if row[1] == row[1]]
    assert {tuple(row) for row in found} == by_hand(usable, [row for row in orders if row[1] == row[1]])
    assert len(found) == len({row.payment_id for row in found}) == len({row.order_id for row in found})
