"""Customers over time and places where failures concentrate, against brute-force versions."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderproof.operators import customers
from orderproof.plans import jobs
from orderproof.sources.feeds import read_feeds

DAY = datetime.timedelta(days=1)


def newest(value):
    """Sorts newer values first and None last."""
    return (value is None, -value.toordinal() if value else 0)


def last_null(value):
    return (value is None, value if value is not None else "")


@pytest.mark.parametrize("small", [True, False])
def test_customer_as_ordered(spark, small_dir, odd_dir, small):
    folder = small_dir if small else odd_dir
    raw = read_feeds(spark, folder, landing=True).customers
    versions = defaultdict(list)
    from orderproof.operators.staging import stage_customers

    for row in stage_customers(raw, "received_at").collect():
        versions[row.customer_id].append(row)
    expected = []
    for order in jobs.dedup_orders(spark, folder).collect():
        known = [
            v
            for v in versions.get(order.customer_id, []) if order.customer_id and order.order_date
            and v.received_at.date() <= order.order_date
        ]
        latest = [v for v in known if v.received_at == max(k.received_at for k in known)]
        latest.sort(key=lambda v: (newest(v.created_at), last_null(v.customer_name),
                                   last_null(v.customer_segment), last_null(v.region), last_null(v.is_active)))
        own = latest[0] if latest else None
        expected.append((order.order_id, order.order_date, order.customer_id, *(
            (own.customer_segment, own.region, own.is_active, own.received_at) if own else [None] * 4)))
    found = [tuple(row) for row in jobs.customer_as_ordered(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_customers_active_between(spark):
    rng = random.Random(2)
    start = datetime.date(2026, 1, 28)
    rows = [(start + rng.randrange(40) * DAY, f"C{rng.randrange(60)}") for _ in range(200)]
    rows += [(datetime.date(2026, 5, 1), "C1"), (None, "C1"), (start, None)]
    orders = spark.createDataFrame(rows, "order_date date, customer_id string")
    found = customers.active_by_month(customers.daily_customers(orders)).collect()
    months = defaultdict(set)
    for day, customer in rows:
        if day and customer:
            months[day.replace(day=1)].add(customer)
    before = lambda month: months.get((month - DAY).replace(day=1), set())
    assert {tuple(r) for r in found} == {(m, len(c), len(c & before(m))) for m, c in list(months.items())}


def near(a: str, b: str) -> bool:
    """Equal, or one character apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_identity_groups(spark, tmp_path):
    rng = random.Random(4)
    # Made-up names, with accents, white space, missing and equal ones.
    names = ["".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(60)]
    names += ["Zoë  Müller", "zoe muller ", "ZOE MULER", "Ｚ", None, " ", "x" * 3000, "x" * 2999 + "y", "Qq", "q"]
    rows = [(f"C{at:03}", name) for at, name in enumerate(names)] + [(None, "ab")]
    table = spark.createDataFrame(rows, "customer_id string, customer_name string")
    number = itertools.count()

    def keep(df):
        path = f"{tmp_path}/{next(number)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = customers.identity_groups(table, keep).collect()
    compared = {c: customers.compared_name(n) for c, n in rows if c and customers.compared_name(n)}
    group = {c: c for c in compared}
    for _ in compared:
        for a, b in itertools.combinations(compared, 2):
            if group[a] != group[b] and near(compared[a], compared[b]):
                group[a] = group[b] = min(group[a], group[b])
    sizes = Counter(group.values())
    expected = {(g, c, names[int(c[1:])], sizes[g]) for c, g in group.items() if sizes[g] > 1}
    assert {tuple(row) for row in found} == expected
    assert customers.identity_groups(table.limit(0), keep).count() == 0


def test_rests_of_names_are_never_gathered(spark, tmp_path):
    # Made-up names; their file is small, but each has as many rests as characters.
    path = str(tmp_path / "names")
    spark.createDataFrame([("ab" * 40,), ("ab" * 39 + "a",), ("b",)], "name string").write.parquet(path)
    links = customers.similar_names(spark.read.parquet(path))
    assert [tuple(row) for row in links.collect()] == [("ab" * 40, "ab" * 39 + "a")]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_hotspots_of_whole_tables(spark, odd_dir):
    found = jobs.failure_hotspots(spark, odd_dir)
    assert found.where(F.col("failing_rows") > F.col("all_rows")).isEmpty() and not found.isEmpty()
