"""Approximate reports within their error bounds; verdicts consistent with figures."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from comparing import duck
from orderproof.plans import jobs
from orderproof.plans import reference_sql as sql


def test_distinct_customers_within_bounds(spark, odd_dir):
    got = {r.source_system: (r.customers, r.orders) for r in
           jobs.approx_distinct_customers_by_source(spark, odd_dir).collect()}
    exact = (
        jobs.dedup_orders(spark, odd_dir)
        .groupBy("source_system")
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("orders"))
        .collect()
    )
    assert len(got) == len(exact)
    for row in exact:
        customers, orders = got[row.source_system]
        assert orders == row.orders
        if row.n <= 100:
            assert customers == row.n
        else:
            assert abs(customers - row.n) <= 0.05 * row.n


def test_percentiles_within_rank_error(spark, odd_dir):
    mart = jobs.mart_orders(spark, odd_dir)
    ready = mart.where(
        (F.col("order_status") == "Completed") & (F.col("data_quality_status") == "Ready")
        & F.col("order_total").isNotNull() & ~F.isnan("order_total")
    )
    values = {}
    for r in ready.select("source_system", "order_total").collect():
        values.setdefault(r.source_system, []).append(r.order_total)
    got = jobs.approx_order_total_percentiles(spark, odd_dir).collect()
    assert len(got) == len(values)
    for row in got:
        totals = sorted(values[row.source_system])
        n = len(totals)
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_frequent_products_exact(spark, odd_dir):
    items = jobs.dedup_order_items(spark, odd_dir)
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.items for r in jobs.frequent_products(spark, odd_dir).collect()}
    assert set(got) == {p for p, c in exact.items() if c / n >= 0.01}
    assert all(got[p] == exact[p] for p in got)


def test_governed_gate_figures_match_sql(spark, odd_dir):
    cols, expected = duck(odd_dir, sql.query_sql(sql.GOVERNED_GATE_FIGURES_SQL))
    row = jobs.publication_gate_governed(spark, odd_dir).first()
    assert tuple(row[c] for c in cols) == expected[0]
    unresolved = jobs.unresolved_review_orders(spark, odd_dir).count()
    assert unresolved == row["unresolved_reviews"]


def test_verdict_follows_figures(spark, odd_dir):
    run = jobs.quality_run(spark, odd_dir)
    v = run.verdict.first()
    blocked = v["critical_failures"] > 0 or (
        v["quality_score"] is not None and v["quality_score"] < 0.98
    )
    assert v["publication_status"] == ("Blocked" if blocked else "Approved")
    assert v["publication_reason"]
    cols, expected = duck(odd_dir, sql.query_sql(sql.PUBLICATION_RUN_FIGURES_SQL))
    assert tuple(v[c] for c in cols) == expected[0]
