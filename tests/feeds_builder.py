"""Build tiny feeds in memory for hand-computed cases."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderproof.plans.run import QualityRun
from orderproof.sources.feeds import FEED_COLUMNS, Feeds

# Defaults for a valid row of each feed; tests override what they need.
DEFAULTS = {
    "raw_customers": {
        "customer_id": "C1",
        "customer_name": "Ada Ferreira",
        "customer_segment": "Consumer",
        "region": "North",
        "created_at": "2025-01-01",
        "is_active": "true",
    },
    "raw_products": {
        "product_id": "P1",
        "product_name": "Desk Lamp",
        "category": "Lighting",
        "unit_cost": "4.00",
        "list_price": "10.00",
        "is_active": "true",
    },
    "raw_orders": {
        "order_id": "O1",
        "order_date": "2026-03-01",
        "customer_id": "C1",
        "order_status": "Completed",
        "source_system": "web",
    },
    "raw_order_items": {
        "order_item_id": "OI1",
        "order_id": "O1",
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10.00",
        "discount_pct": "0",
    },
    "raw_payments": {
        "payment_id": "PAY1",
        "order_id": "O1",
        "payment_date": "2026-03-02",
        "payment_method": "Credit Card",
        "payment_status": "Captured",
        "payment_amount": "10.00",
    },
}


def feed(spark: SparkSession, name: str, rows) -> object:
    cols = FEED_COLUMNS[name]
    schema = ", ".join(f"{c} string" for c in cols)
    data = [tuple({**DEFAULTS[name], **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema)


def make_feeds(spark, customers=(), products=(), orders=(), items=(), payments=()) -> Feeds:
    return Feeds(
        feed(spark, "raw_customers", customers),
        feed(spark, "raw_products", products),
        feed(spark, "raw_orders", orders),
        feed(spark, "raw_order_items", items),
        feed(spark, "raw_payments", payments),
    )


def make_run(spark, **kwargs) -> QualityRun:
    return QualityRun(make_feeds(spark, **kwargs))


def counts(run: QualityRun) -> dict[str, int]:
    return {r.rule_name: r.failed_records for r in run.dq_summary.collect()}


def one_order(**overrides):
    """A complete, consistent single-order scenario."""
    base = dict(customers=[{}], products=[{}], orders=[{}], items=[{}], payments=[{}])
    base.update(overrides)
    return base
