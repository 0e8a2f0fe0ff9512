"""Per-order totals of items and payments.

Items and payments are aggregated separately, each to one row per order,
before anything joins them: joining raw items to raw payments would multiply
every payment by the order's item count. Aggregating first also collapses a
hot order or customer key in map-side partial aggregation, before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.functions import cents, not_true
from orderproof.operators.joins import distinct_keys, salted_join

CAPTURED = "Captured"


def order_totals(items_u: DataFrame) -> DataFrame:
    """Rounded sum of net item amounts and item count per order."""
    return items_u.groupBy("order_id").agg(
        cents(F.sum("net_item_amount")).alias("order_total"),
        F.count(F.lit(1)).alias("item_count"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Captured total, greatest status text and payment rows per order.

    Payments are not deduplicated: a repeated payment row counts twice. The
    status is the greatest text in binary order ('Pending' beats 'Captured'),
    a deliberate, documented simplification of "latest".
    """
    captured = F.when(F.col("payment_status") == F.lit(CAPTURED), F.col("payment_amount"))
    return payments.groupBy("order_id").agg(
        cents(F.sum(captured.otherwise(F.lit(0.0)))).alias("captured_payment_amount"),
        F.max("payment_status").alias("latest_payment_status"),
        F.count(F.lit(1)).alias("payment_records"),
    )


def items_with_product_match(
    items_u: DataFrame,
    products: DataFrame,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """Deduplicated items with ``_product_known``: the product is in the catalog.

    The join is salted, so the best-selling product never lands in one
    shuffle partition.
    """
    keys = distinct_keys(products, ["product_id"], "_product_known")
    matched = salted_join(
        items_u, keys, "product_id", "order_item_id", hot=hot_products
    )
    return matched.withColumn(
        "_product_known", F.coalesce(F.col("_product_known"), F.lit(False))
    )


def _quality_flags() -> list:
    return [
        F.bool_or(~F.col("_product_known")).alias("has_product_reference_issue"),
        F.bool_or(not_true(F.col("quantity") > 0)).alias("has_item_quantity_issue"),
    ]


def item_quality(
    items_u: DataFrame,
    products: DataFrame,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """Per order: any item with an unknown product, any with a bad quantity."""
    matched = items_with_product_match(items_u, products, hot_products)
    return matched.groupBy("order_id").agg(*_quality_flags())


def order_item_rollup(
    items_u: DataFrame,
    products: DataFrame,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """Totals, item flags and inactive products per order in one aggregation pass.

    Combines :func:`order_totals` and :func:`item_quality`, and counts the
    pairs of an item and an inactive catalog row: a product listed twice as
    inactive counts twice per item. Catalog rows are counted per product first.
    """
    catalog = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_if(F.col("is_active") == F.lit(False)).alias("_inactive_rows"))
    )
    matched = salted_join(items_u, catalog, "product_id", "order_item_id", hot=hot_products)
    return (
        matched.withColumn("_product_known", F.col("_inactive_rows").isNotNull())
        .groupBy("order_id")
        .agg(
            cents(F.sum("net_item_amount")).alias("order_total"),
            F.count(F.lit(1)).alias("item_count"),
            *_quality_flags(),
            F.sum(F.coalesce(F.col("_inactive_rows"), F.lit(0))).alias("inactive_product_rows"),
        )
    )
