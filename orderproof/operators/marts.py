"""Analytical marts: item grain and order grain.

The view behind the order mart joins per-order frames that are all hash-partitioned on
``order_id`` by their own aggregation or window, so those joins reuse one
partitioning; only the customer lookup shuffles on ``customer_id``, and it
runs last, on one row per order. The marts recompute their own issue flags
rather than deriving them from rule results: rules and flags answer
different questions (a cancelled order without payment is Review but fails
no rule).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.functions import cents, not_true
from orderproof.operators.joins import no_hot_keys, salted_join, with_marker
from orderproof.operators.rules import COMPLETED, is_mismatch

READY = "Ready"
REVIEW = "Review"

# Issue flags of the order mart with their readable labels, in display order.
ORDER_FLAGS: tuple[tuple[str, str], ...] = (
    ("has_customer_issue", "missing customer"),
    ("has_date_issue", "invalid date"),
    ("has_missing_payment_issue", "missing payment"),
    ("has_product_reference_issue", "missing product"),
    ("has_item_quantity_issue", "invalid item quantity"),
    ("has_payment_mismatch_issue", "payment mismatch"),
)
FLAG_NAMES = tuple(name for name, _ in ORDER_FLAGS)

MART_ORDER_ITEMS_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "customer_id",
    "customer_segment",
    "region",
    "order_status",
    "source_system",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_pct",
    "net_item_amount",
    "item_cost",
    "gross_margin",
    "has_product_issue",
    "has_quantity_issue",
)

MART_ORDERS_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_segment",
    "region",
    "order_status",
    "source_system",
    "item_count",
    "order_total",
    "captured_payment_amount",
    "latest_payment_status",
    "payment_records",
    *FLAG_NAMES,
    "data_quality_status",
)


def _customer_attributes(customers_u: DataFrame) -> DataFrame:
    return with_marker(
        customers_u.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "customer_segment", "region", F.col("is_active").alias("customer_active")
        ),
        "_customer_known",
    )


def orders_with_customers(
    orders_u: DataFrame, customers_u: DataFrame, hot_customers: DataFrame | None = None
) -> DataFrame:
    """Deduplicated orders beside the segment and region of their customer."""
    return salted_join(
        orders_u, _customer_attributes(customers_u), "customer_id", "order_id", hot=hot_customers
    )


def mart_order_items(
    items_u: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """One row per deduplicated item and matching catalog row; orphans kept.

    A product listed twice yields two rows for the item. ``orders`` has one row
    per order with the attributes of its customer: :func:`orders_with_customers`,
    or the orders of a stored :func:`order_view`. So customers are brought to
    orders, not to items. Product lookups are salted on the hot keys given (see
    :mod:`orderproof.operators.joins`).
    """
    catalog = with_marker(
        products.where(F.col("product_id").isNotNull()).select(
            "product_id", "product_name", "category", "unit_cost"
        ),
        "_product_known",
    )
    orders = orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_date",
        "customer_id",
        "order_status",
        "source_system",
        "customer_segment",
        "region",
    )
    unit_cost_total = F.col("quantity") * F.col("unit_cost")
    # Orders come first: names and categories of products needn't move with the items.
    with_order = salted_join(
        items_u, orders, "order_id", spread_by="order_item_id", hot=no_hot_keys(items_u, "order_id")
    )
    joined = salted_join(with_order, catalog, "product_id", "order_item_id", hot=hot_products)
    return joined.select(
        *MART_ORDER_ITEMS_COLUMNS[:16],
        cents(unit_cost_total).alias("item_cost"),
        cents(F.col("net_item_amount") - unit_cost_total).alias("gross_margin"),
        F.col("_product_known").isNull().alias("has_product_issue"),
        not_true(F.col("quantity") > 0).alias("has_quantity_issue"),
    )


def quality_status(flags=FLAG_NAMES):
    """'Review' when any issue flag is set, otherwise 'Ready'."""
    any_flag = reduce(or_, [F.col(f) for f in flags])
    return F.when(any_flag, F.lit(REVIEW)).otherwise(F.lit(READY))


def order_view(
    orders_u: DataFrame,
    customers_u: DataFrame,
    item_rollup: DataFrame,
    payment_rollup: DataFrame,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """Orders beside their payments, items and customer, for the order mart and the rules.

    One row per deduplicated order, marked ``_order``, and one per payment group
    without an order. ``item_rollup`` and ``payment_rollup`` have one row per
    order ID (:func:`orderproof.operators.totals.order_item_rollup`,
    :func:`orderproof.operators.rules.payment_rollup`). A NULL order_id matches
    nothing and keeps NULL totals.
    """
    orders = with_marker(orders_u, "_order")
    items = item_rollup.where(F.col("order_id").isNotNull())
    by_order = orders.join(with_marker(payment_rollup, "_paid"), "order_id", "full").join(
        items, "order_id", "left"
    )
    return salted_join(
        by_order, _customer_attributes(customers_u), "customer_id", "order_id", hot=hot_customers
    )


def mart_orders(view: DataFrame) -> DataFrame:
    """One row per deduplicated order with totals, six flags and a status.

    ``view`` is :func:`order_view`.
    """
    joined = view.where(F.col("_order").isNotNull())
    flagged = joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_segment",
        "region",
        "order_status",
        "source_system",
        "item_count",
        "order_total",
        "captured_payment_amount",
        "latest_payment_status",
        "payment_records",
        F.col("_customer_known").isNull().alias("has_customer_issue"),
        F.col("order_date").isNull().alias("has_date_issue"),
        F.col("_paid").isNull().alias("has_missing_payment_issue"),
        F.coalesce(F.col("has_product_reference_issue"), F.lit(False)).alias(
            "has_product_reference_issue"
        ),
        F.coalesce(F.col("has_item_quantity_issue"), F.lit(False)).alias(
            "has_item_quantity_issue"
        ),
        F.coalesce(
            (F.col("order_status") == F.lit(COMPLETED)) & is_mismatch(), F.lit(False)
        ).alias("has_payment_mismatch_issue"),
    )
    return flagged.withColumn("data_quality_status", quality_status())


def issue_summary(flags=ORDER_FLAGS):
    """Labels of the true flags, in flag order, joined by ', '."""
    return F.concat_ws(", ", *[F.when(F.col(name), F.lit(label)) for name, label in flags])
