"""Typed staging: one typed row per delivered row.

Staging is a pure projection. It never drops, trims or deduplicates rows, so
every later count can be traced back to delivered records. Columns named in
``kept`` follow the staged ones as delivered. Identifier and
label text passes through unchanged: 'completed' and 'Completed ' stay
distinct from 'Completed'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.functions import cents, parse_date, parse_double, parse_flag, parse_whole_number


def stage_customers(raw: DataFrame, *kept: str) -> DataFrame:
    """Parse creation date and active flag of the customer feed."""
    return raw.select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "region",
        parse_date("created_at").alias("created_at"),
        parse_flag("is_active").alias("is_active"),
        *kept,
    )


def stage_products(raw: DataFrame, *kept: str) -> DataFrame:
    """Parse cost, list price and active flag of the product catalog."""
    return raw.select(
        "product_id",
        "product_name",
        "category",
        parse_double("unit_cost").alias("unit_cost"),
        parse_double("list_price").alias("list_price"),
        parse_flag("is_active").alias("is_active"),
        *kept,
    )


def stage_orders(raw: DataFrame, *kept: str) -> DataFrame:
    """Parse the order date; other order fields pass through untrimmed."""
    return raw.select(
        "order_id",
        parse_date("order_date").alias("order_date"),
        "customer_id",
        "order_status",
        "source_system",
        *kept,
    )


def net_item_amount(quantity: F.Column, unit_price: F.Column, discount: F.Column) -> F.Column:
    """Billed line amount in cents: quantity * price * (1 - discount), rounded.

    The quantity is the unrounded double, so a delivered '2.5' bills 2.5
    units while the integer quantity (3) drives cost and checks.
    """
    return cents(quantity * unit_price * (F.lit(1.0) - discount))


def stage_order_items(raw: DataFrame, *kept: str) -> DataFrame:
    """Parse quantity, price and discount and derive the net item amount."""
    price = parse_double("unit_price")
    discount = parse_double("discount_pct")
    return raw.select(
        "order_item_id",
        "order_id",
        "product_id",
        parse_whole_number("quantity").alias("quantity"),
        price.alias("unit_price"),
        discount.alias("discount_pct"),
        net_item_amount(parse_double("quantity"), price, discount).alias("net_item_amount"),
        *kept,
    )


def stage_payments(raw: DataFrame, *kept: str) -> DataFrame:
    """Parse payment date and amount of the payment feed."""
    return raw.select(
        "payment_id",
        "order_id",
        parse_date("payment_date").alias("payment_date"),
        "payment_method",
        "payment_status",
        parse_double("payment_amount").alias("payment_amount"),
        *kept,
    )


STAGERS = {
    "raw_customers": stage_customers,
    "raw_products": stage_products,
    "raw_orders": stage_orders,
    "raw_order_items": stage_order_items,
    "raw_payments": stage_payments,
}

# Staged table name of each raw feed.
STAGED_NAMES = {
    "raw_customers": "stg_customers",
    "raw_products": "stg_products",
    "raw_orders": "stg_orders",
    "raw_order_items": "stg_order_items",
    "raw_payments": "stg_payments",
}
