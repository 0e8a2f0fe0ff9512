"""Survivor selection: keep one row per business key.

The survivor is the first row under a total order: the business ordering
(latest date, smallest order ID, ...) followed by every remaining column
ascending with NULLs last. A total order makes the survivor independent of
partitioning and makes the operation idempotent.

Rank-one filtering over ``row_number`` lets Catalyst insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key. A hot key (including the single NULL-key group) therefore costs
one row per map task in the exchange rather than all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_survivor_rank"


def keep_first(df: DataFrame, key: str, first_by: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the first row per ``key``.

    ``first_by`` lists the business sort keys as ``(column, "asc" | "desc")``,
    NULLs last in both directions. The remaining columns follow in column
    order, ascending with NULLs last, to break every tie.
    """
    ordering = [
        F.col(c).desc_nulls_last() if how == "desc" else F.col(c).asc_nulls_last()
        for c, how in first_by
    ]
    used = {key, *(c for c, _ in first_by)}
    tie_breakers = [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    window = Window.partitionBy(key).orderBy(*ordering, *tie_breakers)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_customers(customers: DataFrame) -> DataFrame:
    """Most recently created row per customer_id."""
    return keep_first(customers, "customer_id", [("created_at", "desc")])


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Latest-dated row per order_id; an undated copy ranks last."""
    return keep_first(orders, "order_id", [("order_date", "desc")])


def dedup_order_items(items: DataFrame) -> DataFrame:
    """Row with the smallest order_id per order_item_id; NULL ranks last."""
    return keep_first(items, "order_item_id", [("order_id", "asc")])
