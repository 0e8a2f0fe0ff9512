"""Orders that changed after a data owner approved them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderproof.operators.changes import changed_rows
from orderproof.operators.gate import ORDER_SCOPE
from orderproof.plans.run import QualityRun
from orderproof.sources.feeds import FEED_COLUMNS, Feeds

#: Business columns that hold a key of any feed.
KEY_COLUMNS = ("customer_id", "product_id", "order_id", "order_item_id")


def applied_approvals(approvals: DataFrame) -> DataFrame:
    """The last signed approval of each order: order_id, approval_id, approved_at."""
    latest = F.max(F.struct("approved_at", "approval_id")).alias("latest")
    return (
        approvals.where(F.col("approved_by").isNotNull() & (F.col("scope") == ORDER_SCOPE))
        .groupBy(F.col("target").alias("order_id"))
        .agg(latest)
        .select("order_id", "latest.approval_id", "latest.approved_at")
    )


def _own_unnamed_items(items: DataFrame, decided: DataFrame) -> DataFrame:
    """Items without an ID of those orders that had the one surviving row of such items.

    All items without an ID are one group, of which the smallest order_id
    stays. So an order had that row if no smaller order_id had come by then: on
    an earlier day, or earlier on the day of the approval.
    """
    unnamed = items.where("order_item_id is null and order_id is not null")
    arrived = unnamed.groupBy(F.to_date("received_at").alias("day"), F.col("order_id").alias("other")).agg(
        F.min("received_at").alias("arrived")
    )
    days = arrived.groupBy(F.col("day").alias("past_day")).agg(F.min("other").alias("least"))
    day = F.to_date("approved_at")
    holders = (
        decided.join(unnamed.select("order_id").distinct(), "order_id", "left_semi")
        .join(F.broadcast(days), (F.col("past_day") < day) & (F.col("least") < F.col("order_id")), "left_anti")
        .join(
            arrived,
            (F.col("day") == day)
            & (F.col("arrived") <= F.col("approved_at"))
            & (F.col("other") < F.col("order_id")),
            "left_anti",
        )
    )
    return unnamed.join(holders, "order_id").where("received_at <= approved_at")


def feeds_when_approved(feeds: dict[str, DataFrame], decided: DataFrame) -> Feeds:
    """For each approval, the rows that its order depended on, as received by then.

    Every key gets the approval's ID in front, so the rows of one approval meet
    no others, and a single run over the result judges each order as it was at
    its own time. Survivors are chosen as in a run over all rows: copies of an
    item compete with each other, whichever order they name.
    """
    known = F.col("received_at") <= F.col("approved_at")
    times = ("approval_id", "approved_at")

    def needed(feed: str, rows: DataFrame, key: str) -> DataFrame:
        """The rows of ``feed`` with a ``key`` that ``rows`` of the same approval have."""
        keys = rows.select(key, *times).where(F.col(key).isNotNull()).distinct()
        return feeds[feed].join(keys, key).where(known)

    orders = needed("raw_orders", decided, "order_id")
    items = feeds["raw_order_items"]
    named = needed("raw_order_items", needed("raw_order_items", decided, "order_id"), "order_item_id")
    rows = {
        "raw_customers": needed("raw_customers", orders, "customer_id"),
        "raw_products": needed("raw_products", named.unionByName(_own_unnamed_items(items, decided)), "product_id"),
        "raw_orders": orders,
        "raw_order_items": named.unionByName(_own_unnamed_items(items, decided)),
        "raw_payments": needed("raw_payments", decided, "order_id"),
    }
    apart: dict[str, Column] = {c: F.concat("approval_id", F.lit(":"), c).alias(c) for c in KEY_COLUMNS}
    return Feeds(
        *[df.select(*[apart.get(c, F.col(c)) for c in FEED_COLUMNS[name]]) for name, df in rows.items()]
    )


def overtaken_approvals(feeds: dict[str, DataFrame], approvals: DataFrame) -> DataFrame:
    """Approved orders whose mart row differs from the one at the time of approval.

    ``feeds`` are the raw feeds with ``received_at``. An order that had not been
    received when it was approved has no changed columns and no earlier values.
    """
    decided = applied_approvals(approvals)
    mart = QualityRun(Feeds(*feeds.values())).mart_orders
    now = mart.join(decided, "order_id", "left_semi")
    plain = {c: F.expr(f"substr({c}, instr({c}, ':') + 1)") for c in ("order_id", "customer_id")}
    then = QualityRun(feeds_when_approved(feeds, decided)).mart_orders.withColumns(plain)
    return (
        changed_rows(then, now, "order_id")
        .join(decided, "order_id")
        .select(
            "order_id",
            "approval_id",
            "approved_at",
            "changed_columns",
            F.col("before.data_quality_status").alias("status_then"),
            F.col("now.data_quality_status").alias("status_now"),
            F.col("before.order_total").alias("total_then"),
            F.col("now.order_total").alias("total_now"),
        )
    )
