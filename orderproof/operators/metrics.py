"""Headline figures and report tables over the rule results and marts.

Everything here aggregates already-reduced frames (15 rule rows, one row per
order or item) with built-in aggregates; result sizes are bounded by the
number of groups (severities, statuses, source systems, categories), except
the review lists, which stay distributed and are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.functions import round_half_away, sum_cents
from orderproof.operators.marts import FLAG_NAMES, READY, REVIEW, issue_summary
from orderproof.operators.rules import COMPLETED, CRITICAL, WARNING

# Rows in the quick-look previews and the review panel.
PREVIEW_ROWS = 50
REVIEW_HEAD_ROWS = 10


def severity_summary(dq_summary: DataFrame) -> DataFrame:
    """Rules checked, total failures and rules failed per severity."""
    return (
        dq_summary.groupBy("severity")
        .agg(
            F.count(F.lit(1)).alias("rules_checked"),
            F.sum("failed_records").cast("bigint").alias("total_failed_records"),
            F.count_if(F.col("failed_records") > 0).cast("bigint").alias("failed_rules"),
        )
        .orderBy(F.col("severity").asc_nulls_last())
    )


def critical_failures(dq_summary: DataFrame) -> DataFrame:
    """One row: total failed records of critical rules (0 if none)."""
    total = F.sum(F.when(F.col("severity") == F.lit(CRITICAL), F.col("failed_records")))
    return dq_summary.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("critical_failures"))


def quality_score(mart_orders: DataFrame, dq_summary: DataFrame) -> DataFrame:
    """1 - critical failures / orders, rounded to four places; NULL without orders.

    Failures are rule hits, so one order may count several times and the
    score is not clamped: it may be negative.
    """
    orders = mart_orders.agg(F.count(F.lit(1)).alias("total_orders"))
    joined = orders.crossJoin(critical_failures(dq_summary))
    ratio = F.try_divide(F.col("critical_failures"), F.col("total_orders"))
    return joined.select(
        "total_orders",
        "critical_failures",
        round_half_away(F.lit(1.0) - ratio, 4).alias("quality_score"),
    )


def orders_by_quality_status(mart_orders: DataFrame) -> DataFrame:
    """Orders per status, largest first."""
    return (
        mart_orders.groupBy("data_quality_status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("data_quality_status").asc_nulls_last())
    )


def failed_rules(dq_summary: DataFrame) -> DataFrame:
    """Rules with failures: Critical, then Warning, then others; most failures first."""
    rank = (
        F.when(F.col("severity") == F.lit(CRITICAL), 0)
        .when(F.col("severity") == F.lit(WARNING), 1)
        .otherwise(2)
    )
    return dq_summary.where(F.col("failed_records") > 0).orderBy(
        rank, F.col("failed_records").desc(), F.col("rule_name").asc_nulls_last()
    )


def source_system_quality(mart_orders: DataFrame) -> DataFrame:
    """Ready share per source system, cancelled orders included."""
    counts = mart_orders.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("data_quality_status") == F.lit(READY)).cast("bigint").alias(
            "ready_orders"
        ),
    )
    rate = round_half_away(F.col("ready_orders").cast("double") / F.col("orders"), 4)
    return counts.withColumn("ready_rate", rate).orderBy(
        F.col("ready_rate").desc(),
        F.col("orders").desc(),
        F.col("source_system").asc_nulls_last(),
    )


def _ready_completed(mart_orders: DataFrame) -> DataFrame:
    return mart_orders.where(
        (F.col("order_status") == F.lit(COMPLETED))
        & (F.col("data_quality_status") == F.lit(READY))
    )


def revenue_ready_orders(mart_orders: DataFrame) -> DataFrame:
    """Revenue of completed, Ready orders per source system, largest first."""
    return (
        _ready_completed(mart_orders)
        .groupBy("source_system")
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            sum_cents("order_total").alias("order_total"),
            sum_cents("captured_payment_amount").alias("captured_payment_amount"),
        )
        .orderBy(F.col("order_total").desc_nulls_last(), F.col("source_system").asc_nulls_last())
    )


def valid_completed_items(mart_order_items: DataFrame) -> DataFrame:
    """Items of completed orders with a known product and a valid quantity."""
    return mart_order_items.where(
        (F.col("order_status") == F.lit(COMPLETED))
        & ~F.col("has_product_issue")
        & ~F.col("has_quantity_issue")
    )


def category_metrics(mart_order_items: DataFrame) -> DataFrame:
    """Orders, units, net revenue and margin of valid completed items per category.

    The distinct order count is exact; Catalyst expands it into a two-level
    aggregation on (category, order_id), which partially aggregates before
    each shuffle.
    """
    return (
        valid_completed_items(mart_order_items)
        .groupBy("category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            sum_cents("net_item_amount").alias("net_revenue"),
            sum_cents("gross_margin").alias("gross_margin"),
        )
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


REVIEW_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "order_status",
    "source_system",
    "order_total",
    "captured_payment_amount",
)


def _review(mart_orders: DataFrame) -> DataFrame:
    return mart_orders.where(F.col("data_quality_status") == F.lit(REVIEW))


def review_records_flags(mart_orders: DataFrame) -> DataFrame:
    """Review orders with identifying columns, totals and the six flags."""
    return (
        _review(mart_orders)
        .select(*REVIEW_COLUMNS, *FLAG_NAMES)
        .orderBy(F.col("order_id").asc_nulls_last())
    )


def records_requiring_review(mart_orders: DataFrame) -> DataFrame:
    """The review queue: Review orders with a readable issue list."""
    return (
        _review(mart_orders)
        .select(*REVIEW_COLUMNS, issue_summary().alias("issue_summary"))
        .orderBy(F.col("order_id").asc_nulls_last())
    )


def rows_of_first_keys(df: DataFrame, key: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Rows of a stored ``df`` that can be among its first ``rows`` by ``key``, NULL last.

    The keys are found by reading that column alone, so a preview doesn't have to
    put together and compare whole rows of the table.
    """
    first = df.select(F.col(key).alias("_key")).orderBy(F.col("_key").asc_nulls_last()).limit(rows)
    return df.join(F.broadcast(first), df[key].eqNullSafe(first["_key"]), "left_semi")


def mart_orders_preview(mart_orders: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first orders by order ID."""
    return mart_orders.orderBy(F.col("order_id").asc_nulls_last()).limit(rows)


def mart_order_items_preview(mart_order_items: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first item rows by item ID, then every other column."""
    return mart_order_items.orderBy(
        *[F.col(c).asc_nulls_last() for c in mart_order_items.columns]
    ).limit(rows)


def review_queue_head(review_queue: DataFrame, rows: int = REVIEW_HEAD_ROWS) -> DataFrame:
    """The first entries of the review queue by order ID."""
    return review_queue.orderBy(F.col("order_id").asc_nulls_last()).limit(rows)


def top_revenue_source(revenue: DataFrame) -> DataFrame:
    """The source system with the most Ready completed revenue (none if empty)."""
    return (
        revenue.orderBy(
            F.col("order_total").desc_nulls_last(), F.col("source_system").asc_nulls_last()
        )
        .limit(1)
        .select("source_system", "order_total")
    )


def run_kpis(quality: DataFrame, statuses: DataFrame, severities: DataFrame) -> DataFrame:
    """Six headline figures in one row; an absent group counts as 0."""
    status_counts = statuses.agg(
        F.coalesce(
            F.sum(F.when(F.col("data_quality_status") == F.lit(READY), F.col("orders"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("ready_orders"),
        F.coalesce(
            F.sum(F.when(F.col("data_quality_status") == F.lit(REVIEW), F.col("orders"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("review_orders"),
    )
    warnings = severities.agg(
        F.coalesce(
            F.sum(F.when(F.col("severity") == F.lit(WARNING), F.col("total_failed_records"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("warning_failures")
    )
    return (
        quality.crossJoin(status_counts)
        .crossJoin(warnings)
        .select(
            F.col("total_orders").alias("raw_orders"),
            "ready_orders",
            "review_orders",
            "critical_failures",
            "warning_failures",
            "quality_score",
        )
    )
