"""Feed health, investigation lists and analytical roll-ups.

These reports help data owners act on a run: which repeated keys are exact
re-deliveries and which conflict, which delivered values failed to parse,
how late rows land, where Review orders concentrate, and cheap approximate
statistics that stay affordable at full scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.functions import (
    cents,
    parse_date,
    parse_double,
    parse_flag,
    parse_whole_number,
    sum_cents,
)
from orderproof.operators.marts import FLAG_NAMES, READY, REVIEW
from orderproof.operators.metrics import valid_completed_items
from orderproof.operators.rules import COMPLETED, payment_gap
from orderproof.sources.feeds import FEED_COLUMNS

# Typed columns of each feed and the parser staging applies to them.
TYPED_COLUMNS: dict[str, dict[str, object]] = {
    "raw_customers": {"created_at": parse_date, "is_active": parse_flag},
    "raw_products": {"unit_cost": parse_double, "list_price": parse_double, "is_active": parse_flag},
    "raw_orders": {"order_date": parse_date},
    "raw_order_items": {
        "quantity": parse_whole_number,
        "unit_price": parse_double,
        "discount_pct": parse_double,
    },
    "raw_payments": {"payment_date": parse_date, "payment_amount": parse_double},
}

# An order counts as late when it lands this many hours after its order date.
MAX_LAG_HOURS = 72.0

# Customer-review exposure lists this many customers.
EXPOSURE_TOP = 20

# Binary logarithm of the entries of a distinct-customer sketch.
DISTINCT_LOG_ENTRIES = 14

# Quantiles of Ready completed order totals, and the sketch accuracy
# (rank error about 1 / accuracy of the group size).
TOTAL_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000

# Products at or above this share of items are frequent.
FREQUENT_SHARE = 0.01


def duplicate_conflicts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys per feed: copies and distinct versions of the business columns.

    ``versions = 1`` means the copies are exact re-deliveries. The distinct
    count compares whole rows with NULLs equal; Catalyst plans it as two
    aggregations that both combine map-side, so a hot key stays cheap.
    """
    frames = []
    for table, columns in FEED_COLUMNS.items():
        key = columns[0]
        raw = raw_tables[table]
        frames.append(
            raw.groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(F.struct(*columns)).alias("versions"),
            )
            .where(F.col("copies") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("key_value"),
                "copies",
                "versions",
            )
        )
    return reduce(DataFrame.unionByName, frames)


def unparseable_values(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every present value that staging could not type, with its raw text.

    Each feed is scanned once: its typed columns become an array of
    (column, text, parsed-is-NULL) entries, exploded and filtered.
    """
    frames = []
    for table, parsers in TYPED_COLUMNS.items():
        key = FEED_COLUMNS[table][0]
        entries = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.col(col).alias("raw_value"),
                    (F.col(col).isNotNull() & parse(col).isNull()).alias("bad"),
                )
                for col, parse in parsers.items()
            ]
        )
        frames.append(
            raw_tables[table]
            .select(F.col(key).alias("record_key"), F.inline(entries))
            .where("bad")
            .select(F.lit(table).alias("table_name"), "record_key", "column_name", "raw_value")
        )
    return reduce(DataFrame.unionByName, frames)


def utc_micros_since_midnight(date_col) -> F.Column:
    """Epoch microseconds of a date's UTC midnight."""
    return F.unix_date(date_col).cast("bigint") * F.lit(86_400_000_000)


def late_arriving_orders(raw_orders: DataFrame, max_lag_hours: float = MAX_LAG_HOURS) -> DataFrame:
    """Order rows that landed more than ``max_lag_hours`` after their order date.

    The lag is measured from the order date's midnight in UTC to the arrival
    time, in hours, independent of the session time zone.
    """
    parsed = raw_orders.select(
        "order_id", parse_date("order_date").alias("order_date"), "received_at"
    ).where(F.col("order_date").isNotNull())
    lag = (
        F.unix_micros("received_at") - utc_micros_since_midnight(F.col("order_date"))
    ).cast("double") / F.lit(3_600_000_000.0)
    return parsed.withColumn("lag_hours", lag).where(F.col("lag_hours") > F.lit(max_lag_hours))


def review_flag_breakdown(mart_orders: DataFrame) -> DataFrame:
    """Per source system and issue flag, the orders carrying that flag."""
    counts = mart_orders.groupBy("source_system").agg(
        *[F.count_if(F.col(f)).cast("bigint").alias(f) for f in FLAG_NAMES]
    )
    return counts.unpivot(["source_system"], list(FLAG_NAMES), "flag", "orders")


def _margin_sums():
    return [
        F.sum("quantity").cast("bigint").alias("units"),
        sum_cents("net_item_amount").alias("net_revenue"),
        sum_cents("gross_margin").alias("gross_margin"),
    ]


def category_region_margin_rollup(mart_order_items: DataFrame) -> DataFrame:
    """Valid completed item sales by category and region, with subtotals and a total.

    ``rollup`` produces the category-region and category levels; the grand
    total is a global aggregate, so it exists even when no item qualifies.
    """
    items = valid_completed_items(mart_order_items)
    levels = (
        items.rollup("category", "region")
        .agg(F.grouping_id().alias("_gid"), *_margin_sums())
        .where(F.col("_gid") < 3)
        .select(
            F.when(F.col("_gid") == 0, F.lit("category_region"))
            .otherwise(F.lit("category"))
            .alias("level"),
            "category",
            "region",
            "units",
            "net_revenue",
            "gross_margin",
        )
    )
    total = items.agg(*_margin_sums()).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("region"),
        "units",
        "net_revenue",
        "gross_margin",
    )
    return levels.unionByName(total)


def payment_mismatch_details(mart_orders: DataFrame) -> DataFrame:
    """Reconciliation worklist: mismatched orders, both totals and the gap."""
    gap = cents(payment_gap())
    return (
        mart_orders.where(F.col("has_payment_mismatch_issue"))
        .select("order_id", "source_system", "order_total", "captured_payment_amount", gap.alias("gap"))
        .orderBy(F.abs(F.col("gap")).desc(), F.col("order_id").asc_nulls_last())
    )


def customer_review_exposure(mart_orders: DataFrame, top: int = EXPOSURE_TOP) -> DataFrame:
    """Customers with the most Review orders (at least one), top ``top``."""
    return (
        mart_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("data_quality_status") == F.lit(REVIEW)).cast("bigint").alias(
                "review_orders"
            ),
            F.count(F.lit(1)).alias("orders"),
        )
        .where(F.col("review_orders") > 0)
        .orderBy(F.col("review_orders").desc(), F.col("customer_id").asc())
        .limit(top)
    )


def approx_distinct_customers_by_source(orders_u: DataFrame) -> DataFrame:
    """Distinct ordering customers per source, from one theta sketch each.

    The sketch keeps up to 2 ** DISTINCT_LOG_ENTRIES hashes, so smaller groups
    are counted exactly and larger ones to within about one percent.
    """
    sketch = F.theta_sketch_agg("customer_id", DISTINCT_LOG_ENTRIES)
    return orders_u.groupBy("source_system").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_order_total_percentiles(mart_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Ready completed totals."""
    ready = mart_orders.where(
        (F.col("order_status") == F.lit(COMPLETED))
        & (F.col("data_quality_status") == F.lit(READY))
        & F.col("order_total").isNotNull()
        & ~F.isnan("order_total")
    )
    q = F.percentile_approx("order_total", list(TOTAL_QUANTILES), QUANTILE_ACCURACY)
    return (
        ready.groupBy("source_system")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "source_system",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def frequent_products(items_u: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Products in at least ``min_share`` of deduplicated items, in one pass.

    The per-product count combines map-side, so each task ships at most one
    row per product it saw; the result is exact, well within any
    heavy-hitter error bound. The NULL product is one value.
    """
    per_product = items_u.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    total = per_product.agg(F.sum("items").alias("_n"))
    return (
        per_product.crossJoin(total)
        .withColumn("share", F.col("items") / F.col("_n"))
        .where(F.col("share") >= F.lit(min_share))
        .select("product_id", "items", "share")
    )


def daily_quality_trend(mart_orders: DataFrame) -> DataFrame:
    """Orders, Review orders and Ready completed revenue per day and source."""
    ready = (F.col("order_status") == F.lit(COMPLETED)) & (
        F.col("data_quality_status") == F.lit(READY)
    )
    return mart_orders.groupBy("order_date", "source_system").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("data_quality_status") == F.lit(REVIEW)).cast("bigint").alias(
            "review_orders"
        ),
        F.when(F.count_if(ready) == 0, F.lit(0.0))
        .otherwise(sum_cents(F.when(ready, F.col("order_total"))))
        .alias("ready_revenue"),
    )
