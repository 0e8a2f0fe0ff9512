"""The quality rule suite.

Each rule has a name, a severity, a counting plan and a failing-rows plan.
Counting plans pre-aggregate the large side to one row per join key before
any join, so a key that holds a large share of the rows (a consolidation
customer, a best-selling product, the NULL key) costs one row per map task
instead of a skewed join partition. Failing-rows plans return one row per
counted unit for investigation; their row count per rule equals the count.

Rules deliberately see different inputs: duplicate and reference checks on
feed rows count records before deduplication, while order-level checks see
the surviving rows. A discarded copy can therefore still block publication.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderproof.functions import cents, not_true, parse_date
from orderproof.operators.joins import distinct_keys, no_hot_keys, salted_join, with_marker
from orderproof.operators.totals import CAPTURED

CRITICAL = "Critical"
WARNING = "Warning"
COMPLETED = "Completed"
CANCELLED = "Cancelled"

# Two totals agree when their double difference is at most this.
PAYMENT_TOLERANCE = 0.05

# Pairs of order rows that one task lists at a time.
PAIRS_PER_RUN = 100_000


class Layers(Protocol):
    """The frames the rules read; see :class:`orderproof.plans.run.QualityRun`."""

    raw_orders: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    customers_u: DataFrame
    orders_u: DataFrame
    items_u: DataFrame
    order_totals: DataFrame
    payment_summary: DataFrame
    order_view: DataFrame
    hot_customers: DataFrame
    hot_products: DataFrame


def _total(df: DataFrame, expr=None) -> DataFrame:
    """One-row frame ``failed_records``: the sum of ``expr`` (0 when empty)."""
    value = F.count(F.lit(1)) if expr is None else F.sum(expr)
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("failed_records"))


def _count_if(df: DataFrame, predicate) -> DataFrame:
    return df.agg(F.count_if(predicate).cast("bigint").alias("failed_records"))


def _rows(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).cast("string").alias("record_key"))


def _completed(orders_u: DataFrame) -> DataFrame:
    return orders_u.where(F.col("order_status") == F.lit(COMPLETED))


# --- duplicate keys -------------------------------------------------------


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where(F.col("count") > 1)


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Distinct key values (NULL as one group) held by two or more rows."""
    return _total(_repeated_keys(df, key))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    return _rows(_repeated_keys(df, key), key)


# --- invalid order date ---------------------------------------------------


def _date_pairs_per_order(raw_orders: DataFrame) -> DataFrame:
    parsed = parse_date("order_date")
    return raw_orders.groupBy("order_id").agg(
        F.count_if(F.col("order_date").isNotNull()).alias("with_text"),
        F.count_if(parsed.isNull()).alias("without_date"),
    )


def invalid_order_date_count(layers: Layers) -> DataFrame:
    """Raw rows with date text paired with staged rows of the same ID lacking a date.

    Staging keeps every row, so both sides of the pairing come from one
    aggregation over the feed: per ID, (rows with text) x (rows without a
    parsed date). Rows with a NULL ID match nothing and count once each.
    """
    per_id = _date_pairs_per_order(layers.raw_orders)
    pairs = F.when(
        F.col("order_id").isNull(), F.col("with_text")
    ).otherwise(F.col("with_text") * F.col("without_date"))
    return _total(per_id, pairs)


def invalid_order_date_rows(layers: Layers) -> DataFrame:
    """One row per counted pair, without joining an ID's copies to each other.

    Each raw row with date text looks up how many staged rows of its ID lack a
    date, and repeats itself that often.
    """
    raw = layers.raw_orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id")
    undated = (
        _date_pairs_per_order(layers.raw_orders)
        .where(F.col("order_id").isNotNull() & (F.col("without_date") > 0))
        .select("order_id", "without_date")
    )
    paired = salted_join(raw, undated, "order_id", "customer_id", how="inner").select(
        "order_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("without_date")))
    )
    orphans = raw.where(F.col("order_id").isNull())
    return _rows(paired.select("order_id").unionByName(orphans.select("order_id")), "order_id")


# --- references -----------------------------------------------------------


def unmatched_count(df: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or absent from ``reference``.

    ``df`` is first reduced to one row per key with its row count, so the
    anti join sees unique keys only.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = reference.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull())
    return _total(per_key.join(keys, key, "left_anti"), F.col("n"))


def unmatched_rows(
    df: DataFrame,
    key: str,
    reference: DataFrame,
    ref_key: str,
    spread_by: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or absent from ``reference``.

    The anti join is salted on hot keys, since failing rows are listed one
    by one and a hot key must not land in one task.
    """
    keys = reference.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return salted_join(df, keys, key, spread_by, how="left_anti", hot=hot)


def missing_customer_reference_count(layers: Layers) -> DataFrame:
    return unmatched_count(layers.orders, "customer_id", layers.customers_u, "customer_id")


def missing_customer_reference_rows(layers: Layers) -> DataFrame:
    rows = unmatched_rows(
        layers.orders, "customer_id", layers.customers_u, "customer_id", "order_id",
        layers.hot_customers,
    )
    return _rows(rows, "order_id")


def missing_product_reference_count(layers: Layers) -> DataFrame:
    return unmatched_count(layers.items, "product_id", layers.products, "product_id")


def missing_product_reference_rows(layers: Layers) -> DataFrame:
    rows = unmatched_rows(
        layers.items, "product_id", layers.products, "product_id", "order_item_id",
        layers.hot_products,
    )
    return _rows(rows, "order_item_id")


def payment_without_order_count(layers: Layers) -> DataFrame:
    return unmatched_count(layers.payments, "order_id", layers.orders_u, "order_id")


def payment_without_order_rows(layers: Layers) -> DataFrame:
    rows = unmatched_rows(
        layers.payments, "order_id", layers.orders_u, "order_id", "payment_id",
        no_hot_keys(layers.payments, "order_id"),
    )
    return _rows(rows, "payment_id")


def unpaid_completed(layers: Layers) -> DataFrame:
    """Completed orders without any payment row."""
    paid = layers.payment_summary.select("order_id").where(F.col("order_id").isNotNull())
    return _completed(layers.orders_u).join(paid, "order_id", "left_anti")


def completed_order_without_payment_count(layers: Layers) -> DataFrame:
    return _total(unpaid_completed(layers))


def completed_order_without_payment_rows(layers: Layers) -> DataFrame:
    return _rows(unpaid_completed(layers), "order_id")


# --- row predicates -------------------------------------------------------


def bad_quantity(quantity="quantity"):
    return not_true(F.col(quantity) > 0)


def bad_discount(discount="discount_pct"):
    return not_true(F.col(discount).between(0, 1))


def bad_payment_amount(amount="payment_amount"):
    return not_true(F.col(amount) >= 0)


def invalid_quantity_count(layers: Layers) -> DataFrame:
    return _count_if(layers.items, bad_quantity())


def invalid_quantity_rows(layers: Layers) -> DataFrame:
    return _rows(layers.items.where(bad_quantity()), "order_item_id")


def invalid_discount_count(layers: Layers) -> DataFrame:
    return _count_if(layers.items, bad_discount())


def invalid_discount_rows(layers: Layers) -> DataFrame:
    return _rows(layers.items.where(bad_discount()), "order_item_id")


def negative_payment_amount_count(layers: Layers) -> DataFrame:
    return _count_if(layers.payments, bad_payment_amount())


def negative_payment_amount_rows(layers: Layers) -> DataFrame:
    return _rows(layers.payments.where(bad_payment_amount()), "payment_id")


# --- reconciliation -------------------------------------------------------


def payment_gap(paid="captured_payment_amount", due="order_total"):
    """Captured minus due, each missing total read as 0."""
    return F.coalesce(F.col(paid), F.lit(0.0)) - F.coalesce(F.col(due), F.lit(0.0))


def is_mismatch(paid="captured_payment_amount", due="order_total"):
    """Strictly beyond tolerance, compared in doubles; NaN always exceeds."""
    return F.abs(payment_gap(paid, due)) > F.lit(PAYMENT_TOLERANCE)


def _reconciled(layers: Layers) -> DataFrame:
    return (
        _completed(layers.orders_u)
        .select("order_id")
        .join(layers.order_totals.select("order_id", "order_total"), "order_id", "left")
        .join(
            layers.payment_summary.select("order_id", "captured_payment_amount"),
            "order_id",
            "left",
        )
    )


def payment_amount_mismatch_count(layers: Layers) -> DataFrame:
    return _count_if(_reconciled(layers), is_mismatch())


def payment_amount_mismatch_rows(layers: Layers) -> DataFrame:
    return _rows(_reconciled(layers).where(is_mismatch()), "order_id")


# --- joined predicates ----------------------------------------------------


def _captured(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("payment_status") == F.lit(CAPTURED))


def _cancelled_keys(orders_u: DataFrame) -> DataFrame:
    return orders_u.where(F.col("order_status") == F.lit(CANCELLED)).select("order_id")


def cancelled_captured_count(layers: Layers) -> DataFrame:
    per_order = _captured(layers.payments).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return _total(per_order.join(_cancelled_keys(layers.orders_u), "order_id"), F.col("n"))


def cancelled_captured_rows(layers: Layers) -> DataFrame:
    rows = _captured(layers.payments).join(_cancelled_keys(layers.orders_u), "order_id")
    return _rows(rows, "payment_id")


def _inactive_customer_keys(customers_u: DataFrame) -> DataFrame:
    return customers_u.where(F.col("is_active") == F.lit(False)).select("customer_id")


def inactive_customer_count(layers: Layers) -> DataFrame:
    per_customer = (
        _completed(layers.orders_u).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    )
    inactive = _inactive_customer_keys(layers.customers_u)
    return _total(per_customer.join(inactive, "customer_id", "left_semi"), F.col("n"))


def inactive_customer_rows(layers: Layers) -> DataFrame:
    inactive = _inactive_customer_keys(layers.customers_u)
    rows = salted_join(
        _completed(layers.orders_u), inactive, "customer_id", "order_id", "left_semi",
        layers.hot_customers,
    )
    return _rows(rows, "order_id")


def _completed_items(layers: Layers) -> DataFrame:
    completed = _completed(layers.orders_u).select("order_id")
    return layers.items_u.select("order_item_id", "order_id", "product_id").join(
        completed, "order_id"
    )


def _inactive_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("is_active") == F.lit(False)).select("product_id")


def inactive_product_count(layers: Layers) -> DataFrame:
    """Triples (completed order, item, inactive catalog row), counted per product."""
    items = _completed_items(layers).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_items"))
    listed = (
        _inactive_products(layers.products)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return _total(items.join(listed, "product_id"), F.col("n_items") * F.col("n_rows"))


def inactive_product_rows(layers: Layers) -> DataFrame:
    rows = salted_join(
        _completed_items(layers), _inactive_products(layers.products), "product_id",
        "order_item_id", "inner", layers.hot_products,
    )
    return _rows(rows, "order_item_id")


# --- the suite ------------------------------------------------------------


@dataclass(frozen=True)
class Rule:
    """A named quality rule with its counting and failing-rows plans."""

    name: str
    severity: str
    count: Callable[[Layers], DataFrame]
    failing: Callable[[Layers], DataFrame]


def _dup(attr: str, key: str) -> tuple[Callable, Callable]:
    return (
        lambda layers: duplicate_key_count(getattr(layers, attr), key),
        lambda layers: duplicate_key_rows(getattr(layers, attr), key),
    )


RULES: tuple[Rule, ...] = (
    Rule("duplicate_customer_id", CRITICAL, *_dup("customers", "customer_id")),
    Rule("duplicate_order_id", CRITICAL, *_dup("orders", "order_id")),
    Rule("duplicate_order_item_id", CRITICAL, *_dup("items", "order_item_id")),
    Rule("invalid_order_date", CRITICAL, invalid_order_date_count, invalid_order_date_rows),
    Rule(
        "missing_customer_reference",
        CRITICAL,
        missing_customer_reference_count,
        missing_customer_reference_rows,
    ),
    Rule(
        "missing_product_reference",
        CRITICAL,
        missing_product_reference_count,
        missing_product_reference_rows,
    ),
    Rule("invalid_quantity", CRITICAL, invalid_quantity_count, invalid_quantity_rows),
    Rule("invalid_discount", CRITICAL, invalid_discount_count, invalid_discount_rows),
    Rule(
        "negative_payment_amount",
        CRITICAL,
        negative_payment_amount_count,
        negative_payment_amount_rows,
    ),
    Rule(
        "payment_without_order", CRITICAL, payment_without_order_count, payment_without_order_rows
    ),
    Rule(
        "completed_order_without_payment",
        CRITICAL,
        completed_order_without_payment_count,
        completed_order_without_payment_rows,
    ),
    Rule(
        "payment_amount_mismatch",
        CRITICAL,
        payment_amount_mismatch_count,
        payment_amount_mismatch_rows,
    ),
    Rule(
        "cancelled_order_with_captured_payment",
        WARNING,
        cancelled_captured_count,
        cancelled_captured_rows,
    ),
    Rule(
        "inactive_customer_on_completed_order",
        WARNING,
        inactive_customer_count,
        inactive_customer_rows,
    ),
    Rule(
        "inactive_product_on_completed_order",
        WARNING,
        inactive_product_count,
        inactive_product_rows,
    ),
)

RULES_BY_NAME = {r.name: r for r in RULES}
RULE_NAMES = tuple(r.name for r in RULES)


def _labelled(rule: Rule, frame: DataFrame) -> DataFrame:
    return frame.select(
        F.lit(rule.name).alias("rule_name"), F.lit(rule.severity).alias("severity"), "*"
    )


def rule_result(layers: Layers, rule: Rule) -> DataFrame:
    """One row ``(rule_name, severity, failed_records)`` for a rule."""
    return _labelled(rule, rule.count(layers))


def _as_rule_rows(counts: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row frame of named counts into (rule_name, failed_records)."""
    return counts.select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    ).unpivot([], names, "rule_name", "failed_records")


def _order_row_counts(layers: Layers) -> DataFrame:
    """duplicate_order_id and invalid_order_date from one pass over the order feed."""
    per_id = layers.raw_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_date").isNotNull()).alias("with_text"),
        F.count_if(parse_date("order_date").isNull()).alias("without_date"),
    )
    pairs = F.when(F.col("order_id").isNull(), F.col("with_text")).otherwise(
        F.col("with_text") * F.col("without_date")
    )
    counts = per_id.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_order_id"),
        F.sum(pairs).alias("invalid_order_date"),
    )
    return _as_rule_rows(counts, ["duplicate_order_id", "invalid_order_date"])


def _item_row_counts(layers: Layers) -> DataFrame:
    """duplicate_order_item_id, invalid_quantity and invalid_discount in one pass."""
    per_id = layers.items.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad_quantity()).alias("bad_quantity"),
        F.count_if(bad_discount()).alias("bad_discount"),
    )
    counts = per_id.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_order_item_id"),
        F.sum("bad_quantity").alias("invalid_quantity"),
        F.sum("bad_discount").alias("invalid_discount"),
    )
    return _as_rule_rows(counts, ["duplicate_order_item_id", "invalid_quantity", "invalid_discount"])


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, captured rows and total, bad amounts, greatest status."""
    captured = F.col("payment_status") == F.lit(CAPTURED)
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_records"),
        F.count_if(captured).alias("captured_rows"),
        F.count_if(bad_payment_amount()).alias("bad_amounts"),
        cents(F.sum(F.when(captured, F.col("payment_amount")).otherwise(F.lit(0.0)))).alias(
            "captured_payment_amount"
        ),
        F.max("payment_status").alias("latest_payment_status"),
    )


ORDER_VIEW_RULES = [
    "negative_payment_amount",
    "payment_without_order",
    "completed_order_without_payment",
    "payment_amount_mismatch",
    "cancelled_order_with_captured_payment",
    "inactive_customer_on_completed_order",
    "inactive_product_on_completed_order",
]


def _order_view_counts(layers: Layers) -> DataFrame:
    """Seven order, payment and item rules from one view of the orders.

    The view has every order and every payment group exactly once, so payments
    without an order and orders without payments are counted from the same rows.
    """
    view = layers.order_view
    has_order = F.col("_order").isNotNull()
    completed = has_order & (F.col("order_status") == F.lit(COMPLETED))
    cancelled = has_order & (F.col("order_status") == F.lit(CANCELLED))
    counts = view.agg(
        F.sum("bad_amounts").alias("negative_payment_amount"),
        F.sum(F.when(~has_order, F.col("payment_records"))).alias("payment_without_order"),
        F.count_if(completed & F.col("_paid").isNull()).alias("completed_order_without_payment"),
        F.count_if(completed & is_mismatch()).alias("payment_amount_mismatch"),
        F.sum(F.when(cancelled, F.col("captured_rows"))).alias(
            "cancelled_order_with_captured_payment"
        ),
        F.count_if(completed & (F.col("customer_active") == F.lit(False))).alias(
            "inactive_customer_on_completed_order"
        ),
        F.sum(F.when(completed, F.col("inactive_product_rows"))).alias(
            "inactive_product_on_completed_order"
        ),
    )
    return _as_rule_rows(counts, ORDER_VIEW_RULES)


def evaluate(layers: Layers, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rule results, one row each, with shared passes over each input.

    Rules reading the same frame are answered by one aggregation: the order
    feed (duplicate IDs, invalid dates), the item feed (duplicate IDs,
    quantities, discounts) and the view of orders beside their payments and
    items (seven
    rules). The remaining rules each need their own grouping key.
    """
    grouped = {"duplicate_order_id", "invalid_order_date", "duplicate_order_item_id",
               "invalid_quantity", "invalid_discount", *ORDER_VIEW_RULES}
    wanted = {r.name for r in rules}
    frames = []
    if wanted & grouped:
        spark = layers.orders.sparkSession
        severities = spark.createDataFrame(
            [(r.name, r.severity) for r in rules if r.name in grouped],
            "rule_name string, severity string",
        )
        shared = reduce(
            DataFrame.unionByName,
            [_order_row_counts(layers), _item_row_counts(layers), _order_view_counts(layers)],
        )
        frames.append(
            shared.join(F.broadcast(severities), "rule_name").select(
                "rule_name", "severity", "failed_records"
            )
        )
    frames += [rule_result(layers, r) for r in rules if r.name not in grouped]
    return reduce(DataFrame.unionByName, frames)


def display_order(summary: DataFrame) -> DataFrame:
    """Severity ascending, failures descending, then rule name."""
    return summary.orderBy(
        F.col("severity").asc_nulls_last(),
        F.col("failed_records").desc_nulls_last(),
        F.col("rule_name").asc_nulls_last(),
    )


def _failed_checks(df: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    """(rule_name, record_key) of every check that a row fails, from one pass over the rows."""
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()])
    return df.select(
        F.explode(F.array_compact(names)).alias("rule_name"),
        F.col(key).cast("string").alias("record_key"),
    )


def _failing_order_ids(layers: Layers) -> DataFrame:
    """Repeated order IDs, and those of raw rows paired with undated ones, once for each pair.

    Long runs of pairs are dealt over tasks before they are written out.
    """
    per_id = layers.raw_orders.groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("order_date").isNotNull()).alias("with_text"),
        F.count_if(parse_date("order_date").isNull()).alias("without_date"),
    )
    pairs = F.when(F.col("order_id").isNull(), F.col("with_text")).otherwise(
        F.col("with_text") * F.col("without_date")
    )
    units = F.array(
        F.struct(F.lit("duplicate_order_id").alias("rule_name"), (F.col("n") > 1).cast("long").alias("times")),
        F.struct(F.lit("invalid_order_date").alias("rule_name"), pairs.alias("times")),
    )
    run = F.lit(PAIRS_PER_RUN).cast("long")
    runs = (
        per_id.select("order_id", F.inline(units))
        .where("times > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1, run)))
        .repartition("order_id", "start")
    )
    repeats = F.sequence(F.lit(1).cast("long"), F.least(run, F.col("times") - F.col("start")))
    return runs.select("rule_name", F.col("order_id").alias("record_key"), F.explode(repeats)).drop("col")


def _failing_completed_orders(layers: Layers) -> DataFrame:
    inactive = with_marker(_inactive_customer_keys(layers.customers_u), "_inactive")
    paid = layers.payment_summary.where("order_id is not null")
    orders = (
        salted_join(
            _completed(layers.orders_u), inactive, "customer_id", "order_id", hot=layers.hot_customers
        )
        .join(layers.order_totals.select("order_id", "order_total"), "order_id", "left")
        .join(with_marker(paid.select("order_id", "captured_payment_amount"), "_paid"), "order_id", "left")
    )
    checks = {
        "completed_order_without_payment": F.col("_paid").isNull(),
        "payment_amount_mismatch": is_mismatch(),
        "inactive_customer_on_completed_order": F.col("_inactive").isNotNull(),
    }
    return _failed_checks(orders, "order_id", checks)


def _failing_items(layers: Layers) -> DataFrame:
    known = distinct_keys(layers.products, ["product_id"], "_known")
    items = salted_join(layers.items, known, "product_id", "order_item_id", hot=layers.hot_products)
    checks = {
        "missing_product_reference": F.col("_known").isNull(),
        "invalid_quantity": bad_quantity(),
        "invalid_discount": bad_discount(),
    }
    return _failed_checks(items, "order_item_id", checks)


def _failing_payments(layers: Layers) -> DataFrame:
    orders = layers.orders_u.where("order_id is not null").select("order_id", "order_status")
    payments = salted_join(
        layers.payments, with_marker(orders, "_known"), "order_id", "payment_id",
        hot=no_hot_keys(layers.payments, "order_id"),
    )
    captured = F.col("payment_status") == F.lit(CAPTURED)
    checks = {
        "payment_without_order": F.col("_known").isNull(),
        "negative_payment_amount": bad_payment_amount(),
        "cancelled_order_with_captured_payment": captured & (F.col("order_status") == F.lit(CANCELLED)),
    }
    return _failed_checks(payments, "payment_id", checks)


def failing_rows(layers: Layers) -> DataFrame:
    """Every counted unit of every rule: ``(rule_name, severity, record_key)``.

    Rules that judge the same rows share one pass over them.
    """
    shared = [_failing_order_ids, _failing_completed_orders, _failing_items, _failing_payments]
    alone = (
        "duplicate_customer_id",
        "duplicate_order_item_id",
        "missing_customer_reference",
        "inactive_product_on_completed_order",
    )
    frames = [own(layers) for own in shared]
    frames += [
        RULES_BY_NAME[name].failing(layers).select(F.lit(name).alias("rule_name"), "record_key")
        for name in alone
    ]
    severity = F.create_map(*[F.lit(x) for r in RULES for x in (r.name, r.severity)])
    return reduce(DataFrame.unionByName, frames).select(
        "rule_name", severity[F.col("rule_name")].alias("severity"), "record_key"
    )
