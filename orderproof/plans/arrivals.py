"""Failure counts by the day on which rows arrived.

Two questions have one set of daily figures: what did a check count after
each day's delivery, and when did the failures of today's tables come in.
Every feed is read twice: once for all checks of single rows, once for its
keys. Keys are reduced to one row per key and day before they are compared, so
a hot key, or the NULL key, is at most as long as the history has days. The same
figures by source system instead of day name the owners of failures.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderproof.functions import not_true, parse_date, parse_double, parse_flag, parse_whole_number
from orderproof.operators import dedup, rules, staging
from orderproof.operators.contract import ACCEPTED_STATUSES
from orderproof.operators.joins import no_hot_keys, salted_join
from orderproof.plans.run import QualityRun
from orderproof.sources.feeds import FEED_COLUMNS, Feeds

LABEL = ("clause", "table_name", "column_name")

#: The role of a key in the feed that it identifies; other roles refer to it.
OWN = "own"
#: (feed, column, whose key it is, clause of a failing reference)
KEYS = (
    ("raw_customers", "customer_id", "customer", OWN),
    ("raw_products", "product_id", "product", OWN),
    ("raw_orders", "order_id", "order", OWN),
    ("raw_order_items", "order_item_id", "item", OWN),
    ("raw_payments", "payment_id", "payment", OWN),
    ("raw_orders", "customer_id", "customer", "customer_reference"),
    ("raw_order_items", "product_id", "product", "product_reference"),
    ("raw_order_items", "order_id", "order", "order_reference"),
    ("raw_payments", "order_id", "order", "order_reference"),
)


def row_checks() -> dict[str, dict[tuple[str, str], Column]]:
    """Per feed, the failures that a row shows by itself, as (clause, column)."""
    checks = {
        "raw_customers": {
            ("valid_date", "created_at"): parse_date("created_at").isNull(),
            ("valid_boolean", "is_active"): parse_flag("is_active").isNull(),
        },
        "raw_products": {
            ("non_negative", "unit_cost"): not_true(parse_double("unit_cost") >= 0),
            ("non_negative", "list_price"): not_true(parse_double("list_price") >= 0),
            ("valid_boolean", "is_active"): parse_flag("is_active").isNull(),
        },
        "raw_orders": {
            ("accepted_status", "order_status"): not_true(
                F.col("order_status").isin(*ACCEPTED_STATUSES)
            ),
        },
        "raw_order_items": {
            ("positive_quantity", "quantity"): not_true(parse_whole_number("quantity") > 0),
            ("discount_range", "discount_pct"): not_true(parse_double("discount_pct").between(0, 1)),
        },
        "raw_payments": {
            ("valid_date", "payment_date"): parse_date("payment_date").isNull(),
            ("non_negative", "payment_amount"): not_true(parse_double("payment_amount") >= 0),
        },
    }
    for feed, fields in FEED_COLUMNS.items():
        checks[feed] |= {("required_field", field): F.col(field).isNull() for field in fields}
    return checks


def rows_by_part(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows that fail each check by themselves, for every ``part`` of their feed."""
    frames = []
    for feed, checks in row_checks().items():
        counts = feeds[feed].groupBy("part").agg(
            *[F.count_if(check).alias(f"n{at}") for at, check in enumerate(checks.values())]
        )
        labelled = [
            F.struct(
                F.lit(clause).alias("clause"),
                F.lit(feed).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(f"n{at}").alias("failed"),
            )
            for at, (clause, column) in enumerate(checks)
        ]
        frames.append(counts.select("part", F.inline(F.array(*labelled))))
    return reduce(DataFrame.unionByName, frames)


def keys_by_part(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows of each key in each role and part, and the part in which its own feed first had it.

    For orders also the rows with date text and those without a date. Owners and
    roles are numbers until the keys are sorted; ``total`` has a key's rows so far,
    by part, and ``all_rows`` and ``all_dated`` those of all parts.
    """
    owners = list(dict.fromkeys(owner for _, _, owner, _ in KEYS))
    frames = []
    for feed in FEED_COLUMNS:
        dated, undated = F.lit(0), F.lit(0)
        if feed == "raw_orders":
            dated = F.col("order_date").isNotNull().cast("int")
            undated = parse_date("order_date").isNull().cast("int")
        roles = [
            F.struct(
                F.lit(owners.index(owner)).alias("owner"), F.lit(at).alias("kind"), F.col(column).alias("key")
            )
            for at, (table, column, owner, _) in enumerate(KEYS)
            if table == feed
        ]
        frames.append(
            feeds[feed].select(
                "part", dated.alias("dated"), undated.alias("undated"),
                F.inline(F.array(*roles)),
            )
        )
    counts = (
        reduce(DataFrame.unionByName, frames)
        .groupBy("owner", "key", "kind", "part")
        .agg(F.count("*").alias("n"), F.sum("dated").alias("dated"), F.sum("undated").alias("undated"))
    )
    own = F.col("kind").isin([at for at, (*_, role) in enumerate(KEYS) if role == OWN])
    of_key, of_role = Window.partitionBy("owner", "key"), Window.partitionBy("owner", "key", "kind")
    so_far = of_role.orderBy("part")
    labels = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
            for table, column, _, role in KEYS
        ]
    )
    return (
        counts.select(
            "*",
            F.max(own).over(of_key).alias("known"),
            F.min(F.when(own, F.col("part"))).over(of_key).alias("known_from"),
            F.sum("n").over(of_role).alias("all_rows"),
            F.sum("dated").over(of_role).alias("all_dated"),
            F.min("part").over(of_role).alias("first_part"),
            F.sum("n").over(so_far).alias("total"),
            F.sum("dated").over(so_far).alias("dated_so_far"),
            F.sum("undated").over(so_far).alias("undated_so_far"),
        )
        .select("*", labels[F.col("kind")].alias("label"))
        .select("*", "label.*")
        .drop("label")
    )


def _failures(keys: DataFrame, *units: Column) -> DataFrame:
    """The rows of ``units`` (structs, or NULL for none), from one pass over the keys."""
    return keys.select(F.inline(F.array_compact(F.array(*units))))


def _unit(clause: Column, part: str = "part", failed: Column | str = "n", column: Column | None = None) -> Column:
    return F.struct(
        clause.alias("clause"),
        "table_name",
        (F.col("column_name") if column is None else column).alias("column_name"),
        F.col(part).alias("part"),
        (F.col(failed) if isinstance(failed, str) else failed).cast("long").alias("failed"),
    )


def _repeated(here: Column) -> Column:
    """One failure for each repeated key, in the part that ``here`` picks."""
    return F.when((F.col("role") == OWN) & here, _unit(F.lit("unique_key"), failed=F.lit(1)))


def _second_row() -> Column:
    return _repeated((F.col("total") > 1) & (F.col("total") - F.col("n") < 2))


def _dates(failed: Column) -> Column:
    """Pairs of order rows of which one has a date text and one no date."""
    is_order = (F.col("role") == OWN) & (F.col("table_name") == "raw_orders")
    pairs = F.when(F.col("key").isNull(), F.col("dated")).otherwise(failed)
    return F.when(is_order, _unit(F.lit("valid_date"), failed=pairs, column=F.lit("order_date")))


def by_day(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The feeds with the day of arrival as ``part``."""
    return {name: df.withColumn("part", F.to_date("received_at")) for name, df in feeds.items()}


def is_missing() -> Column:
    """Whether a reference names nothing that any delivery has."""
    return F.col("key").isNull() | ~F.col("known")


def _final_units() -> list[Column]:
    """Failing order dates and references of the whole tables, by the part of the failing row."""
    references = F.when((F.col("role") != OWN) & is_missing(), _unit(F.col("role")))
    return [_dates(F.col("all_dated") * F.col("undated")), references]


def contract_by_source(
    feeds: dict[str, DataFrame], absent: Iterable[tuple[str, str]] = ()
) -> DataFrame:
    """The failures of each contract clause by source system, where there are any.

    An order row belongs to its own source system, an item or payment row to
    that of its deduplicated order. A repeated key counts for the first source
    system among its rows. Customers, products and absent fields have none.
    """
    orders = dedup.dedup_orders(staging.stage_orders(feeds["raw_orders"]))
    sources = orders.where("order_id is not null").select("order_id", F.col("source_system").alias("part"))
    none = F.lit(None).cast("string")
    parted = {name: feeds[name].withColumn("part", none) for name in ("raw_customers", "raw_products")}
    parted["raw_orders"] = feeds["raw_orders"].withColumn("part", F.col("source_system"))
    for name, own in (("raw_order_items", "order_item_id"), ("raw_payments", "payment_id")):
        hot = no_hot_keys(feeds[name], "order_id")
        parted[name] = salted_join(feeds[name], sources, "order_id", own, hot=hot)
    keys = keys_by_part(parted)
    repeated = _repeated((F.col("all_rows") > 1) & F.col("part").eqNullSafe(F.col("first_part")))
    found = rows_by_part(parted).unionByName(_failures(keys, repeated, *_final_units()))
    for table, column in sorted(absent):
        here = (F.col("clause") == "required_field") & (F.col("table_name") == table)
        label = [F.lit(v).alias(n) for n, v in zip(LABEL, ("required_field", table, column), strict=True)]
        one = found.sparkSession.range(1).select(*label, none.alias("part"), F.lit(1).cast("long").alias("failed"))
        found = found.where(~(here & (F.col("column_name") == column))).unionByName(one)
    return (
        found.groupBy(*LABEL, F.col("part").alias("source_system"))
        .agg(F.sum("failed").alias("failed_records"))
        .where("failed_records > 0")
        .select(*LABEL, "source_system", F.lit(rules.CRITICAL).alias("severity"), "failed_records")
    )


def contract_history(
    feeds: dict[str, DataFrame],
    absent: Iterable[tuple[str, str]] = (),
    days: DataFrame | None = None,
) -> DataFrame:
    """What each contract clause counted after every day's delivery.

    ``feeds`` are the raw feeds with ``received_at``. Each day on which any of
    them received a row is a run over all rows up to its end. A count changes
    with the rows that arrive, and falls when a missing customer, product or
    order turns up. So the changes are found once and added up from day to day,
    and no run reads the deliveries before it again. ``days`` (column day) are the
    runs if not those of the feeds. ``absent`` fields, which read as NULL, count
    as one failure. Columns: run_day, clause, table_name,
    column_name, severity, failed_records.
    """
    feeds = by_day(feeds)
    keys = keys_by_part(feeds)
    before = (F.col("dated_so_far") - F.col("dated")) * (F.col("undated_so_far") - F.col("undated"))
    early = F.col("part") < F.col("known_from")
    refers = F.col("role") != OWN
    units = [
        _second_row(),
        _dates(F.col("dated_so_far") * F.col("undated_so_far") - before),
        F.when(refers & (is_missing() | early), _unit(F.col("role"))),
        F.when(refers & ~is_missing() & early, _unit(F.col("role"), "known_from", -F.col("n"))),
    ]
    rows = rows_by_part(feeds)
    per_day = (
        rows.unionByName(_failures(keys, *units))
        .groupBy(*LABEL, F.col("part").alias("day"))
        .agg(F.sum("failed").alias("failed"))
    )
    # Every clause gets every day: a row of zeros for each day of any feed.
    labels = [(clause, feed, column) for feed, checks in row_checks().items() for clause, column in checks]
    labels += [("unique_key" if role == OWN else role, feed, column) for feed, column, _, role in KEYS]
    labels.append(("valid_date", "raw_orders", "order_date"))
    struct = lambda label: F.struct(*[F.lit(v).alias(name) for name, v in zip(LABEL, label, strict=True)])
    runs = rows.select(F.col("part").alias("day")).distinct() if days is None else days
    runs = runs.select("day", F.inline(F.array(*map(struct, labels))))
    window = Window.partitionBy(*LABEL).orderBy("day")
    total = F.sum(F.coalesce("failed", F.lit(0))).over(window).cast("long")
    for table, column in sorted(absent):
        here = (F.col("table_name") == table) & (F.col("column_name") == column)
        total = F.when(here & (F.col("clause") == "required_field"), F.lit(1).cast("long")).otherwise(total)
    return runs.join(per_day, [*LABEL, "day"], "left").select(
        F.col("day").alias("run_day"), *LABEL, F.lit(rules.CRITICAL).alias("severity"),
        total.alias("failed_records"),
    )


#: The coded rule that a contract clause answers.
RULE_OF = {
    ("unique_key", "raw_customers", "customer_id"): "duplicate_customer_id",
    ("unique_key", "raw_orders", "order_id"): "duplicate_order_id",
    ("unique_key", "raw_order_items", "order_item_id"): "duplicate_order_item_id",
    ("valid_date", "raw_orders", "order_date"): "invalid_order_date",
    ("customer_reference", "raw_orders", "customer_id"): "missing_customer_reference",
    ("product_reference", "raw_order_items", "product_id"): "missing_product_reference",
    ("positive_quantity", "raw_order_items", "quantity"): "invalid_quantity",
    ("discount_range", "raw_order_items", "discount_pct"): "invalid_discount",
    ("non_negative", "raw_payments", "payment_amount"): "negative_payment_amount",
    ("order_reference", "raw_payments", "order_id"): "payment_without_order",
}


def _order_rules_by_day(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rules that judge deduplicated orders and items, or payments by their order.

    ``received_at`` comes last in the order in which survivors are chosen, so
    of equal rows the one that was received first counts.
    """
    stage = lambda feed: staging.STAGERS[feed](feeds[feed], "received_at")
    run = QualityRun(
        Feeds(*[feeds[feed].drop("received_at") for feed in FEED_COLUMNS]),
        layers={
            "stg_orders_unique": dedup.dedup_orders(stage("raw_orders")),
            "stg_order_items_unique": dedup.dedup_order_items(stage("raw_order_items")),
        },
    )
    completed = run.orders_u.where(F.col("order_status") == rules.COMPLETED)
    inactive = run.customers_u.where(F.col("is_active") == F.lit(False)).select(
        "customer_id", F.lit(True).alias("inactive")
    )
    judged = (
        salted_join(completed, inactive, "customer_id", "order_id", hot=run.hot_customers)
        .join(run.order_totals.select("order_id", "order_total"), "order_id", "left")
        .join(run.payment_summary, "order_id", "left")
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count_if(F.col("payment_records").isNull()).alias("completed_order_without_payment"),
            F.count_if(rules.is_mismatch()).alias("payment_amount_mismatch"),
            F.count_if("inactive").alias("inactive_customer_on_completed_order"),
        )
    )
    names = [name for name in judged.columns if name != "day"]
    judged = judged.unpivot("day", names, "rule_name", "failed")
    listed = (
        run.products.where(F.col("is_active") == F.lit(False))
        .groupBy("product_id")
        .agg(F.count("*").alias("failed"))
    )
    items = run.items_u.select("order_item_id", "order_id", "product_id", F.to_date("received_at").alias("day")).join(
        completed.select("order_id"), "order_id", "left_semi"
    )
    products = salted_join(items, listed, "product_id", "order_item_id", "inner", run.hot_products)
    captured = (
        staging.stage_payments(feeds["raw_payments"], "received_at")
        .where(F.col("payment_status") == "Captured")
        .groupBy("order_id", F.to_date("received_at").alias("day"))
        .agg(F.count("*").alias("failed"))
    )
    cancelled = run.orders_u.where(F.col("order_status") == rules.CANCELLED).select("order_id")
    named = lambda name: F.lit(name).alias("rule_name")
    return (
        judged.select("rule_name", "day", "failed")
        .unionByName(products.select(named("inactive_product_on_completed_order"), "day", "failed"))
        .unionByName(
            captured.join(cancelled, "order_id", "left_semi").select(
                named("cancelled_order_with_captured_payment"), "day", "failed"
            )
        )
    )


def rule_trend(feeds: dict[str, DataFrame]) -> DataFrame:
    """The failures of the fifteen rules by the day on which the failing row arrived.

    Judges today's whole tables, so the days of a rule add up to its count. A
    repeated key belongs to the day of its second row, a pair of order rows to
    that of the row without a date. Every day on which any feed received a row
    has every rule. Columns: arrival_day, rule_name, severity, failed_records.
    """
    parted = by_day(feeds)
    keys, rows = keys_by_part(parted), rows_by_part(parted)
    name = reduce(
        lambda found, item: found.when(
            reduce(Column.__and__, [F.col(c) == v for c, v in zip(LABEL, item[0], strict=True)]),
            F.lit(item[1]),
        ),
        RULE_OF.items(),
        F.when(F.lit(False), F.lit("")),
    )
    coded = rows.unionByName(_failures(keys, _second_row(), *_final_units()))
    units = coded.select(name.alias("rule_name"), F.col("part").alias("day"), "failed")
    # Every day of any feed is among those of the single-row checks, which list their zeros too.
    days = (
        units.unionByName(_order_rules_by_day(feeds))
        .groupBy("day")
        .agg(*[F.sum(F.when(F.col("rule_name") == r.name, F.col("failed"))).alias(r.name) for r in rules.RULES])
    )
    # Rows without a time of arrival belong to no day.
    failed = lambda rule: F.coalesce(F.when(F.col("day").isNotNull(), F.col(rule)), F.lit(0)).cast("long")
    suite = [
        F.struct(
            F.lit(r.name).alias("rule_name"), F.lit(r.severity).alias("severity"), failed(r.name).alias("failed_records")
        )
        for r in rules.RULES
    ]
    return days.select(F.col("day").alias("arrival_day"), F.inline(F.array(*suite)))
