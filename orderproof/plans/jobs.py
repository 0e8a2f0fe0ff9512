"""Ready-to-run jobs: each takes a session and the folder holding the feeds.

The folder holds one Parquet table per feed (``raw_orders.parquet`` and so
on, plus ``owner_approvals.parquet`` for the governed gate). Every job reads
the whole feeds and returns a DataFrame. Jobs that store tables run Spark jobs
first; the others are lazy.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderproof.operators import (
    contract,
    customers,
    failures,
    joins,
    matching,
    profiling,
    rules,
    staging,
)
from orderproof.operators import dedup as dedup_ops
from orderproof.operators import gate as gate_ops
from orderproof.operators import totals as totals_ops
from orderproof.operators.changes import changed_rows
from orderproof.plans import admission, approvals, arrivals, pipeline, repair
from orderproof.plans.pipeline import PipelineRun
from orderproof.plans.run import QualityRun
from orderproof.session import work_dir
from orderproof.sources.feeds import (
    FEED_COLUMNS,
    Feeds,
    bind_feed,
    read_approvals,
    read_feeds,
    read_table,
)


def quality_run(spark: SparkSession, data_dir: str) -> QualityRun:
    """A lazy run over the feeds stored under ``data_dir``."""
    return QualityRun(read_feeds(spark, data_dir))


def _replace(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return pipeline.single_tables(spark).replace(name, df)


# --- staging --------------------------------------------------------------


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_customers(read_feeds(spark, data_dir).customers)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_products(read_feeds(spark, data_dir).products)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_orders(read_feeds(spark, data_dir).orders)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_order_items(read_feeds(spark, data_dir).items)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_payments(read_feeds(spark, data_dir).payments)


# --- deduplication and totals ----------------------------------------------


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_ops.dedup_customers(stage_customers(spark, data_dir))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_ops.dedup_orders(stage_orders(spark, data_dir))


def dedup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_ops.dedup_order_items(stage_order_items(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_ops.order_totals(dedup_order_items(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_ops.payment_summary(stage_payments(spark, data_dir))


def item_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).item_quality


# --- rules ----------------------------------------------------------------


def _rule(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality_run(spark, data_dir).rule(name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} rule: one (rule_name, severity, failed_records) row."
    return job


duplicate_customer_id = _rule("duplicate_customer_id")
duplicate_order_id = _rule("duplicate_order_id")
duplicate_order_item_id = _rule("duplicate_order_item_id")
invalid_order_date = _rule("invalid_order_date")
missing_customer_reference = _rule("missing_customer_reference")
missing_product_reference = _rule("missing_product_reference")
invalid_quantity = _rule("invalid_quantity")
invalid_discount = _rule("invalid_discount")
negative_payment_amount = _rule("negative_payment_amount")
payment_without_order = _rule("payment_without_order")
completed_order_without_payment = _rule("completed_order_without_payment")
payment_amount_mismatch = _rule("payment_amount_mismatch")
cancelled_order_with_captured_payment = _rule("cancelled_order_with_captured_payment")
inactive_customer_on_completed_order = _rule("inactive_customer_on_completed_order")
inactive_product_on_completed_order = _rule("inactive_product_on_completed_order")


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.display_order(quality_run(spark, data_dir).dq_summary)


def store_dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule results, stored as the current table in place of the last run's."""
    return rules.display_order(_replace(spark, "dq_summary", dq_summary(spark, data_dir)))


def rule_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).rule_failing_rows


# --- marts and figures ----------------------------------------------------


def mart_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).mart_order_items


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).mart_orders


def store_mart_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item mart, stored as the current table in place of the last run's."""
    return _replace(spark, "mart_order_items", mart_order_items(spark, data_dir))


def store_mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order mart, stored as the current table in place of the last run's."""
    return _replace(spark, "mart_orders", mart_orders(spark, data_dir))


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).severity_summary


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).quality_score


def orders_by_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).orders_by_quality_status


def failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).failed_rules


def source_system_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).source_system_quality


def revenue_ready_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).revenue_ready_orders


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).category_metrics


def review_records_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).review_records_flags


def records_requiring_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).records_requiring_review


def mart_orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).mart_orders_preview


def mart_order_items_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).mart_order_items_preview


def review_queue_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).review_queue_head


def top_revenue_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).top_revenue_source


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).publication_gate


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_run(spark, data_dir).keeping(partial(_keep, spark)).run_kpis


# --- governed gate ----------------------------------------------------------


def publication_gate_governed(spark: SparkSession, data_dir: str) -> DataFrame:
    run = quality_run(spark, data_dir)
    return gate_ops.governed_gate(
        run.dq_summary, run.mart_orders, run.quality_score, read_approvals(spark, data_dir)
    )


def unresolved_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    run = quality_run(spark, data_dir)
    return gate_ops.unresolved_review_orders(run.mart_orders, read_approvals(spark, data_dir))


def unmatched_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = quality_run(spark, data_dir)
    return gate_ops.unmatched_approvals(read_approvals(spark, data_dir), run.mart_orders)


def approvals_overtaken_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved orders to decide again, as they changed after the approval."""
    feeds = read_feeds(spark, data_dir, landing=True).by_table()
    return approvals.overtaken_approvals(feeds, read_approvals(spark, data_dir))

# --- data contract ----------------------------------------------------------


def _delivered(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The feeds exactly as delivered, without binding to the expected columns."""
    return {name: read_table(spark, data_dir, name) for name in FEED_COLUMNS}


def contract_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.required_fields(_delivered(spark, data_dir))


def contract_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    return contract.unique_keys(feeds.products, feeds.payments)


def contract_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    return contract.valid_dates(feeds.customers, feeds.payments)


def contract_valid_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    return contract.valid_booleans(feeds.customers, feeds.products)


def contract_non_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.non_negative_prices(read_feeds(spark, data_dir).products)


def contract_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.accepted_status(read_feeds(spark, data_dir).orders)


def contract_item_order_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    run = quality_run(spark, data_dir)
    return contract.item_order_reference(run.feeds.items, run.orders_u)


def _arrivals(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, DataFrame], list[tuple[str, str]]]:
    """The feeds with their landing columns, and the fields that they lack, which read as NULL."""
    delivered = _delivered(spark, data_dir)
    absent = [
        (name, field)
        for name, fields in FEED_COLUMNS.items()
        for field in fields
        if field not in delivered[name].columns
    ]
    feeds = {n: bind_feed(df, n, landing=True, absent_as_null=True) for n, df in delivered.items()}
    return feeds, absent


def contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract suite as a lazy frame (see :func:`contract_summary`).

    An absent field fails its own clause; the other clauses read it as NULL.
    The suite is a history with a single run, so each feed is read twice.
    """
    feeds, absent = _arrivals(spark, data_dir)
    run = F.lit("2000-01-01").cast("timestamp")
    once = {name: df.withColumn("received_at", run) for name, df in feeds.items()}
    day = spark.range(1).select(F.to_date(run).alias("day"))
    return arrivals.contract_history(once, absent, day).drop("run_day")


def contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the data contract and store it apart from the rule results."""
    return _replace(spark, "contract_summary", contract_checks(spark, data_dir))


def contract_summary_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract results of every delivery day, kept in one lasting history.

    Each folder of feeds has a history of its own. A day's results replace only
    those that were stored for the same day.
    """
    history = arrivals.contract_history(*_arrivals(spark, data_dir))
    name = f"contract_history_{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"
    return pipeline.single_tables(spark).replace_days(name, history, "run_day")


def contract_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract's failures by source system, to address the owners of each."""
    return arrivals.contract_by_source(*_arrivals(spark, data_dir))


def rule_trend_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failures of each rule by the day on which the failing rows arrived."""
    return arrivals.rule_trend(_arrivals(spark, data_dir)[0])


PREVIOUS_RUN = "2026-12-01 00:00:00"


def orders_restated_since(
    spark: SparkSession, data_dir: str, previous_run: str = PREVIOUS_RUN
) -> DataFrame:
    """Orders that are new or changed since the rows received before ``previous_run`` (UTC)."""
    feeds = read_feeds(spark, data_dir, landing=True).by_table()
    known = F.col("received_at") < F.lit(previous_run).cast("timestamp")
    before = QualityRun(Feeds(*[df.where(known) for df in feeds.values()])).mart_orders
    now = QualityRun(Feeds(*feeds.values())).mart_orders
    return changed_rows(before, now, "order_id").select(
        "order_id",
        "change",
        "changed_columns",
        F.col("before.data_quality_status").alias("status_before"),
        F.col("now.data_quality_status").alias("status_now"),
        F.col("before.order_total").alias("total_before"),
        F.col("now.order_total").alias("total_now"),
    )


# --- profiling and reports ----------------------------------------------------


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_conflicts(read_feeds(spark, data_dir).by_table())


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of unparseable values, stored as a table and read back."""
    found = profiling.unparseable_values(read_feeds(spark, data_dir).by_table())
    return _replace(spark, "unparseable_values", found)


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arriving_orders(read_feeds(spark, data_dir, landing=True).orders)


def review_flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.review_flag_breakdown(quality_run(spark, data_dir).mart_orders)


def category_region_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_region_margin_rollup(quality_run(spark, data_dir).mart_order_items)


def payment_mismatch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.payment_mismatch_details(quality_run(spark, data_dir).mart_orders)


def customer_review_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.customer_review_exposure(quality_run(spark, data_dir).mart_orders)


def approx_distinct_customers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_customers_by_source(dedup_orders(spark, data_dir))


def approx_order_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_order_total_percentiles(quality_run(spark, data_dir).mart_orders)


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.frequent_products(dedup_order_items(spark, data_dir))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_quality_trend(quality_run(spark, data_dir).mart_orders)


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties that failing order rows share."""
    feeds = read_feeds(spark, data_dir, landing=True)
    return failures.failure_hotspots(feeds.orders, quality_run(spark, data_dir).mart_orders)


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jumps in the daily Ready revenue of each source system."""
    return failures.revenue_change_points(daily_quality_trend(spark, data_dir))


def unaccepted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and source labels that no rule or figure recognises."""
    return failures.unaccepted_labels(read_feeds(spark, data_dir).by_table())


def _keep(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Store a step of a job for all executors and read it back."""
    path = work_dir(spark, "steps")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unmatched_payment_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without an order beside the unpaid completed orders that they probably belong to."""
    run = quality_run(spark, data_dir)
    orphans = rules.unmatched_rows(
        run.payments, "order_id", run.orders_u, "order_id", "payment_id",
        joins.no_hot_keys(run.payments, "order_id"),
    ).select("payment_id", "payment_amount", "payment_date")
    unpaid = rules.unpaid_completed(run).join(run.order_totals, "order_id")
    return matching.match_payments(
        orphans.dropna(),
        unpaid.select("order_id", "order_total", "order_date").dropna(),
        partial(_keep, spark),
    )


# --- customers over time ----------------------------------------------------------


def customer_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer as known on the order date."""
    feeds = read_feeds(spark, data_dir, landing=True)
    versions = staging.stage_customers(feeds.customers, "received_at")
    return customers.customer_as_ordered(dedup_orders(spark, data_dir), versions)


def customers_active_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering and returning customers of each month, from stored daily summaries."""
    summaries = customers.daily_customers(dedup_orders(spark, data_dir))
    return customers.active_by_month(_replace(spark, "daily_customers", summaries))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer IDs that probably name the same customer."""

    return customers.identity_groups(dedup_customers(spark, data_dir), partial(_keep, spark))


# --- stored runs and outputs ------------------------------------------------------


def run_pipeline(spark: SparkSession, data_dir: str, root: str | None = None) -> PipelineRun:
    """Run (or resume) the stored pipeline over the feeds under ``data_dir``."""
    return pipeline.publication_run(spark, pipeline.read_raw_tables(spark, data_dir), root)


def publication_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end stored run; returns the verdict with the six headline figures."""
    return run_pipeline(spark, data_dir).run.verdict


def delivery_admission_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold back bad files whole, publish from the others, and return the verdict on each file."""
    raw = pipeline.read_raw_tables(spark, data_dir)
    return admission.admission_run(spark, raw, work_dir(spark, "admission"))[0]


def repaired_publication_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair labels and repeated rows, and compare the rules' failures before and after."""
    feeds = read_feeds(spark, data_dir).by_table()
    return repair.repaired_run(feeds, pipeline.single_tables(spark))


def layered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every stored layer and report each stored table's row count."""
    return run_pipeline(spark, data_dir).layer_counts()


def csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten CSV extracts and report each file's data rows."""
    done = run_pipeline(spark, data_dir)
    return pipeline.extract_counts(spark, pipeline.write_extracts(done))


def run_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested run report and return it as one row."""
    done = run_pipeline(spark, data_dir)
    return spark.read.json(pipeline.write_report(done))


def run_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of the five complete lists of the run report, read back from it."""
    return pipeline.report_entries(spark, pipeline.write_report(run_pipeline(spark, data_dir)))


def publish_ready_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Ready rows apart from Review rows; report rows per area and grain."""
    done = run_pipeline(spark, data_dir)
    paths = pipeline.publish_areas(
        done.tables["mart_orders"], done.tables["mart_order_items"], pipeline.single_tables(spark)
    )
    return pipeline.area_counts(spark, paths)
