"""Daily failure counts, stored histories and restated orders on small feeds."""

from __future__ import annotations

import datetime

import pytest
from comparing import norm_rows
from feeds_builder import DEFAULTS
from pyspark.sql import functions as F

from orderproof.plans import jobs, pipeline
from orderproof.sources.feeds import FEED_COLUMNS
from orderproof.sources.store import TableStore


def write_feeds(spark, folder, **rows) -> str:
    """Feeds of one valid row each, or of ``rows``: pairs of a day in 2026 and changed values."""
    for name, columns in FEED_COLUMNS.items():
        data = [
            (*{**DEFAULTS[name], **values}.values(), "f.csv", datetime.datetime.fromisoformat(f"2026-{day} 10:00"))
            for day, values in rows.get(name, [("01-01", {})])
        ]
        schema = ", ".join(f"{c} string" for c in columns) + ", feed_file string, received_at timestamp"
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Late customers, products and orders, repeated keys over days, and orders without dates."""
    return write_feeds(
        spark,
        tmp_path_factory.mktemp("arrivals"),
        raw_customers=[("01-01", {}), ("01-03", {"customer_id": "C2", "is_active": "false"}), ("01-05", {})],
        raw_products=[("01-02", {}), ("01-04", {"product_id": "P2", "is_active": "false"})],
        raw_orders=[
            ("01-01", {}),
            ("01-02", {"order_id": "O2", "customer_id": "C2", "order_date": "soon"}),
            ("01-04", {"order_id": "O2", "customer_id": "C2"}),
            ("01-05", {"order_id": "O2", "customer_id": "C2", "order_date": None}),
            ("01-02", {"order_id": None, "order_date": "soon", "customer_id": None}),
            ("01-03", {"order_id": None, "order_status": "Cancelled"}),
            ("01-06", {"order_id": "O3", "order_status": "Cancelled"}),
        ],
        raw_order_items=[
            ("01-01", {}),
            ("01-01", {"order_item_id": "OI2", "order_id": "O2", "product_id": "P2", "quantity": "0"}),
            ("01-03", {"order_item_id": "OI2", "order_id": "O2", "product_id": "P2", "quantity": "0"}),
            ("01-04", {"order_item_id": "OI3", "product_id": "P9", "discount_pct": "2"}),
        ],
        raw_payments=[
            ("01-02", {"payment_amount": "3.00"}),
            ("01-03", {"payment_id": "PAY2", "order_id": "O3", "payment_amount": "-1"}),
            ("01-03", {"payment_id": "PAY2", "order_id": "O9", "payment_amount": "x"}),
        ],
    )


def until(spark, source: str, folder, last: str) -> str:
    for name in FEED_COLUMNS:
        rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.to_date("received_at") <= F.lit(last))
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_history_equals_the_contract_after_each_day(spark, folder, tmp_path):
    history = norm_rows(jobs.contract_summary_stored_history(spark, folder).collect())
    days = sorted({row[0] for row in history})
    assert [str(day) for day in days] == [f"2026-01-0{n}" for n in range(1, 7)]
    for day in days:
        expected = norm_rows(jobs.contract_checks(spark, until(spark, folder, tmp_path, str(day))).collect())
        assert sorted(row[1:] for row in history if row[0] == day) == sorted(expected)


def test_history_of_odd_tables_ends_with_the_contract_summary(spark, odd_dir):
    history = jobs.contract_summary_stored_history(spark, odd_dir)
    last = history.where(F.col("run_day") == history.agg(F.max("run_day")).first()[0]).drop("run_day")
    assert sorted(norm_rows(last.collect())) == sorted(norm_rows(jobs.contract_checks(spark, odd_dir).collect()))


def test_repeating_a_day_replaces_only_that_day(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = lambda *data: spark.createDataFrame(data, "day date, n int")
    one, two = datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)
    store.replace_days("history", rows((one, 1), (two, 2), (two, 3)), "day")
    store.replace_days("other", rows((one, 9)), "day")
    found = TableStore(spark, str(tmp_path)).replace_days("history", rows((two, 4)), "day")
    assert sorted(map(tuple, found.collect())) == [(one, 1), (two, 4)]
    assert store.replace_days("history", rows((two, 4)), "day").count() == 2


def test_rule_trend_adds_up_to_the_rule_counts(spark, folder, odd_dir):
    for source in (folder, odd_dir):
        trend = jobs.rule_trend_by_arrival_day(spark, source)
        totals = trend.groupBy("rule_name", "severity").agg(F.sum("failed_records"))
        expected = jobs.dq_summary(spark, source).collect()
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected))


def test_rule_trend_names_the_day_of_the_failing_row(spark, folder):
    found = jobs.rule_trend_by_arrival_day(spark, folder).where("failed_records > 0").collect()
    assert sorted((row.rule_name, row.arrival_day.day, row.failed_records) for row in found) == [
        ("cancelled_order_with_captured_payment", 3, 1),
        ("completed_order_without_payment", 4, 1),
        ("duplicate_customer_id", 5, 1),
        ("duplicate_order_id", 3, 1),
        ("duplicate_order_id", 4, 1),
        ("duplicate_order_item_id", 3, 1),
        ("inactive_customer_on_completed_order", 4, 1),
        ("inactive_product_on_completed_order", 1, 1),
        ("invalid_discount", 4, 1),
        ("invalid_order_date", 2, 3),
        ("invalid_order_date", 3, 1),
        ("invalid_order_date", 5, 2),
        ("invalid_quantity", 1, 1),
        ("invalid_quantity", 3, 1),
        ("missing_customer_reference", 2, 1),
        ("missing_product_reference", 4, 1),
        ("negative_payment_amount", 3, 2),
        ("payment_amount_mismatch", 1, 1),
        ("payment_without_order", 3, 1),
    ]


def test_contract_by_source_adds_up_and_names_the_owner(spark, folder, odd_dir):
    label = ["clause", "table_name", "column_name", "severity"]
    for source in (folder, odd_dir):
        totals = jobs.contract_summary_by_source(spark, source).groupBy(*label).agg(F.sum("failed_records"))
        expected = jobs.contract_checks(spark, source).where("failed_records > 0").collect()
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected))
    found = {tuple(row)[:4] for row in jobs.contract_summary_by_source(spark, folder).collect()}
    assert ("positive_quantity", "raw_order_items", "quantity", "web") in found
    assert ("order_reference", "raw_payments", "order_id", None) in found
    assert ("unique_key", "raw_customers", "customer_id", None) in found


def test_restated_orders(spark, folder):
    found = jobs.orders_restated_since(spark, folder, "2026-01-04 00:00:00").collect()
    rows = {row.order_id: row.asDict() for row in found}
    assert set(rows) == {"O1", "O2", "O3"}
    assert rows["O3"]["change"] == "added" and rows["O3"]["changed_columns"] is None
    assert rows["O2"]["changed_columns"].startswith("order_date")
    # A new item reaches the order: its total, count and product flag.
    assert (rows["O1"]["total_before"], rows["O1"]["total_now"]) == (10.0, 0.0)
    assert "has_product_reference_issue" in rows["O1"]["changed_columns"]
    assert jobs.orders_restated_since(spark, folder, "2027-01-01 00:00:00").count() == 0


def test_outputs_replace_the_earlier_ones(spark, folder, tmp_path):
    first = write_feeds(spark, tmp_path / "a")
    root = str(tmp_path / "store")
    extracts = []
    for source in (first, folder, first):
        store = pipeline.publication_run(spark, pipeline.read_raw_tables(spark, source), root).store
        extracts.append(spark.read.csv(store.current_path("failed_rules.csv"), header=True).count())
        orders = store.current("mart_orders").count()
    assert extracts[0] == extracts[2] == 0 < extracts[1] and orders == 1
    for source, rows in ((folder, 4), (first, 1)):
        jobs.publish_ready_quarantine(spark, source)
        jobs.unparseable_values(spark, source)
        tables = pipeline.single_tables(spark)
        assert tables.current("published_orders").count() == rows
        assert (tables.current("unparseable_values").count() > 0) == (source == folder)


@pytest.mark.parametrize("job", ["rule_trend_by_arrival_day", "contract_summary_by_source"])
def test_keys_are_counted_and_sorted_once(spark, small_dir, job):
    plan = getattr(jobs, job)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(owner") == 2
