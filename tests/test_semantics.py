"""Hand-computed cases for the rule, mart and gate semantics."""

from __future__ import annotations

import math

from feeds_builder import counts, make_run, one_order
from orderproof.operators.gate import publication_gate


def test_clean_order_passes_everything(spark):
    run = make_run(spark, **one_order())
    assert set(counts(run).values()) == {0}
    (status,) = run.publication_gate.select("publication_status").first()
    assert status == "Approved"
    assert run.mart_orders.first()["data_quality_status"] == "Ready"


def test_duplicate_keys_count_once_and_null_keys_form_one_group(spark):
    # One ID three times, two NULL IDs: two repeated keys, two survivors.
    customers = [{"customer_id": "C1"}] * 3 + [{"customer_id": None}] * 2
    run = make_run(spark, **one_order(customers=customers))
    assert counts(run)["duplicate_customer_id"] == 2
    assert run.customers_u.count() == 2


def test_invalid_date_pairs_multiply_per_order(spark):
    orders = [{"order_date": "2026-13-01"}, {"order_date": "not-a-date"}]
    run = make_run(spark, **one_order(orders=orders))
    assert counts(run)["invalid_order_date"] == 4


def test_blank_date_counts_zero_but_flags_review(spark):
    run = make_run(spark, **one_order(orders=[{"order_date": None}]))
    assert counts(run)["invalid_order_date"] == 0
    assert run.mart_orders.first()["data_quality_status"] == "Review"


def test_null_order_id_with_a_date_counts_once(spark):
    orders = [{}, {"order_id": None, "order_date": "2026-03-01"}]
    run = make_run(spark, **one_order(orders=orders))
    assert counts(run)["invalid_order_date"] == 1


def test_discarded_copy_still_counts_for_reference_rules(spark):
    # The older copy names an unknown customer; the surviving copy is fine.
    orders = [{"order_date": "2026-03-02"}, {"order_date": "2026-03-01", "customer_id": "C9"}]
    run = make_run(spark, **one_order(orders=orders))
    assert counts(run)["missing_customer_reference"] == 1
    assert run.mart_orders.first()["data_quality_status"] == "Ready"


def test_repeated_product_doubles_item_rows_not_order_rows(spark):
    run = make_run(spark, **one_order(products=[{}, {}]))
    assert run.mart_order_items.count() == 2
    assert run.mart_orders.count() == 1


def test_latest_status_is_the_greatest_text(spark):
    payments = [
        {"payment_id": "PAY1", "payment_status": "Pending", "payment_amount": "10.00"},
        {"payment_id": "PAY2", "payment_status": "Captured", "payment_amount": "10.00"},
    ]
    run = make_run(spark, **one_order(payments=payments))
    assert run.payment_summary.first()["latest_payment_status"] == "Pending"


def test_cancelled_order_without_payment_is_review_but_fails_no_rule(spark):
    run = make_run(
        spark, **one_order(orders=[{"order_status": "Cancelled"}], payments=[])
    )
    assert counts(run)["completed_order_without_payment"] == 0
    assert run.mart_orders.first()["data_quality_status"] == "Review"
    assert run.publication_gate.first()["publication_status"] == "Approved"


def test_unpaid_order_counts_twice_and_score_goes_negative(spark):
    run = make_run(spark, **one_order(payments=[]))
    row = run.quality_score.first()
    assert row["critical_failures"] == 2
    assert row["quality_score"] == -1.0


def test_empty_feeds(spark):
    run = make_run(spark)
    rows = run.dq_summary.collect()
    assert len(rows) == 15 and all(r.failed_records == 0 for r in rows)
    score = run.quality_score.first()
    assert score["total_orders"] == 0 and score["quality_score"] is None
    assert run.publication_gate.first()["publication_status"] == "Approved"
    assert run.top_revenue_source.count() == 0
    kpis = run.run_kpis.first()
    assert (kpis["ready_orders"], kpis["review_orders"], kpis["warning_failures"]) == (0, 0, 0)


def test_one_failure_in_a_hundred_orders_blocks(spark):
    orders = [{"order_id": f"O{i}"} for i in range(100)]
    items = [{"order_item_id": f"OI{i}", "order_id": f"O{i}"} for i in range(100)]
    payments = [{"payment_id": f"PAY{i}", "order_id": f"O{i}"} for i in range(100)]
    payments[0]["payment_amount"] = "-1.00"
    run = make_run(spark, **one_order(orders=orders, items=items, payments=payments))
    score = run.quality_score.first()
    # The negative payment also leaves its order short of its item total.
    assert score["critical_failures"] == 2 and score["quality_score"] == 0.98
    assert run.publication_gate.first()["publication_status"] == "Blocked"


def test_underpaid_order_with_valid_items_is_in_category_sales_not_ready_revenue(spark):
    run = make_run(spark, **one_order(payments=[{"payment_amount": "5.00"}]))
    assert run.revenue_ready_orders.count() == 0
    assert run.category_metrics.first()["net_revenue"] == 10.0


def test_fractional_quantity_bills_as_delivered_and_costs_as_rounded(spark):
    items = [{"quantity": "2.5", "unit_price": "10", "discount_pct": "0"}]
    run = make_run(spark, **one_order(items=items, payments=[{"payment_amount": "25.00"}]))
    row = run.mart_order_items.first()
    assert (row["quantity"], row["net_item_amount"], row["item_cost"], row["gross_margin"]) == (
        3, 25.0, 12.0, 13.0
    )


def test_tolerance_is_strict_in_doubles(spark):
    orders = [{"order_id": "O1"}, {"order_id": "O2"}]
    items = [
        {"order_item_id": "OI1", "order_id": "O1", "unit_price": "100.00"},
        {"order_item_id": "OI2", "order_id": "O2", "unit_price": "1.00"},
    ]
    payments = [
        {"payment_id": "PAY1", "order_id": "O1", "payment_amount": "100.05"},
        {"payment_id": "PAY2", "order_id": "O2", "payment_amount": "1.05"},
    ]
    run = make_run(spark, **one_order(orders=orders, items=items, payments=payments))
    flagged = {r.order_id: r.has_payment_mismatch_issue for r in run.mart_orders.collect()}
    assert flagged == {"O1": False, "O2": True}
    assert counts(run)["payment_amount_mismatch"] == 1


def test_order_without_items_and_pending_payment(spark):
    run = make_run(
        spark, **one_order(items=[], payments=[{"payment_status": "Pending"}])
    )
    row = run.mart_orders.first()
    assert row["order_total"] is None and row["item_count"] is None
    assert row["captured_payment_amount"] == 0.0
    assert row["data_quality_status"] == "Ready"


def test_conflicting_copies_keep_one_survivor_under_any_partitioning(spark):
    orders = [{"customer_id": "C1"}, {"customer_id": "C2"}]
    run = make_run(spark, **one_order(customers=[{}, {"customer_id": "C2"}], orders=orders))
    first = run.orders_u.collect()
    again = make_run(spark, **one_order(customers=[{}, {"customer_id": "C2"}], orders=orders[::-1]))
    assert again.orders_u.collect() == first == [first[0]]
    assert first[0]["customer_id"] == "C1"
    assert run.run_kpis.first()["raw_orders"] == 1


def test_split_payments_reconcile(spark):
    items = [
        {"order_item_id": f"OI{i}", "unit_price": p} for i, p in enumerate(["10", "20", "30"])
    ]
    payments = [
        {"payment_id": "PAY1", "payment_amount": "25"},
        {"payment_id": "PAY2", "payment_amount": "35"},
    ]
    run = make_run(spark, **one_order(items=items, payments=payments))
    row = run.mart_orders.first()
    assert row["order_total"] == 60.0 and row["captured_payment_amount"] == 60.0
    assert counts(run)["payment_amount_mismatch"] == 0


def test_discount_bounds(spark):
    items = [
        {"order_item_id": f"OI{i}", "discount_pct": d}
        for i, d in enumerate(["0", "1", "1.01", "-0.01", None, "NaN"])
    ]
    run = make_run(spark, **one_order(items=items))
    assert counts(run)["invalid_discount"] == 4


def test_nan_payment_passes_sign_check_but_mismatches(spark):
    run = make_run(spark, **one_order(payments=[{"payment_amount": "NaN"}]))
    c = counts(run)
    assert c["negative_payment_amount"] == 0 and c["payment_amount_mismatch"] == 1
    assert math.isnan(run.mart_orders.first()["captured_payment_amount"])


def test_item_survivor_prefers_a_real_order(spark):
    items = [{"order_id": None}, {"order_id": "O1"}]
    run = make_run(spark, **one_order(items=items))
    assert run.items_u.first()["order_id"] == "O1"


def test_gate_threshold_is_a_parameter(spark):
    quality = spark.createDataFrame(
        [(100, 0, 0.97)], "total_orders bigint, critical_failures bigint, quality_score double"
    )
    assert publication_gate(quality, 0.98).first()[0] == "Blocked"
    assert publication_gate(quality, 0.95).first()[0] == "Approved"


def test_review_labels_follow_flag_order(spark):
    run = make_run(
        spark, **one_order(orders=[{"customer_id": "C9", "order_date": "bad"}], payments=[])
    )
    row = run.records_requiring_review.first()
    assert row["issue_summary"] == "missing customer, invalid date, missing payment, payment mismatch"
