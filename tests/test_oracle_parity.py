"""Every batch query against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck
from orderproof.operators.rules import RULE_NAMES
from orderproof.plans import jobs
from orderproof.plans import reference_sql as sql

# (job name, SQL, whether the row order is part of the result)
CASES = [
    ("stage_customers", sql.STAGE_CUSTOMERS_SQL, False),
    ("stage_products", sql.STAGE_PRODUCTS_SQL, False),
    ("stage_orders", sql.STAGE_ORDERS_SQL, False),
    ("stage_order_items", sql.STAGE_ORDER_ITEMS_SQL, False),
    ("stage_payments", sql.STAGE_PAYMENTS_SQL, False),
    ("dedup_customers", sql.DEDUP_CUSTOMERS_SQL, False),
    ("dedup_orders", sql.DEDUP_ORDERS_SQL, False),
    ("dedup_order_items", sql.DEDUP_ORDER_ITEMS_SQL, False),
    ("order_totals", sql.ORDER_TOTALS_SQL, False),
    ("payment_summary", sql.PAYMENT_SUMMARY_SQL, False),
    ("item_quality", sql.ITEM_QUALITY_SQL, False),
    ("dq_summary", sql.DQ_SUMMARY_SQL, True),
    ("mart_order_items", sql.MART_ORDER_ITEMS_SQL, False),
    ("mart_orders", sql.MART_ORDERS_SQL, False),
    ("severity_summary", sql.SEVERITY_SUMMARY_SQL, True),
    ("quality_score", sql.QUALITY_SCORE_SQL, True),
    ("orders_by_quality_status", sql.ORDERS_BY_QUALITY_STATUS_SQL, True),
    ("failed_rules", sql.FAILED_RULES_SQL, True),
    ("source_system_quality", sql.SOURCE_SYSTEM_QUALITY_SQL, True),
    ("revenue_ready_orders", sql.REVENUE_READY_ORDERS_SQL, True),
    ("category_metrics", sql.CATEGORY_METRICS_SQL, True),
    ("review_records_flags", sql.REVIEW_RECORDS_FLAGS_SQL, True),
    ("records_requiring_review", sql.RECORDS_REQUIRING_REVIEW_SQL, True),
    ("mart_orders_preview", sql.MART_ORDERS_PREVIEW_SQL, True),
    ("mart_order_items_preview", sql.MART_ORDER_ITEMS_PREVIEW_SQL, True),
    ("review_queue_head", sql.REVIEW_QUEUE_HEAD_SQL, True),
    ("top_revenue_source", sql.TOP_REVENUE_SOURCE_SQL, True),
    ("run_kpis", sql.RUN_KPIS_SQL, True),
    ("unresolved_review_orders", sql.UNRESOLVED_REVIEW_ORDERS_SQL, True),
    ("unmatched_approvals", sql.UNMATCHED_APPROVALS_SQL, False),
] + [(name, sql.rule_count_sql(name), True) for name in RULE_NAMES] + [
    ("rule_failing_rows", sql.RULE_FAILING_ROWS_SQL, False),
    ("contract_required_fields", sql.CONTRACT_REQUIRED_FIELDS_SQL, False),
    ("duplicate_conflicts", sql.DUPLICATE_CONFLICTS_SQL, False),
    ("unparseable_values", sql.UNPARSEABLE_VALUES_SQL, False),
    ("late_arriving_orders", sql.LATE_ARRIVING_ORDERS_SQL, False),
    ("review_flag_breakdown", sql.REVIEW_FLAG_BREAKDOWN_SQL, False),
    ("category_region_margin_rollup", sql.CATEGORY_REGION_MARGIN_ROLLUP_SQL, False),
    ("payment_mismatch_details", sql.PAYMENT_MISMATCH_DETAILS_SQL, True),
    ("customer_review_exposure", sql.CUSTOMER_REVIEW_EXPOSURE_SQL, True),
    ("frequent_products", sql.FREQUENT_PRODUCTS_SQL, False),
    ("daily_quality_trend", sql.DAILY_QUALITY_TREND_SQL, False),
]

# Contract checks read the shared layers plus the contract check rows.
CONTRACT_CASES = [
    ("contract_unique_keys", sql.CONTRACT_UNIQUE_KEYS_SQL),
    ("contract_valid_dates", sql.CONTRACT_VALID_DATES_SQL),
    ("contract_valid_booleans", sql.CONTRACT_VALID_BOOLEANS_SQL),
    ("contract_non_negative_prices", sql.CONTRACT_NON_NEGATIVE_PRICES_SQL),
    ("contract_accepted_status", sql.CONTRACT_ACCEPTED_STATUS_SQL),
    ("contract_item_order_reference", sql.CONTRACT_ITEM_ORDER_REFERENCE_SQL),
    ("contract_checks", sql.CONTRACT_SUMMARY_SQL),
]


def _check(spark, data_dir, name, select, ordered, prefix=sql.query_sql):
    cols, expected = duck(data_dir, prefix(select))
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered)


@pytest.mark.parametrize("name,select,ordered", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, select, ordered):
    _check(spark, small_dir, name, select, ordered)


@pytest.mark.parametrize("name,select,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, select, ordered):
    _check(spark, odd_dir, name, select, ordered)


@pytest.mark.parametrize("name,select", CONTRACT_CASES, ids=[c[0] for c in CONTRACT_CASES])
def test_contract_checks(spark, odd_dir, name, select):
    _check(spark, odd_dir, name, select, False, sql.contract_query_sql)

