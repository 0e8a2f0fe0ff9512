"""Independent DuckDB SQL for the batch queries, used to test the Spark plans.

Each constant states what a query returns in plain SQL over the raw feed
tables registered as views under their own names (``raw_orders`` and so on,
plus ``owner_approvals``). :func:`query_sql` prefixes a query with the shared
layer definitions. The SQL is written for DuckDB; tests run it over the same
Parquet tables and compare results with the Spark jobs.
"""

from __future__ import annotations

# Shared layers: staging, survivors, totals, marts and the rule suite.
LAYERS_SQL = r"""
stg_customers AS (
    SELECT customer_id, customer_name, customer_segment, region,
           CASE WHEN regexp_full_match(replace(trim(created_at), '/', '-'),
                '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?')
                THEN try_cast(
                    regexp_extract(replace(trim(created_at), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' ||
                    lpad(regexp_extract(replace(trim(created_at), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(replace(trim(created_at), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0')
                    AS DATE) END AS created_at,
           CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
    FROM raw_customers
),
stg_products AS (
    SELECT product_id, product_name, category,
           CASE WHEN regexp_full_match(trim(unit_cost), '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
                  OR lower(trim(unit_cost)) = 'nan' THEN try_cast(trim(unit_cost) AS DOUBLE) END AS unit_cost,
           CASE WHEN regexp_full_match(trim(list_price), '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
                  OR lower(trim(list_price)) = 'nan' THEN try_cast(trim(list_price) AS DOUBLE) END AS list_price,
           CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
    FROM raw_products
),
stg_orders AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(replace(trim(order_date), '/', '-'),
                '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?')
                THEN try_cast(
                    regexp_extract(replace(trim(order_date), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' ||
                    lpad(regexp_extract(replace(trim(order_date), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(replace(trim(order_date), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0')
                    AS DATE) END AS order_date,
           customer_id, order_status, source_system
    FROM raw_orders
),
item_numbers AS (
    SELECT order_item_id, order_id, product_id,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
                  OR lower(trim(quantity)) = 'nan' THEN try_cast(trim(quantity) AS DOUBLE) END AS qty,
           CASE WHEN regexp_full_match(trim(unit_price), '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
                  OR lower(trim(unit_price)) = 'nan' THEN try_cast(trim(unit_price) AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(trim(discount_pct), '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
                  OR lower(trim(discount_pct)) = 'nan' THEN try_cast(trim(discount_pct) AS DOUBLE) END AS discount_pct
    FROM raw_order_items
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id,
           try_cast(round(qty) AS INTEGER) AS quantity,
           unit_price, discount_pct,
           round(qty * unit_price * (1 - discount_pct) * 100) / 100 AS net_item_amount
    FROM item_numbers
),
stg_payments AS (
    SELECT payment_id, order_id,
           CASE WHEN regexp_full_match(replace(trim(payment_date), '/', '-'),
                '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?')
                THEN try_cast(
                    regexp_extract(replace(trim(payment_date), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' ||
                    lpad(regexp_extract(replace(trim(payment_date), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(replace(trim(payment_date), '/', '-'), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0')
                    AS DATE) END AS payment_date,
           payment_method, payment_status,
           CASE WHEN regexp_full_match(trim(payment_amount), '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?')
                  OR lower(trim(payment_amount)) = 'nan' THEN try_cast(trim(payment_amount) AS DOUBLE) END AS payment_amount
    FROM raw_payments
),
customers_u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST,
            customer_name ASC NULLS LAST, customer_segment ASC NULLS LAST, region ASC NULLS LAST,
            is_active ASC NULLS LAST) AS rn
        FROM stg_customers) WHERE rn = 1
),
orders_u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST,
            customer_id ASC NULLS LAST, order_status ASC NULLS LAST, source_system ASC NULLS LAST) AS rn
        FROM stg_orders) WHERE rn = 1
),
items_u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY order_id ASC NULLS LAST,
            product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
            discount_pct ASC NULLS LAST, net_item_amount ASC NULLS LAST) AS rn
        FROM stg_order_items) WHERE rn = 1
),
order_totals AS (
    SELECT order_id, round(sum(net_item_amount) * 100) / 100 AS order_total,
           count(*)::BIGINT AS item_count
    FROM items_u GROUP BY order_id
),
payment_summary AS (
    SELECT order_id,
           round(sum(CASE WHEN payment_status = 'Captured' THEN payment_amount ELSE 0 END) * 100) / 100
               AS captured_payment_amount,
           max(payment_status) AS latest_payment_status,
           count(*)::BIGINT AS payment_records
    FROM stg_payments GROUP BY order_id
),
item_quality AS (
    SELECT i.order_id,
           bool_or(i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL))
               AS has_product_reference_issue,
           bool_or(coalesce(i.quantity <= 0, true)) AS has_item_quantity_issue
    FROM items_u i GROUP BY i.order_id
),
mart_order_items AS (
    SELECT i.order_item_id, i.order_id, o.order_date, o.customer_id, c.customer_segment, c.region,
           o.order_status, o.source_system, i.product_id, p.product_name, p.category,
           i.quantity, i.unit_price, p.unit_cost, i.discount_pct, i.net_item_amount,
           round(i.quantity * p.unit_cost * 100) / 100 AS item_cost,
           round((i.net_item_amount - i.quantity * p.unit_cost) * 100) / 100 AS gross_margin,
           p.product_id IS NULL AS has_product_issue,
           coalesce(i.quantity <= 0, true) AS has_quantity_issue
    FROM items_u i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN orders_u o ON i.order_id = o.order_id
    LEFT JOIN customers_u c ON o.customer_id = c.customer_id
),
mart_orders_flags AS (
    SELECT o.order_id, o.order_date, o.customer_id, c.customer_segment, c.region, o.order_status,
           o.source_system, t.item_count, t.order_total, p.captured_payment_amount,
           p.latest_payment_status, p.payment_records,
           c.customer_id IS NULL AS has_customer_issue,
           o.order_date IS NULL AS has_date_issue,
           p.order_id IS NULL AS has_missing_payment_issue,
           coalesce(q.has_product_reference_issue, false) AS has_product_reference_issue,
           coalesce(q.has_item_quantity_issue, false) AS has_item_quantity_issue,
           coalesce(o.order_status = 'Completed'
               AND abs(coalesce(p.captured_payment_amount, 0) - coalesce(t.order_total, 0)) > 0.05, false)
               AS has_payment_mismatch_issue
    FROM orders_u o
    LEFT JOIN customers_u c ON o.customer_id = c.customer_id
    LEFT JOIN order_totals t ON o.order_id = t.order_id
    LEFT JOIN payment_summary p ON o.order_id = p.order_id
    LEFT JOIN item_quality q ON o.order_id = q.order_id
),
mart_orders AS (
    SELECT *, CASE WHEN has_customer_issue OR has_date_issue OR has_missing_payment_issue
                     OR has_product_reference_issue OR has_item_quantity_issue
                     OR has_payment_mismatch_issue THEN 'Review' ELSE 'Ready' END AS data_quality_status
    FROM mart_orders_flags
),
dq_summary AS (
    SELECT 'duplicate_customer_id' AS rule_name, 'Critical' AS severity,
           (SELECT count(*) FROM (SELECT customer_id FROM stg_customers GROUP BY customer_id HAVING count(*) > 1))::BIGINT AS failed_records
    UNION ALL SELECT 'duplicate_order_id', 'Critical',
           (SELECT count(*) FROM (SELECT order_id FROM stg_orders GROUP BY order_id HAVING count(*) > 1))::BIGINT
    UNION ALL SELECT 'duplicate_order_item_id', 'Critical',
           (SELECT count(*) FROM (SELECT order_item_id FROM stg_order_items GROUP BY order_item_id HAVING count(*) > 1))::BIGINT
    UNION ALL SELECT 'invalid_order_date', 'Critical',
           (SELECT count(*) FROM raw_orders r LEFT JOIN stg_orders s ON r.order_id = s.order_id
            WHERE r.order_date IS NOT NULL AND s.order_date IS NULL)::BIGINT
    UNION ALL SELECT 'missing_customer_reference', 'Critical',
           (SELECT count(*) FROM stg_orders o LEFT JOIN customers_u c ON o.customer_id = c.customer_id
            WHERE c.customer_id IS NULL)::BIGINT
    UNION ALL SELECT 'missing_product_reference', 'Critical',
           (SELECT count(*) FROM stg_order_items i
            WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = i.product_id))::BIGINT
    UNION ALL SELECT 'invalid_quantity', 'Critical',
           (SELECT count(*) FROM stg_order_items WHERE coalesce(quantity <= 0, true))::BIGINT
    UNION ALL SELECT 'invalid_discount', 'Critical',
           (SELECT count(*) FROM stg_order_items WHERE coalesce(NOT (discount_pct >= 0 AND discount_pct <= 1), true))::BIGINT
    UNION ALL SELECT 'negative_payment_amount', 'Critical',
           (SELECT count(*) FROM stg_payments WHERE coalesce(payment_amount < 0, true))::BIGINT
    UNION ALL SELECT 'payment_without_order', 'Critical',
           (SELECT count(*) FROM stg_payments p LEFT JOIN orders_u o ON p.order_id = o.order_id
            WHERE o.order_id IS NULL)::BIGINT
    UNION ALL SELECT 'completed_order_without_payment', 'Critical',
           (SELECT count(*) FROM orders_u o WHERE o.order_status = 'Completed'
            AND NOT EXISTS (SELECT 1 FROM stg_payments p WHERE p.order_id = o.order_id))::BIGINT
    UNION ALL SELECT 'payment_amount_mismatch', 'Critical',
           (SELECT count(*) FROM orders_u o
            LEFT JOIN order_totals t ON o.order_id = t.order_id
            LEFT JOIN payment_summary p ON o.order_id = p.order_id
            WHERE o.order_status = 'Completed'
              AND abs(coalesce(p.captured_payment_amount, 0) - coalesce(t.order_total, 0)) > 0.05)::BIGINT
    UNION ALL SELECT 'cancelled_order_with_captured_payment', 'Warning',
           (SELECT count(*) FROM orders_u o JOIN stg_payments p ON o.order_id = p.order_id
            WHERE o.order_status = 'Cancelled' AND p.payment_status = 'Captured')::BIGINT
    UNION ALL SELECT 'inactive_customer_on_completed_order', 'Warning',
           (SELECT count(*) FROM orders_u o JOIN customers_u c ON o.customer_id = c.customer_id
            WHERE o.order_status = 'Completed' AND c.is_active = false)::BIGINT
    UNION ALL SELECT 'inactive_product_on_completed_order', 'Warning',
           (SELECT count(*) FROM orders_u o JOIN items_u i ON o.order_id = i.order_id
            JOIN stg_products p ON i.product_id = p.product_id
            WHERE o.order_status = 'Completed' AND p.is_active = false)::BIGINT
),
quality_score AS (
    SELECT t.total_orders, c.critical_failures,
           round((1 - c.critical_failures::DOUBLE / nullif(t.total_orders, 0)) * 10000) / 10000 AS quality_score
    FROM (SELECT count(*)::BIGINT AS total_orders FROM mart_orders) t,
         (SELECT coalesce(sum(failed_records) FILTER (WHERE severity = 'Critical'), 0)::BIGINT AS critical_failures
          FROM dq_summary) c
),
review_queue AS (
    SELECT order_id, order_date, customer_id, order_status, source_system, order_total,
           captured_payment_amount,
           concat_ws(', ',
               CASE WHEN has_customer_issue THEN 'missing customer' END,
               CASE WHEN has_date_issue THEN 'invalid date' END,
               CASE WHEN has_missing_payment_issue THEN 'missing payment' END,
               CASE WHEN has_product_reference_issue THEN 'missing product' END,
               CASE WHEN has_item_quantity_issue THEN 'invalid item quantity' END,
               CASE WHEN has_payment_mismatch_issue THEN 'payment mismatch' END) AS issue_summary
    FROM mart_orders WHERE data_quality_status = 'Review'
),
revenue_ready AS (
    SELECT source_system, count(*)::BIGINT AS completed_orders,
           round(sum(order_total) * 100) / 100 AS order_total,
           round(sum(captured_payment_amount) * 100) / 100 AS captured_payment_amount
    FROM mart_orders WHERE order_status = 'Completed' AND data_quality_status = 'Ready'
    GROUP BY source_system
),
severity_totals AS (
    SELECT severity, count(*)::BIGINT AS rules_checked, sum(failed_records)::BIGINT AS total_failed_records,
           count(*) FILTER (WHERE failed_records > 0)::BIGINT AS failed_rules
    FROM dq_summary GROUP BY severity
),
status_counts AS (
    SELECT data_quality_status, count(*)::BIGINT AS orders FROM mart_orders GROUP BY data_quality_status
),
run_kpis AS (
    SELECT q.total_orders AS raw_orders,
           coalesce((SELECT orders FROM status_counts WHERE data_quality_status = 'Ready'), 0)::BIGINT AS ready_orders,
           coalesce((SELECT orders FROM status_counts WHERE data_quality_status = 'Review'), 0)::BIGINT AS review_orders,
           q.critical_failures,
           coalesce((SELECT total_failed_records FROM severity_totals WHERE severity = 'Warning'), 0)::BIGINT AS warning_failures,
           q.quality_score
    FROM quality_score q
),
gate AS (
    SELECT CASE WHEN critical_failures > 0 OR coalesce(quality_score < 0.98, false)
                THEN 'Blocked' ELSE 'Approved' END AS publication_status
    FROM quality_score
),
signed_approvals AS (
    SELECT DISTINCT scope, target FROM owner_approvals WHERE approved_by IS NOT NULL
),
unresolved AS (
    SELECT m.* FROM mart_orders m
    WHERE m.order_status = 'Completed' AND m.data_quality_status = 'Review'
      AND NOT EXISTS (SELECT 1 FROM signed_approvals a WHERE a.scope = 'order' AND a.target = m.order_id)
)
"""

STAGE_CUSTOMERS_SQL = "SELECT * FROM stg_customers"
STAGE_PRODUCTS_SQL = "SELECT * FROM stg_products"
STAGE_ORDERS_SQL = "SELECT * FROM stg_orders"
STAGE_ORDER_ITEMS_SQL = "SELECT * FROM stg_order_items"
STAGE_PAYMENTS_SQL = "SELECT * FROM stg_payments"
DEDUP_CUSTOMERS_SQL = "SELECT * FROM customers_u"
DEDUP_ORDERS_SQL = "SELECT * FROM orders_u"
DEDUP_ORDER_ITEMS_SQL = "SELECT * FROM items_u"
ORDER_TOTALS_SQL = "SELECT * FROM order_totals"
PAYMENT_SUMMARY_SQL = "SELECT * FROM payment_summary"
ITEM_QUALITY_SQL = "SELECT * FROM item_quality"
MART_ORDER_ITEMS_SQL = "SELECT * FROM mart_order_items"
MART_ORDERS_SQL = "SELECT * FROM mart_orders"
DQ_SUMMARY_SQL = (
    "SELECT * FROM dq_summary ORDER BY severity, failed_records DESC, rule_name"
)
SEVERITY_SUMMARY_SQL = "SELECT * FROM severity_totals ORDER BY severity"
QUALITY_SCORE_SQL = "SELECT * FROM quality_score"
ORDERS_BY_QUALITY_STATUS_SQL = (
    "SELECT * FROM status_counts ORDER BY orders DESC, data_quality_status"
)
FAILED_RULES_SQL = """
SELECT * FROM dq_summary WHERE failed_records > 0
ORDER BY CASE severity WHEN 'Critical' THEN 0 WHEN 'Warning' THEN 1 ELSE 2 END,
         failed_records DESC, rule_name
"""
SOURCE_SYSTEM_QUALITY_SQL = """
SELECT source_system, orders, ready_orders,
       round(ready_orders::DOUBLE / orders * 10000) / 10000 AS ready_rate
FROM (SELECT source_system, count(*)::BIGINT AS orders,
             count(*) FILTER (WHERE data_quality_status = 'Ready')::BIGINT AS ready_orders
      FROM mart_orders GROUP BY source_system)
ORDER BY ready_rate DESC, orders DESC, source_system NULLS LAST
"""
REVENUE_READY_ORDERS_SQL = (
    "SELECT * FROM revenue_ready ORDER BY order_total DESC NULLS LAST, source_system NULLS LAST"
)
CATEGORY_METRICS_SQL = """
SELECT category, count(DISTINCT order_id)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       round(sum(net_item_amount) * 100) / 100 AS net_revenue,
       round(sum(gross_margin) * 100) / 100 AS gross_margin
FROM mart_order_items
WHERE order_status = 'Completed' AND NOT has_product_issue AND NOT has_quantity_issue
GROUP BY category
ORDER BY net_revenue DESC NULLS LAST, category NULLS LAST
"""
REVIEW_RECORDS_FLAGS_SQL = """
SELECT order_id, order_date, customer_id, order_status, source_system, order_total,
       captured_payment_amount, has_customer_issue, has_date_issue, has_missing_payment_issue,
       has_product_reference_issue, has_item_quantity_issue, has_payment_mismatch_issue
FROM mart_orders WHERE data_quality_status = 'Review' ORDER BY order_id NULLS LAST
"""
RECORDS_REQUIRING_REVIEW_SQL = "SELECT * FROM review_queue ORDER BY order_id NULLS LAST"
MART_ORDERS_PREVIEW_SQL = "SELECT * FROM mart_orders ORDER BY order_id NULLS LAST LIMIT 50"
MART_ORDER_ITEMS_PREVIEW_SQL = """
SELECT * FROM mart_order_items
ORDER BY order_item_id NULLS LAST, order_id NULLS LAST, order_date NULLS LAST,
         customer_id NULLS LAST, customer_segment NULLS LAST, region NULLS LAST,
         order_status NULLS LAST, source_system NULLS LAST, product_id NULLS LAST,
         product_name NULLS LAST, category NULLS LAST, quantity NULLS LAST,
         unit_price NULLS LAST, unit_cost NULLS LAST, discount_pct NULLS LAST,
         net_item_amount NULLS LAST, item_cost NULLS LAST, gross_margin NULLS LAST,
         has_product_issue NULLS LAST, has_quantity_issue NULLS LAST
LIMIT 50
"""
REVIEW_QUEUE_HEAD_SQL = "SELECT * FROM review_queue ORDER BY order_id NULLS LAST LIMIT 10"
TOP_REVENUE_SOURCE_SQL = """
SELECT source_system, order_total FROM revenue_ready
ORDER BY order_total DESC NULLS LAST, source_system NULLS LAST LIMIT 1
"""
PUBLICATION_GATE_STATUS_SQL = "SELECT publication_status FROM gate"
RUN_KPIS_SQL = "SELECT * FROM run_kpis"
PUBLICATION_RUN_FIGURES_SQL = "SELECT g.publication_status, k.* FROM gate g, run_kpis k"
UNRESOLVED_REVIEW_ORDERS_SQL = """
SELECT u.order_id, u.source_system, u.order_total, u.captured_payment_amount, r.issue_summary
FROM unresolved u JOIN review_queue r ON u.order_id IS NOT DISTINCT FROM r.order_id
ORDER BY u.order_id NULLS LAST
"""
GOVERNED_GATE_FIGURES_SQL = """
SELECT CASE WHEN b.n > 0 OR u.n > 0 OR coalesce(q.quality_score < 0.98, false)
            THEN 'Blocked' ELSE 'Approved' END AS publication_status,
       b.n AS blocking_rules, u.n AS unresolved_reviews, q.quality_score
FROM (SELECT count(*)::BIGINT AS n FROM dq_summary d
      WHERE d.severity = 'Critical' AND d.failed_records > 0
        AND NOT EXISTS (SELECT 1 FROM signed_approvals a WHERE a.scope = 'rule' AND a.target = d.rule_name)) b,
     (SELECT count(*)::BIGINT AS n FROM unresolved) u,
     quality_score q
"""
UNMATCHED_APPROVALS_SQL = """
SELECT approval_id, scope, target,
       CASE WHEN approved_by IS NULL THEN 'unsigned'
            WHEN scope IS NULL OR scope NOT IN ('order', 'rule') THEN 'unknown_scope'
            WHEN scope = 'rule' AND target NOT IN (SELECT rule_name FROM dq_summary) THEN 'unknown_rule'
            WHEN scope = 'order' AND NOT EXISTS (SELECT 1 FROM mart_orders m WHERE m.order_id = a.target)
                THEN 'unknown_order' END AS reason
FROM owner_approvals a
WHERE approved_by IS NULL OR scope IS NULL OR scope NOT IN ('order', 'rule')
   OR (scope = 'rule' AND target NOT IN (SELECT rule_name FROM dq_summary))
   OR (scope = 'order' AND NOT EXISTS (SELECT 1 FROM mart_orders m WHERE m.order_id = a.target))
"""
RULE_FAILING_ROWS_COUNTS_SQL = "SELECT rule_name, severity, failed_records FROM dq_summary"


def rule_count_sql(rule_name: str) -> str:
    """SQL for one rule's result row."""
    return f"SELECT * FROM dq_summary WHERE rule_name = '{rule_name}'"


def query_sql(select: str) -> str:
    """A complete statement: the shared layers followed by ``select``."""
    return f"WITH {LAYERS_SQL.strip()}\n{select.strip()}"


CONTRACT_REQUIRED_FIELDS_SQL = """
SELECT table_name, field_name, true AS present, null_count FROM (
    SELECT 'raw_customers' AS table_name, f.field_name, f.pos,
           (SELECT count(*) FILTER (WHERE CASE f.field_name
                WHEN 'customer_id' THEN customer_id IS NULL WHEN 'customer_name' THEN customer_name IS NULL
                WHEN 'customer_segment' THEN customer_segment IS NULL WHEN 'region' THEN region IS NULL
                WHEN 'created_at' THEN created_at IS NULL WHEN 'is_active' THEN is_active IS NULL END)
            FROM raw_customers)::BIGINT AS null_count
    FROM (VALUES ('customer_id', 1), ('customer_name', 2), ('customer_segment', 3), ('region', 4),
                 ('created_at', 5), ('is_active', 6)) f(field_name, pos)
    UNION ALL
    SELECT 'raw_products', f.field_name, f.pos,
           (SELECT count(*) FILTER (WHERE CASE f.field_name
                WHEN 'product_id' THEN product_id IS NULL WHEN 'product_name' THEN product_name IS NULL
                WHEN 'category' THEN category IS NULL WHEN 'unit_cost' THEN unit_cost IS NULL
                WHEN 'list_price' THEN list_price IS NULL WHEN 'is_active' THEN is_active IS NULL END)
            FROM raw_products)::BIGINT
    FROM (VALUES ('product_id', 1), ('product_name', 2), ('category', 3), ('unit_cost', 4),
                 ('list_price', 5), ('is_active', 6)) f(field_name, pos)
    UNION ALL
    SELECT 'raw_orders', f.field_name, f.pos,
           (SELECT count(*) FILTER (WHERE CASE f.field_name
                WHEN 'order_id' THEN order_id IS NULL WHEN 'order_date' THEN order_date IS NULL
                WHEN 'customer_id' THEN customer_id IS NULL WHEN 'order_status' THEN order_status IS NULL
                WHEN 'source_system' THEN source_system IS NULL END)
            FROM raw_orders)::BIGINT
    FROM (VALUES ('order_id', 1), ('order_date', 2), ('customer_id', 3), ('order_status', 4),
                 ('source_system', 5)) f(field_name, pos)
    UNION ALL
    SELECT 'raw_order_items', f.field_name, f.pos,
           (SELECT count(*) FILTER (WHERE CASE f.field_name
                WHEN 'order_item_id' THEN order_item_id IS NULL WHEN 'order_id' THEN order_id IS NULL
                WHEN 'product_id' THEN product_id IS NULL WHEN 'quantity' THEN quantity IS NULL
                WHEN 'unit_price' THEN unit_price IS NULL WHEN 'discount_pct' THEN discount_pct IS NULL END)
            FROM raw_order_items)::BIGINT
    FROM (VALUES ('order_item_id', 1), ('order_id', 2), ('product_id', 3), ('quantity', 4),
                 ('unit_price', 5), ('discount_pct', 6)) f(field_name, pos)
    UNION ALL
    SELECT 'raw_payments', f.field_name, f.pos,
           (SELECT count(*) FILTER (WHERE CASE f.field_name
                WHEN 'payment_id' THEN payment_id IS NULL WHEN 'order_id' THEN order_id IS NULL
                WHEN 'payment_date' THEN payment_date IS NULL WHEN 'payment_method' THEN payment_method IS NULL
                WHEN 'payment_status' THEN payment_status IS NULL WHEN 'payment_amount' THEN payment_amount IS NULL END)
            FROM raw_payments)::BIGINT
    FROM (VALUES ('payment_id', 1), ('order_id', 2), ('payment_date', 3), ('payment_method', 4),
                 ('payment_status', 5), ('payment_amount', 6)) f(field_name, pos)
)
"""

CONTRACT_CHECKS = r"""
contract_checks AS (
    SELECT 'unique_key' AS clause, 'raw_products' AS table_name, 'product_id' AS column_name,
           (SELECT count(*) FROM (SELECT product_id FROM raw_products GROUP BY product_id HAVING count(*) > 1))::BIGINT AS failed_records
    UNION ALL SELECT 'unique_key', 'raw_payments', 'payment_id',
           (SELECT count(*) FROM (SELECT payment_id FROM raw_payments GROUP BY payment_id HAVING count(*) > 1))::BIGINT
    UNION ALL SELECT 'valid_date', 'raw_customers', 'created_at',
           (SELECT count(*) FROM stg_customers WHERE created_at IS NULL)::BIGINT
    UNION ALL SELECT 'valid_date', 'raw_payments', 'payment_date',
           (SELECT count(*) FROM stg_payments WHERE payment_date IS NULL)::BIGINT
    UNION ALL SELECT 'valid_boolean', 'raw_customers', 'is_active',
           (SELECT count(*) FROM stg_customers WHERE is_active IS NULL)::BIGINT
    UNION ALL SELECT 'valid_boolean', 'raw_products', 'is_active',
           (SELECT count(*) FROM stg_products WHERE is_active IS NULL)::BIGINT
    UNION ALL SELECT 'non_negative', 'raw_products', 'unit_cost',
           (SELECT count(*) FROM stg_products WHERE coalesce(unit_cost < 0, true))::BIGINT
    UNION ALL SELECT 'non_negative', 'raw_products', 'list_price',
           (SELECT count(*) FROM stg_products WHERE coalesce(list_price < 0, true))::BIGINT
    UNION ALL SELECT 'accepted_status', 'raw_orders', 'order_status',
           (SELECT count(*) FROM raw_orders WHERE order_status IS NULL OR order_status NOT IN ('Completed', 'Cancelled'))::BIGINT
    UNION ALL SELECT 'order_reference', 'raw_order_items', 'order_id',
           (SELECT count(*) FROM raw_order_items i WHERE i.order_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM orders_u o WHERE o.order_id = i.order_id))::BIGINT
)
"""

CONTRACT_UNIQUE_KEYS_SQL = "SELECT table_name, column_name, failed_records FROM contract_checks WHERE clause = 'unique_key'"
CONTRACT_VALID_DATES_SQL = "SELECT table_name, column_name, failed_records FROM contract_checks WHERE clause = 'valid_date'"
CONTRACT_VALID_BOOLEANS_SQL = "SELECT table_name, column_name, failed_records FROM contract_checks WHERE clause = 'valid_boolean'"
CONTRACT_NON_NEGATIVE_PRICES_SQL = "SELECT table_name, column_name, failed_records FROM contract_checks WHERE clause = 'non_negative'"
CONTRACT_ACCEPTED_STATUS_SQL = "SELECT table_name, column_name, failed_records FROM contract_checks WHERE clause = 'accepted_status'"
CONTRACT_ITEM_ORDER_REFERENCE_SQL = "SELECT table_name, column_name, failed_records FROM contract_checks WHERE clause = 'order_reference'"
CONTRACT_SUMMARY_SQL = """
SELECT 'required_field' AS clause, table_name, field_name AS column_name, 'Critical' AS severity,
       null_count AS failed_records FROM (""" + CONTRACT_REQUIRED_FIELDS_SQL + """)
UNION ALL SELECT clause, table_name, column_name, 'Critical', failed_records FROM contract_checks
UNION ALL SELECT m.clause, m.table_name, m.column_name, 'Critical', d.failed_records
FROM dq_summary d JOIN (VALUES
    ('duplicate_customer_id', 'unique_key', 'raw_customers', 'customer_id'),
    ('duplicate_order_id', 'unique_key', 'raw_orders', 'order_id'),
    ('duplicate_order_item_id', 'unique_key', 'raw_order_items', 'order_item_id'),
    ('invalid_order_date', 'valid_date', 'raw_orders', 'order_date'),
    ('missing_customer_reference', 'customer_reference', 'raw_orders', 'customer_id'),
    ('missing_product_reference', 'product_reference', 'raw_order_items', 'product_id'),
    ('invalid_quantity', 'positive_quantity', 'raw_order_items', 'quantity'),
    ('invalid_discount', 'discount_range', 'raw_order_items', 'discount_pct'),
    ('negative_payment_amount', 'non_negative', 'raw_payments', 'payment_amount'),
    ('payment_without_order', 'order_reference', 'raw_payments', 'order_id')
) m(rule_name, clause, table_name, column_name) ON d.rule_name = m.rule_name
"""

DUPLICATE_CONFLICTS_SQL = """
SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*)::BIGINT AS copies,
       count(DISTINCT (customer_id, customer_name, customer_segment, region, created_at, is_active))::BIGINT AS versions
FROM raw_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_products', product_id, count(*)::BIGINT,
       count(DISTINCT (product_id, product_name, category, unit_cost, list_price, is_active))::BIGINT
FROM raw_products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', order_id, count(*)::BIGINT,
       count(DISTINCT (order_id, order_date, customer_id, order_status, source_system))::BIGINT
FROM raw_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_order_items', order_item_id, count(*)::BIGINT,
       count(DISTINCT (order_item_id, order_id, product_id, quantity, unit_price, discount_pct))::BIGINT
FROM raw_order_items GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_payments', payment_id, count(*)::BIGINT,
       count(DISTINCT (payment_id, order_id, payment_date, payment_method, payment_status, payment_amount))::BIGINT
FROM raw_payments GROUP BY payment_id HAVING count(*) > 1
"""

_DATE_TEXT = r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?"
_NUMBER_TEXT = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def _date_ok(col: str) -> str:
    t = f"replace(trim({col}), '/', '-')"
    parts = [f"regexp_extract({t}, '^(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})', {i})" for i in (1, 2, 3)]
    iso = f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return f"(regexp_full_match({t}, '{_DATE_TEXT}') AND try_cast({iso} AS DATE) IS NOT NULL)"


def _double_ok(col: str) -> str:
    return f"(regexp_full_match(trim({col}), '{_NUMBER_TEXT}') OR lower(trim({col})) = 'nan')"


def _whole_ok(col: str) -> str:
    return f"({_double_ok(col)} AND try_cast(round(try_cast(trim({col}) AS DOUBLE)) AS INTEGER) IS NOT NULL)"


def _flag_ok(col: str) -> str:
    return f"(lower({col}) IN ('true', 'false'))"


# Typed columns per feed with the check that their text parses.
_TYPED = (
    ("raw_customers", "customer_id", "created_at", _date_ok),
    ("raw_customers", "customer_id", "is_active", _flag_ok),
    ("raw_products", "product_id", "unit_cost", _double_ok),
    ("raw_products", "product_id", "list_price", _double_ok),
    ("raw_products", "product_id", "is_active", _flag_ok),
    ("raw_orders", "order_id", "order_date", _date_ok),
    ("raw_order_items", "order_item_id", "quantity", _whole_ok),
    ("raw_order_items", "order_item_id", "unit_price", _double_ok),
    ("raw_order_items", "order_item_id", "discount_pct", _double_ok),
    ("raw_payments", "payment_id", "payment_date", _date_ok),
    ("raw_payments", "payment_id", "payment_amount", _double_ok),
)

UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {key} AS record_key, '{col}' AS column_name, {col} AS raw_value "
    f"FROM {table} WHERE {col} IS NOT NULL AND NOT coalesce({check(col)}, false)"
    for table, key, col, check in _TYPED
)

REVIEW_FLAG_BREAKDOWN_SQL = """
UNPIVOT (
    SELECT source_system,
           count(*) FILTER (WHERE has_customer_issue)::BIGINT AS has_customer_issue,
           count(*) FILTER (WHERE has_date_issue)::BIGINT AS has_date_issue,
           count(*) FILTER (WHERE has_missing_payment_issue)::BIGINT AS has_missing_payment_issue,
           count(*) FILTER (WHERE has_product_reference_issue)::BIGINT AS has_product_reference_issue,
           count(*) FILTER (WHERE has_item_quantity_issue)::BIGINT AS has_item_quantity_issue,
           count(*) FILTER (WHERE has_payment_mismatch_issue)::BIGINT AS has_payment_mismatch_issue
    FROM mart_orders GROUP BY source_system
) ON COLUMNS(* EXCLUDE (source_system)) INTO NAME flag VALUE orders
"""

_VALID_ITEMS = """(SELECT * FROM mart_order_items
    WHERE order_status = 'Completed' AND NOT has_product_issue AND NOT has_quantity_issue)"""

CATEGORY_REGION_MARGIN_ROLLUP_SQL = f"""
SELECT 'category_region' AS level, category, region, sum(quantity)::BIGINT AS units,
       round(sum(net_item_amount) * 100) / 100 AS net_revenue, round(sum(gross_margin) * 100) / 100 AS gross_margin
FROM {_VALID_ITEMS} GROUP BY category, region
UNION ALL
SELECT 'category', category, NULL, sum(quantity)::BIGINT, round(sum(net_item_amount) * 100) / 100,
       round(sum(gross_margin) * 100) / 100
FROM {_VALID_ITEMS} GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, sum(quantity)::BIGINT, round(sum(net_item_amount) * 100) / 100,
       round(sum(gross_margin) * 100) / 100
FROM {_VALID_ITEMS}
"""

PAYMENT_MISMATCH_DETAILS_SQL = """
SELECT order_id, source_system, order_total, captured_payment_amount,
       round((coalesce(captured_payment_amount, 0) - coalesce(order_total, 0)) * 100) / 100 AS gap
FROM mart_orders WHERE has_payment_mismatch_issue
ORDER BY abs(gap) DESC, order_id NULLS LAST
"""

CUSTOMER_REVIEW_EXPOSURE_SQL = """
SELECT customer_id, count(*) FILTER (WHERE data_quality_status = 'Review')::BIGINT AS review_orders,
       count(*)::BIGINT AS orders
FROM mart_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) FILTER (WHERE data_quality_status = 'Review') > 0
ORDER BY review_orders DESC, customer_id LIMIT 20
"""

FREQUENT_PRODUCTS_SQL = """
SELECT product_id, count(*)::BIGINT AS items, count(*) / (SELECT count(*) FROM items_u)::DOUBLE AS share
FROM items_u GROUP BY product_id
HAVING count(*) / (SELECT count(*) FROM items_u)::DOUBLE >= 0.01
"""

DAILY_QUALITY_TREND_SQL = """
SELECT order_date, source_system, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE data_quality_status = 'Review')::BIGINT AS review_orders,
       CASE WHEN count(*) FILTER (WHERE order_status = 'Completed' AND data_quality_status = 'Ready') = 0 THEN 0.0
            ELSE round(sum(order_total) FILTER (WHERE order_status = 'Completed' AND data_quality_status = 'Ready') * 100) / 100
       END AS ready_revenue
FROM mart_orders GROUP BY order_date, source_system
"""

def _date_value(col: str) -> str:
    t = f"replace(trim({col}), '/', '-')"
    parts = [f"regexp_extract({t}, '^(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})', {i})" for i in (1, 2, 3)]
    iso = f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return f"CASE WHEN regexp_full_match({t}, '{_DATE_TEXT}') THEN try_cast({iso} AS DATE) END"


LATE_ARRIVING_ORDERS_SQL = f"""
SELECT order_id, order_date, received_at, lag_hours FROM (
    SELECT order_id, d AS order_date, timezone('UTC', received_at) AS received_at,
           (epoch_us(received_at) - (d - DATE '1970-01-01')::BIGINT * 86400000000) / 3600000000.0 AS lag_hours
    FROM (SELECT *, {_date_value('order_date')} AS d FROM raw_orders)
    WHERE d IS NOT NULL
) WHERE lag_hours > 72
"""

HOURLY_FEED_ARRIVALS_SQL = """
SELECT feed, window_start, count(*)::BIGINT AS rows, count(DISTINCT feed_file)::BIGINT AS files FROM (
    SELECT 'raw_customers' AS feed, time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)) AS window_start, feed_file FROM raw_customers
    UNION ALL SELECT 'raw_products', time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)), feed_file FROM raw_products
    UNION ALL SELECT 'raw_orders', time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)), feed_file FROM raw_orders
    UNION ALL SELECT 'raw_order_items', time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)), feed_file FROM raw_order_items
    UNION ALL SELECT 'raw_payments', time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)), feed_file FROM raw_payments
) GROUP BY feed, window_start
"""

STREAMING_DAILY_PAYMENTS_SQL = """
SELECT payment_date, payment_status, count(*)::BIGINT AS payments,
       round(sum(payment_amount) * 100) / 100 AS amount
FROM stg_payments GROUP BY payment_date, payment_status
"""

LAYERED_REFRESH_SQL = """
SELECT * FROM (VALUES ('raw', 'raw_customers'), ('raw', 'raw_products'), ('raw', 'raw_orders'),
    ('raw', 'raw_order_items'), ('raw', 'raw_payments')) t(layer, table_name)
JOIN (SELECT 'raw_customers' AS table_name, count(*)::BIGINT AS row_count FROM raw_customers
      UNION ALL SELECT 'raw_products', count(*) FROM raw_products
      UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
      UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
      UNION ALL SELECT 'raw_payments', count(*) FROM raw_payments) c USING (table_name)
UNION ALL SELECT 'staging', 'stg_customers', count(*)::BIGINT FROM stg_customers
UNION ALL SELECT 'staging', 'stg_products', count(*)::BIGINT FROM stg_products
UNION ALL SELECT 'staging', 'stg_orders', count(*)::BIGINT FROM stg_orders
UNION ALL SELECT 'staging', 'stg_order_items', count(*)::BIGINT FROM stg_order_items
UNION ALL SELECT 'staging', 'stg_payments', count(*)::BIGINT FROM stg_payments
UNION ALL SELECT 'deduplicated', 'stg_customers_unique', count(*)::BIGINT FROM customers_u
UNION ALL SELECT 'deduplicated', 'stg_orders_unique', count(*)::BIGINT FROM orders_u
UNION ALL SELECT 'deduplicated', 'stg_order_items_unique', count(*)::BIGINT FROM items_u
UNION ALL SELECT 'quality', 'dq_summary', count(*)::BIGINT FROM dq_summary
UNION ALL SELECT 'mart', 'mart_order_items', count(*)::BIGINT FROM mart_order_items
UNION ALL SELECT 'mart', 'mart_orders', count(*)::BIGINT FROM mart_orders
"""

PUBLISH_READY_QUARANTINE_SQL = """
SELECT a.area, g.grain, coalesce(c.rows, 0)::BIGINT AS rows
FROM (VALUES ('ready'), ('review')) a(area) CROSS JOIN (VALUES ('orders'), ('items')) g(grain)
LEFT JOIN (
    SELECT CASE WHEN data_quality_status = 'Ready' THEN 'ready' ELSE 'review' END AS area,
           'orders' AS grain, count(*) AS rows FROM mart_orders GROUP BY 1
    UNION ALL
    SELECT coalesce(CASE WHEN m.data_quality_status = 'Ready' THEN 'ready'
                         WHEN m.data_quality_status IS NOT NULL THEN 'review' END, 'review'),
           'items', count(*)
    FROM mart_order_items i LEFT JOIN mart_orders m ON i.order_id = m.order_id GROUP BY 1
) c ON c.area = a.area AND c.grain = g.grain
"""

CSV_FEED_LOAD_SQL = """
SELECT nullif(order_id, '') AS order_id, nullif(order_date, '') AS order_date,
       nullif(customer_id, '') AS customer_id, nullif(order_status, '') AS order_status,
       nullif(source_system, '') AS source_system
FROM raw_orders
"""

CSV_EXTRACTS_SQL = """
SELECT file_name, data_rows FROM (VALUES
    (1, 'dq_summary.csv', (SELECT count(*) FROM severity_totals)),
    (2, 'failed_rules.csv', (SELECT count(*) FROM dq_summary WHERE failed_records > 0)),
    (3, 'quality_score.csv', 1),
    (4, 'orders_by_quality_status.csv', (SELECT count(*) FROM status_counts)),
    (5, 'source_system_quality.csv', (SELECT count(DISTINCT coalesce(source_system, chr(0))) FROM mart_orders)),
    (6, 'revenue_ready_orders.csv', (SELECT count(*) FROM revenue_ready)),
    (7, 'category_metrics.csv', (SELECT count(DISTINCT coalesce(category, chr(0))) FROM mart_order_items
        WHERE order_status = 'Completed' AND NOT has_product_issue AND NOT has_quantity_issue)),
    (8, 'records_requiring_review.csv', (SELECT count(*) FROM review_queue)),
    (9, 'mart_orders_preview.csv', least(50, (SELECT count(*) FROM mart_orders))),
    (10, 'mart_order_items_preview.csv', least(50, (SELECT count(*) FROM mart_order_items)))
) f(pos, file_name, data_rows)
"""


def contract_query_sql(select: str) -> str:
    """A statement over the shared layers plus the contract checks."""
    return f"WITH {LAYERS_SQL.strip()},\n{CONTRACT_CHECKS.strip()}\n{select.strip()}"


RULE_FAILING_ROWS_SQL = """
SELECT 'duplicate_customer_id' AS rule_name, 'Critical' AS severity, customer_id AS record_key
FROM stg_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_order_id', 'Critical', order_id
FROM stg_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_order_item_id', 'Critical', order_item_id
FROM stg_order_items GROUP BY order_item_id HAVING count(*) > 1
UNION ALL SELECT 'invalid_order_date', 'Critical', r.order_id
FROM raw_orders r LEFT JOIN stg_orders s ON r.order_id = s.order_id
WHERE r.order_date IS NOT NULL AND s.order_date IS NULL
UNION ALL SELECT 'missing_customer_reference', 'Critical', o.order_id FROM stg_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers_u c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'missing_product_reference', 'Critical', i.order_item_id FROM stg_order_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'invalid_quantity', 'Critical', order_item_id FROM stg_order_items
WHERE coalesce(quantity <= 0, true)
UNION ALL SELECT 'invalid_discount', 'Critical', order_item_id FROM stg_order_items
WHERE coalesce(NOT (discount_pct >= 0 AND discount_pct <= 1), true)
UNION ALL SELECT 'negative_payment_amount', 'Critical', payment_id FROM stg_payments
WHERE coalesce(payment_amount < 0, true)
UNION ALL SELECT 'payment_without_order', 'Critical', p.payment_id FROM stg_payments p
WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM orders_u o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'completed_order_without_payment', 'Critical', o.order_id FROM orders_u o
WHERE o.order_status = 'Completed'
  AND NOT EXISTS (SELECT 1 FROM stg_payments p WHERE p.order_id = o.order_id)
UNION ALL SELECT 'payment_amount_mismatch', 'Critical', o.order_id FROM orders_u o
LEFT JOIN order_totals t ON o.order_id = t.order_id
LEFT JOIN payment_summary p ON o.order_id = p.order_id
WHERE o.order_status = 'Completed'
  AND abs(coalesce(p.captured_payment_amount, 0) - coalesce(t.order_total, 0)) > 0.05
UNION ALL SELECT 'cancelled_order_with_captured_payment', 'Warning', p.payment_id
FROM orders_u o JOIN stg_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'Cancelled' AND p.payment_status = 'Captured'
UNION ALL SELECT 'inactive_customer_on_completed_order', 'Warning', o.order_id
FROM orders_u o JOIN customers_u c ON o.customer_id = c.customer_id
WHERE o.order_status = 'Completed' AND c.is_active = false
UNION ALL SELECT 'inactive_product_on_completed_order', 'Warning', i.order_item_id
FROM orders_u o JOIN items_u i ON o.order_id = i.order_id
JOIN stg_products p ON i.product_id = p.product_id
WHERE o.order_status = 'Completed' AND p.is_active = false
"""
