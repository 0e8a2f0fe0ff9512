"""The publication gate and its governed variant with owner approvals.

The coded gate blocks on any critical failure or a score below the
threshold; warnings never block, and a NULL score (no orders) does not block
by itself. The governed gate follows the written data contract: critical
rules and unresolved revenue-impacting reviews block unless a data owner
approved them, and a low score always blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.operators.marts import REVIEW, issue_summary
from orderproof.operators.rules import COMPLETED, CRITICAL, RULE_NAMES

APPROVED = "Approved"
BLOCKED = "Blocked"

# A score below this blocks publication.
SCORE_THRESHOLD = 0.98

ORDER_SCOPE = "order"
RULE_SCOPE = "rule"


def _below(score: str, threshold: float):
    return F.coalesce(F.col(score) < F.lit(threshold), F.lit(False))


def publication_gate(quality: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Approved or Blocked from the quality score row, with a reason."""
    critical = F.col("critical_failures") > 0
    low = _below("quality_score", threshold)
    status = F.when(critical | low, F.lit(BLOCKED)).otherwise(F.lit(APPROVED))
    reason = (
        F.when(
            critical & low,
            F.format_string(
                "Blocked: %d critical rule failure(s) and quality score %.4f below %.2f",
                F.col("critical_failures"),
                F.col("quality_score"),
                F.lit(threshold),
            ),
        )
        .when(
            critical,
            F.format_string(
                "Blocked: %d critical rule failure(s)", F.col("critical_failures")
            ),
        )
        .when(
            low,
            F.format_string(
                "Blocked: quality score %.4f below %.2f",
                F.col("quality_score"),
                F.lit(threshold),
            ),
        )
        .when(F.col("quality_score").isNull(), F.lit("Approved: no orders and no critical failures"))
        .otherwise(
            F.format_string(
                "Approved: no critical failures and quality score %.4f at or above %.2f",
                F.col("quality_score"),
                F.lit(threshold),
            )
        )
    )
    return quality.select(status.alias("publication_status"), reason.alias("publication_reason"))


def publication_verdict(
    kpis: DataFrame, quality: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """The gate's decision next to the six headline figures, one row."""
    return publication_gate(quality, threshold).crossJoin(kpis)


def counting_approvals(approvals: DataFrame, scope: str) -> DataFrame:
    """Distinct targets of signed approvals of one scope (exact text)."""
    return (
        approvals.where(F.col("approved_by").isNotNull() & (F.col("scope") == F.lit(scope)))
        .select("target")
        .distinct()
    )


def blocking_rules(dq_summary: DataFrame, approvals: DataFrame) -> DataFrame:
    """Failed critical rules that no owner approved."""
    approved = counting_approvals(approvals, RULE_SCOPE).withColumnRenamed("target", "rule_name")
    return dq_summary.where(
        (F.col("severity") == F.lit(CRITICAL)) & (F.col("failed_records") > 0)
    ).join(approved, "rule_name", "left_anti")


def unresolved_reviews(mart_orders: DataFrame, approvals: DataFrame) -> DataFrame:
    """Completed Review orders whose order ID no owner approved."""
    approved = counting_approvals(approvals, ORDER_SCOPE).withColumnRenamed("target", "order_id")
    return mart_orders.where(
        (F.col("order_status") == F.lit(COMPLETED))
        & (F.col("data_quality_status") == F.lit(REVIEW))
    ).join(approved, "order_id", "left_anti")


def unresolved_review_orders(mart_orders: DataFrame, approvals: DataFrame) -> DataFrame:
    """The worklist that keeps the governed gate blocked, by order ID."""
    return (
        unresolved_reviews(mart_orders, approvals)
        .select(
            "order_id",
            "source_system",
            "order_total",
            "captured_payment_amount",
            issue_summary().alias("issue_summary"),
        )
        .orderBy(F.col("order_id").asc_nulls_last())
    )


def governed_gate(
    dq_summary: DataFrame,
    mart_orders: DataFrame,
    quality: DataFrame,
    approvals: DataFrame,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Verdict by the data contract, counting approvals by data owners."""
    rules = blocking_rules(dq_summary, approvals).agg(F.count(F.lit(1)).alias("blocking_rules"))
    reviews = unresolved_reviews(mart_orders, approvals).agg(
        F.count(F.lit(1)).alias("unresolved_reviews")
    )
    joined = rules.crossJoin(reviews).crossJoin(quality.select("quality_score"))
    by_rules = F.col("blocking_rules") > 0
    by_reviews = F.col("unresolved_reviews") > 0
    low = _below("quality_score", threshold)
    status = F.when(by_rules | by_reviews | low, F.lit(BLOCKED)).otherwise(F.lit(APPROVED))
    parts = F.concat_ws(
        "; ",
        F.when(by_rules, F.format_string("%d unapproved critical rule(s)", F.col("blocking_rules"))),
        F.when(
            by_reviews,
            F.format_string("%d unapproved completed Review order(s)", F.col("unresolved_reviews")),
        ),
        F.when(low, F.format_string("quality score below %.2f", F.lit(threshold))),
    )
    reason = F.when(
        by_rules | by_reviews | low, F.concat(F.lit("Blocked: "), parts)
    ).otherwise(F.lit("Approved: every blocking condition is resolved or approved"))
    return joined.select(
        status.alias("publication_status"),
        "blocking_rules",
        "unresolved_reviews",
        "quality_score",
        reason.alias("publication_reason"),
    )


def unmatched_approvals(approvals: DataFrame, mart_orders: DataFrame) -> DataFrame:
    """Approvals that cannot take effect, with the first reason that applies."""
    spark = approvals.sparkSession
    rule_names = spark.createDataFrame([(n,) for n in RULE_NAMES], "rule_target string").withColumn(
        "_known_rule", F.lit(True)
    )
    # Approvals are few while the mart is large: resolve the distinct order
    # targets against the mart with an inner join, which can broadcast the
    # small target side, then look the result up per approval.
    order_targets = (
        approvals.where(F.col("scope") == F.lit(ORDER_SCOPE))
        .select(F.col("target").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    known_orders = (
        mart_orders.select("order_id")
        .join(order_targets, "order_id")
        .select(F.col("order_id").alias("order_target"), F.lit(True).alias("_known_order"))
    )
    scope = F.col("scope")
    checked = approvals.join(
        F.broadcast(rule_names),
        (scope == F.lit(RULE_SCOPE)) & (F.col("target") == F.col("rule_target")),
        "left",
    ).join(
        known_orders,
        (scope == F.lit(ORDER_SCOPE)) & (F.col("target") == F.col("order_target")),
        "left",
    )
    reason = (
        F.when(F.col("approved_by").isNull(), F.lit("unsigned"))
        .when(not_scope(), F.lit("unknown_scope"))
        .when((scope == F.lit(RULE_SCOPE)) & F.col("_known_rule").isNull(), F.lit("unknown_rule"))
        .when(
            (scope == F.lit(ORDER_SCOPE)) & F.col("_known_order").isNull(), F.lit("unknown_order")
        )
    )
    return (
        checked.select("approval_id", "scope", "target", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def not_scope():
    return ~F.coalesce(F.col("scope").isin(ORDER_SCOPE, RULE_SCOPE), F.lit(False))
