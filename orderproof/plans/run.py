"""One quality run over a set of feeds, as a graph of lazy DataFrames.

``QualityRun`` names every layer of the pipeline (staged, deduplicated,
totals, rule results, marts, figures) as a lazily built DataFrame. Nothing
executes until an action; each query asks for the layer it needs and Catalyst
plans only that part. The pipeline in :mod:`orderproof.plans.pipeline` stores
the layers as tables and rebuilds a run over the stored frames, which cuts the
lineage between layers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from orderproof.operators import dedup, joins, marts, metrics, rules, staging, totals
from orderproof.operators.gate import SCORE_THRESHOLD, publication_gate, publication_verdict
from orderproof.sources.feeds import Feeds


class QualityRun:
    """Lazy layers of one run over ``feeds``.

    Stored frames may be injected through ``layers`` (name -> DataFrame) to
    reuse tables written by an earlier step instead of recomputing them.
    """

    def __init__(
        self,
        feeds: Feeds,
        threshold: float = SCORE_THRESHOLD,
        layers: dict[str, DataFrame] | None = None,
    ):
        self.feeds = feeds
        self.threshold = threshold
        self._stored = dict(layers or {})

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = build()
        return self._stored[name]

    # --- raw and staged ---------------------------------------------------

    @property
    def raw_orders(self) -> DataFrame:
        return self.feeds.orders

    @cached_property
    def customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: staging.stage_customers(self.feeds.customers))

    @cached_property
    def products(self) -> DataFrame:
        return self._get("stg_products", lambda: staging.stage_products(self.feeds.products))

    @cached_property
    def orders(self) -> DataFrame:
        return self._get("stg_orders", lambda: staging.stage_orders(self.feeds.orders))

    @cached_property
    def items(self) -> DataFrame:
        return self._get("stg_order_items", lambda: staging.stage_order_items(self.feeds.items))

    @cached_property
    def payments(self) -> DataFrame:
        return self._get("stg_payments", lambda: staging.stage_payments(self.feeds.payments))

    # --- deduplicated -----------------------------------------------------

    @cached_property
    def customers_u(self) -> DataFrame:
        return self._get("stg_customers_unique", lambda: dedup.dedup_customers(self.customers))

    @cached_property
    def orders_u(self) -> DataFrame:
        return self._get("stg_orders_unique", lambda: dedup.dedup_orders(self.orders))

    @cached_property
    def items_u(self) -> DataFrame:
        return self._get("stg_order_items_unique", lambda: dedup.dedup_order_items(self.items))

    # --- hot keys ---------------------------------------------------------

    @cached_property
    def hot_customers(self) -> DataFrame:
        """Customers with more order rows than a task should read (salted in joins)."""
        return self._get("hot_customers", lambda: joins.hot_keys(self.feeds.orders, "customer_id"))

    @cached_property
    def hot_products(self) -> DataFrame:
        """Products in more item rows than a task should read (salted in joins)."""
        return self._get("hot_products", lambda: joins.hot_keys(self.feeds.items, "product_id"))

    # --- totals -----------------------------------------------------------

    @cached_property
    def order_totals(self) -> DataFrame:
        return totals.order_totals(self.items_u)

    @cached_property
    def payment_summary(self) -> DataFrame:
        return totals.payment_summary(self.payments)

    @cached_property
    def item_quality(self) -> DataFrame:
        return totals.item_quality(self.items_u, self.products, self.hot_products)

    @cached_property
    def order_item_rollup(self) -> DataFrame:
        return totals.order_item_rollup(self.items_u, self.products, self.hot_products)

    @cached_property
    def order_view(self) -> DataFrame:
        """What the order mart and seven of the rules are read from."""
        return self._get(
            "order_view",
            lambda: marts.order_view(
                self.orders_u,
                self.customers_u,
                self.order_item_rollup,
                rules.payment_rollup(self.payments),
                self.hot_customers,
            ),
        )

    def keeping(self, keep: Callable[[DataFrame], DataFrame]) -> QualityRun:
        """This run with its order view and rule results stored by ``keep``.

        For figures that read both several times.
        """
        viewed = self._stored | {"order_view": keep(self.order_view)}
        ruled = keep(QualityRun(self.feeds, self.threshold, viewed).dq_summary)
        return QualityRun(self.feeds, self.threshold, viewed | {"dq_summary": ruled})

    # --- rules ------------------------------------------------------------

    def rule(self, name: str) -> DataFrame:
        return rules.rule_result(self, rules.RULES_BY_NAME[name])

    @cached_property
    def dq_summary(self) -> DataFrame:
        return self._get("dq_summary", lambda: rules.evaluate(self))

    @cached_property
    def rule_failing_rows(self) -> DataFrame:
        return rules.failing_rows(self)

    # --- marts ------------------------------------------------------------

    @cached_property
    def mart_order_items(self) -> DataFrame:
        return self._get(
            "mart_order_items",
            lambda: marts.mart_order_items(
                self.items_u, self._orders_with_customers(), self.products, self.hot_products
            ),
        )

    def _orders_with_customers(self) -> DataFrame:
        """From the order view if that is stored, which spares a join."""
        if "order_view" in self._stored:
            return self.order_view.where("_order")
        return marts.orders_with_customers(self.orders_u, self.customers_u, self.hot_customers)

    @cached_property
    def mart_orders(self) -> DataFrame:
        return self._get("mart_orders", lambda: marts.mart_orders(self.order_view))

    # --- figures ----------------------------------------------------------

    @cached_property
    def severity_summary(self) -> DataFrame:
        return metrics.severity_summary(self.dq_summary)

    @cached_property
    def quality_score(self) -> DataFrame:
        return metrics.quality_score(self.mart_orders, self.dq_summary)

    @cached_property
    def orders_by_quality_status(self) -> DataFrame:
        return self._get("orders_by_quality_status", lambda: metrics.orders_by_quality_status(self.mart_orders))

    @cached_property
    def failed_rules(self) -> DataFrame:
        return metrics.failed_rules(self.dq_summary)

    @cached_property
    def source_system_quality(self) -> DataFrame:
        return self._get("source_system_quality", lambda: metrics.source_system_quality(self.mart_orders))

    @cached_property
    def revenue_ready_orders(self) -> DataFrame:
        return self._get("revenue_ready_orders", lambda: metrics.revenue_ready_orders(self.mart_orders))

    @cached_property
    def category_metrics(self) -> DataFrame:
        return self._get("category_metrics", lambda: metrics.category_metrics(self.mart_order_items))

    @cached_property
    def review_records_flags(self) -> DataFrame:
        return metrics.review_records_flags(self.mart_orders)

    @cached_property
    def records_requiring_review(self) -> DataFrame:
        return metrics.records_requiring_review(self.mart_orders)

    @cached_property
    def mart_orders_preview(self) -> DataFrame:
        return self._get("mart_orders_preview", lambda: metrics.mart_orders_preview(self.mart_orders))

    @cached_property
    def mart_order_items_preview(self) -> DataFrame:
        return self._get(
            "mart_order_items_preview", lambda: metrics.mart_order_items_preview(self.mart_order_items)
        )

    @cached_property
    def review_queue_head(self) -> DataFrame:
        return metrics.review_queue_head(self.records_requiring_review)

    @cached_property
    def top_revenue_source(self) -> DataFrame:
        return metrics.top_revenue_source(self.revenue_ready_orders)

    @cached_property
    def run_kpis(self) -> DataFrame:
        return metrics.run_kpis(
            self.quality_score, self.orders_by_quality_status, self.severity_summary
        )

    @cached_property
    def publication_gate(self) -> DataFrame:
        return publication_gate(self.quality_score, self.threshold)

    @cached_property
    def verdict(self) -> DataFrame:
        """Gate decision with the six headline figures."""
        return publication_verdict(self.run_kpis, self.quality_score, self.threshold)
