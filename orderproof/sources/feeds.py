"""The five order-to-payment feeds and the owner approvals table.

A feed is a raw table whose business columns are text exactly as delivered,
plus two landing columns: ``feed_file`` (the delivered file) and
``received_at`` (arrival time, UTC). Columns bind by name; extra columns drop
out and a missing business column is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Business columns of each raw feed, in delivered order.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": (
        "customer_id",
        "customer_name",
        "customer_segment",
        "region",
        "created_at",
        "is_active",
    ),
    "raw_products": (
        "product_id",
        "product_name",
        "category",
        "unit_cost",
        "list_price",
        "is_active",
    ),
    "raw_orders": ("order_id", "order_date", "customer_id", "order_status", "source_system"),
    "raw_order_items": (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
    ),
    "raw_payments": (
        "payment_id",
        "order_id",
        "payment_date",
        "payment_method",
        "payment_status",
        "payment_amount",
    ),
}

LANDING_COLUMNS: tuple[str, ...] = ("feed_file", "received_at")

APPROVALS_TABLE = "owner_approvals"


class MissingFieldError(ValueError):
    """A feed lacks a business column that staging needs."""


def bind_feed(
    df: DataFrame, feed: str, landing: bool = False, absent_as_null: bool = False
) -> DataFrame:
    """Select a feed's business columns by name, as text.

    With ``landing`` the two landing columns are kept as well. A missing
    column is an error, or all NULL with ``absent_as_null``.
    """
    wanted = list(FEED_COLUMNS[feed])
    missing = [c for c in wanted if c not in df.columns]
    if absent_as_null:
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    elif missing:
        raise MissingFieldError(f"{feed} lacks required column(s): {', '.join(missing)}")
    cols = [F.col(c).cast("string").alias(c) for c in wanted]
    if landing:
        cols += [F.col(c) for c in LANDING_COLUMNS]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """The five raw feeds of one run, business columns as text.

    Built from DataFrames, or from a loader called the first time a feed is
    used, so a job that needs one feed reads only that one.
    """

    FIELDS = ("customers", "products", "orders", "items", "payments")

    def __init__(self, customers=None, products=None, orders=None, items=None, payments=None,
                 loader=None):
        self._frames = dict(zip(self.FIELDS, (customers, products, orders, items, payments)))
        self._loader = loader

    def _frame(self, field: str) -> DataFrame:
        if self._frames[field] is None:
            self._frames[field] = self._loader(field)
        return self._frames[field]

    @property
    def customers(self) -> DataFrame:
        return self._frame("customers")

    @property
    def products(self) -> DataFrame:
        return self._frame("products")

    @property
    def orders(self) -> DataFrame:
        return self._frame("orders")

    @property
    def items(self) -> DataFrame:
        return self._frame("items")

    @property
    def payments(self) -> DataFrame:
        return self._frame("payments")

    def by_table(self) -> dict[str, DataFrame]:
        """The feeds keyed by raw table name."""
        return {table: self._frame(field) for table, field in zip(FEED_COLUMNS, self.FIELDS)}


def read_feeds(
    spark: SparkSession, data_dir: str, landing: bool = False, absent_as_null: bool = False
) -> Feeds:
    """The five raw feeds stored as Parquet tables under ``data_dir``, read on use."""
    tables = dict(zip(Feeds.FIELDS, FEED_COLUMNS))

    def load(field: str) -> DataFrame:
        name = tables[field]
        return bind_feed(read_table(spark, data_dir, name), name, landing, absent_as_null)

    return Feeds(loader=load)


def read_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the owner approvals table."""
    return read_table(spark, data_dir, APPROVALS_TABLE).select(
        "approval_id", "scope", "target", "approved_by", "approved_at"
    )
