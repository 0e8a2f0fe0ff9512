"""The stored, restartable end-to-end run.

Layers are built in order (raw, staging, deduplicated, quality, mart), each
from the stored tables of the previous one, and committed as a unit through
:class:`orderproof.sources.store.TableStore`. Reading each layer back from
storage cuts the lineage, so a lost executor recomputes at most one layer,
and the commit log lets a stopped run resume: a run is identified by a
fingerprint of its input files, and layers that run already committed are
reused instead of rebuilt.

After the marts, the run writes the ten CSV extracts and the JSON report and
returns the verdict. Every output is written even when the verdict is
Blocked.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderproof import __version__
from orderproof.operators import metrics
from orderproof.operators.gate import SCORE_THRESHOLD
from orderproof.operators.marts import MART_ORDER_ITEMS_COLUMNS, MART_ORDERS_COLUMNS, READY
from orderproof.operators.staging import STAGED_NAMES, STAGERS
from orderproof.plans.run import QualityRun
from orderproof.session import shared_dir
from orderproof.sources.extracts import read_csv, sorted_list, write_csv
from orderproof.sources.feeds import FEED_COLUMNS, Feeds, bind_feed, read_table
from orderproof.sources.store import HadoopFiles, Layer, TableStore, run_concurrently

LAYERS: tuple[Layer, ...] = (
    Layer("raw", tuple(FEED_COLUMNS)),
    Layer("staging", tuple(STAGED_NAMES.values())),
    Layer("deduplicated", ("stg_customers_unique", "stg_orders_unique", "stg_order_items_unique")),
    Layer("quality", ("dq_summary",)),
    Layer("mart", ("mart_order_items", "mart_orders")),
)
LAYER_NAMES = tuple(layer.name for layer in LAYERS)

# Figures by group that extracts, report and verdict share; each is computed once.
SHARED_FIGURES = (
    "orders_by_quality_status",
    "source_system_quality",
    "revenue_ready_orders",
    "category_metrics",
)

# Extract files of a run and the figure each holds, in writing order.
EXTRACTS: tuple[tuple[str, str], ...] = (
    ("dq_summary.csv", "severity_summary"),
    ("failed_rules.csv", "failed_rules"),
    ("quality_score.csv", "quality_score"),
    ("orders_by_quality_status.csv", "orders_by_quality_status"),
    ("source_system_quality.csv", "source_system_quality"),
    ("revenue_ready_orders.csv", "revenue_ready_orders"),
    ("category_metrics.csv", "category_metrics"),
    ("records_requiring_review.csv", "records_requiring_review"),
    ("mart_orders_preview.csv", "mart_orders_preview"),
    ("mart_order_items_preview.csv", "mart_order_items_preview"),
)


def default_root(spark: SparkSession) -> str:
    """Stable store location for runs of this session's cluster."""
    return f"{shared_dir(spark)}/orderproof/runs"


def single_tables(spark: SparkSession) -> TableStore:
    """The current tables of jobs that store one result, apart from those of whole runs."""
    return TableStore(spark, f"{shared_dir(spark)}/orderproof/tables")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five feeds as delivered, landing columns included."""
    return {
        name: bind_feed(read_table(spark, data_dir, name), name, landing=True)
        for name in FEED_COLUMNS
    }


def input_fingerprint(spark: SparkSession, frames: dict[str, DataFrame], threshold: float) -> str:
    """Identify a run by its input files and plans; each input folder is listed once."""
    files = HadoopFiles(spark)
    digest = hashlib.sha256(f"{__version__}|{threshold}".encode())
    for name in sorted(frames):
        for folder in sorted({path.rpartition("/")[0] for path in frames[name].inputFiles()}):
            digest.update(f"{name}|{files.describe_folder(folder)}".encode())
        # The plan tells apart runs over different rows of the same files.
        plan = frames[name]._jdf.queryExecution().optimizedPlan().toString()
        digest.update(re.sub(r"#\d+L?", "", plan).encode())
    return digest.hexdigest()[:20]


@dataclass
class PipelineRun:
    """A completed (or partly completed) stored run."""

    run_id: str
    store: TableStore
    tables: dict[str, DataFrame]
    run: QualityRun | None

    def layer_counts(self) -> DataFrame:
        """Row count of every stored table, one row each, in layer order."""
        spark = self.store.spark
        rows = []
        for layer in LAYERS:
            for table in layer.tables:
                if table in self.tables:
                    rows.append(
                        self.tables[table].select(
                            F.lit(layer.name).alias("layer"),
                            F.lit(table).alias("table_name"),
                        ).groupBy("layer", "table_name").count()
                    )
        if not rows:
            return spark.createDataFrame([], "layer string, table_name string, row_count bigint")
        out = rows[0]
        for frame in rows[1:]:
            out = out.unionByName(frame)
        return out.select("layer", "table_name", F.col("count").cast("bigint").alias("row_count"))


def build_layers(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    store: TableStore,
    run_id: str,
    threshold: float = SCORE_THRESHOLD,
    until: str | None = None,
) -> PipelineRun:
    """Build and commit the layers in order, reusing those ``run_id`` committed.

    ``until`` stops after the named layer (a partial refresh).
    """
    stop = LAYER_NAMES.index(until) if until else len(LAYERS) - 1
    tables: dict[str, DataFrame] = {}

    def done(layer: str) -> bool:
        return LAYER_NAMES.index(layer) >= stop

    tables.update(store.write_layer(run_id, "raw", raw_tables))
    feeds = Feeds(*[bind_feed(tables[name], name) for name in FEED_COLUMNS])
    if done("raw"):
        return PipelineRun(run_id, store, tables, None)

    staged = {STAGED_NAMES[n]: STAGERS[n](getattr(feeds, f)) for n, f in _FEED_FIELDS}
    tables.update(store.write_layer(run_id, "staging", staged))
    run = QualityRun(feeds, threshold, layers=tables)
    if done("staging"):
        return PipelineRun(run_id, store, tables, run)

    survivors = {
        "stg_customers_unique": run.customers_u,
        "stg_orders_unique": run.orders_u,
        "stg_order_items_unique": run.items_u,
    }
    tables.update(store.write_layer(run_id, "deduplicated", survivors))
    run = QualityRun(feeds, threshold, layers=tables)
    if done("deduplicated"):
        return PipelineRun(run_id, store, tables, run)

    # Keys to spread are counted once for all joins.
    hot = {"hot_customers": run.hot_customers, "hot_products": run.hot_products}
    view = store.write_layer(run_id, "hot_keys", hot)
    # The rules and the order mart share one view of the orders.
    run = QualityRun(feeds, threshold, layers=tables | view)
    view |= store.write_layer(run_id, "order_view", {"order_view": run.order_view})
    run = QualityRun(feeds, threshold, layers=tables | view)
    tables.update(store.write_layer(run_id, "quality", {"dq_summary": run.dq_summary}))
    run = QualityRun(feeds, threshold, layers=tables | view)
    if done("quality"):
        return PipelineRun(run_id, store, tables, run)

    marts = {"mart_order_items": run.mart_order_items, "mart_orders": run.mart_orders}
    tables.update(store.write_layer(run_id, "mart", marts))
    run = QualityRun(feeds, threshold, layers=tables)
    # One file each, which keeps the order of the rows.
    figures = {name: getattr(run, name).coalesce(1) for name in SHARED_FIGURES}
    shared = store.write_layer(run_id, "figures", figures) | {
        "mart_orders_preview": metrics.mart_orders_preview(
            metrics.rows_of_first_keys(tables["mart_orders"], "order_id")
        ),
        "mart_order_items_preview": metrics.mart_order_items_preview(
            metrics.rows_of_first_keys(tables["mart_order_items"], "order_item_id")
        ),
    }
    run = QualityRun(feeds, threshold, layers=tables | shared)
    return PipelineRun(run_id, store, tables, run)


_FEED_FIELDS = tuple(
    zip(FEED_COLUMNS, ("customers", "products", "orders", "items", "payments"))
)


def write_extracts(pipeline: PipelineRun) -> dict[str, str]:
    """Write the ten CSV extracts of a run and commit them together."""
    store, run_id = pipeline.store, pipeline.run_id
    committed = store.committed(run_id, "extracts")
    if committed is not None:
        return committed
    paths = {
        file_name: f"{store.root}/extracts/{run_id}-{store.attempt}/{file_name}"
        for file_name, _ in EXTRACTS
    }
    run_concurrently(
        {
            file_name: (lambda f=figure, p=paths[file_name]: write_csv(getattr(pipeline.run, f), p))
            for file_name, figure in EXTRACTS
        }
    )
    try:
        store.commit(run_id, "extracts", paths)
    except FileExistsError:
        paths = store.committed(run_id, "extracts")
    return paths


def extract_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Data rows of each written extract, read back from the files."""
    frames = [
        read_csv(spark, path).select(F.lit(name).alias("file_name")).groupBy("file_name").count()
        for name, path in paths.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    names = spark.createDataFrame([(n,) for n, _ in EXTRACTS], "file_name string")
    return names.join(out, "file_name", "left").select(
        "file_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("data_rows")
    )


# Short lists embedded in the run report.
EMBEDDED_LISTS = ("failed_rules", "review_queue_head")

# Complete lists that lie beside the report: (list, figure, key field, figure field).
REPORT_LISTS = (
    ("failed_rules", "failed_rules", "rule_name", "failed_records"),
    ("source_quality", "source_system_quality", "source_system", "ready_rate"),
    ("revenue_ready", "revenue_ready_orders", "source_system", "order_total"),
    ("review_records", "records_requiring_review", "order_id", "order_total"),
    ("category_metrics", "category_metrics", "category", "net_revenue"),
)

_REPORT_ORDER = {
    "failed_rules": lambda: [
        F.when(F.col("severity") == "Critical", 0).when(F.col("severity") == "Warning", 1).otherwise(2),
        F.col("failed_records").desc(),
        F.col("rule_name").asc_nulls_last(),
    ],
    "review_queue_head": lambda: [F.col("order_id").asc_nulls_last()],
}


def run_report(run: QualityRun) -> DataFrame:
    """One row: verdict, six headline figures, the failed rules and the first reviews.

    :func:`write_report` puts the complete lists, which grow with the data,
    beside the document.
    """
    report = run.verdict.select(
        "publication_status",
        "publication_reason",
        F.struct(
            "raw_orders",
            "ready_orders",
            "review_orders",
            "critical_failures",
            "warning_failures",
            "quality_score",
        ).alias("kpis"),
    )
    for name in EMBEDDED_LISTS:
        listed = sorted_list(nan_as_null(getattr(run, name)), _REPORT_ORDER[name](), name)
        report = report.crossJoin(listed)
    return report


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN in double columns by NULL, which JSON can carry as ``null``."""
    return df.select(
        *[
            F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def finite_or_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in double columns by NULL."""
    return df.select(
        *[
            F.when(F.abs(f.name) < float("inf"), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_report(pipeline: PipelineRun) -> str:
    """Write the run report as one JSON document and commit it.

    Each complete list is a folder of JSON lines beside the document, whose
    field ``lists`` names the folder and the number of entries.
    """
    store, run_id = pipeline.store, pipeline.run_id
    committed = store.committed(run_id, "report")
    if committed is not None:
        return committed["run_report"]
    root = f"{store.root}/report/{run_id}-{store.attempt}"

    def write_list(name: str, own: DataFrame) -> int:
        own.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{root}/{name}")
        return store.spark.read.schema(own.schema).json(f"{root}/{name}").count()

    entries = run_concurrently(
        {
            name: partial(write_list, name, finite_or_null(getattr(pipeline.run, figure)))
            for name, figure, *_ in REPORT_LISTS
        }
    )
    lists = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(f"{root}/{name}").alias("path"),
                F.lit(count).alias("entries"),
            )
            for name, count in entries.items()
        ]
    )
    path = f"{root}/document"
    run_report(pipeline.run).withColumn("lists", lists).coalesce(1).write.mode(
        "errorifexists"
    ).option("ignoreNullFields", "false").json(path)
    try:
        store.commit(run_id, "report", {"run_report": path})
    except FileExistsError:
        path = store.committed(run_id, "report")["run_report"]
    return path


def report_entries(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of the lists of a written report: list_name, entry_key and figure."""
    document = spark.read.json(path).first()
    folders = {entry["name"]: entry["path"] for entry in document["lists"]}
    frames = [
        spark.read.schema(f"{key} string, {figure} double")
        .json(folders[name])
        .select(
            F.lit(name).alias("list_name"),
            F.col(key).alias("entry_key"),
            F.col(figure).alias("figure"),
        )
        for name, _, key, figure in REPORT_LISTS
    ]
    return reduce(DataFrame.unionByName, frames)


def publication_run(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    root: str | None = None,
    threshold: float = SCORE_THRESHOLD,
    until: str | None = None,
) -> PipelineRun:
    """Run the whole publication pipeline, write every output and make it current.

    Tables, extracts and the report of a run become the current ones together;
    ``store.current_path("failed_rules.csv")`` finds the latest extract.

    A run that stopped is resumed by the next one over the same input; after a
    finished one, everything is built anew.
    """
    store = TableStore(spark, root or default_root(spark))
    run_id = input_fingerprint(spark, raw_tables, threshold)
    finished = store.files.list_names(f"{store.root}/_finished/{run_id}")
    done = f"{store.root}/_finished/{run_id}/{len(finished):06d}"
    run_id = f"{run_id}-{len(finished)}"
    pipeline = build_layers(spark, raw_tables, store, run_id, threshold, until)
    if until is None or until == LAYER_NAMES[-1]:
        write_extracts(pipeline)
        write_report(pipeline)
        store.publish(
            {
                name: path
                for layer in (*LAYER_NAMES, "extracts", "report")
                for name, path in store.committed(run_id, layer).items()
            }
        )
        with suppress(FileExistsError):
            store.files.write_text_once(done, run_id)
    return pipeline


def verdict_row(pipeline: PipelineRun) -> DataFrame:
    """The run's verdict with its six headline figures."""
    return pipeline.run.verdict


def publish_areas(
    mart_orders: DataFrame, mart_order_items: DataFrame, store: TableStore | str
) -> dict[str, str]:
    """Write Ready and Review rows of both marts to separate areas.

    Orders go by their status; items follow their order, and items whose
    order is NULL or unknown go to review. Each grain is written once,
    partitioned by area, so readers of the published area prune the review
    partition (and vice versa). Both replace the current tables
    ``published_orders`` and ``published_items`` of ``store``, a store or its
    folder, at once.
    """
    if isinstance(store, str):
        store = TableStore(mart_orders.sparkSession, store)
    version = uuid.uuid4().hex[:12]
    orders_path = f"{store.root}/published_orders/{version}"
    items_path = f"{store.root}/published_items/{version}"
    area = F.when(F.col("data_quality_status") == F.lit(READY), F.lit("ready")).otherwise(
        F.lit("review")
    )
    mart_orders.select(*MART_ORDERS_COLUMNS, area.alias("area")).write.mode(
        "errorifexists"
    ).option("compression", "zstd").partitionBy("area").parquet(orders_path)
    stored_orders = mart_orders.sparkSession.read.parquet(orders_path)
    order_area = stored_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("area").alias("_order_area")
    )
    items = mart_order_items.join(order_area, "order_id", "left").select(
        *MART_ORDER_ITEMS_COLUMNS,
        F.coalesce(F.col("_order_area"), F.lit("review")).alias("area"),
    )
    items.write.mode("errorifexists").option("compression", "zstd").partitionBy("area").parquet(items_path)
    store.publish(
        {"published_orders": orders_path, "published_items": items_path}, keep_others=True
    )
    return {"orders": orders_path, "items": items_path}


def area_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows written per area and grain; an empty area counts 0."""
    counted = None
    for grain, path in paths.items():
        frame = spark.read.parquet(path).groupBy("area").count().withColumn("grain", F.lit(grain))
        counted = frame if counted is None else counted.unionByName(frame)
    skeleton = spark.createDataFrame(
        [(a, g) for a in ("ready", "review") for g in ("orders", "items")],
        "area string, grain string",
    )
    return skeleton.join(counted, ["area", "grain"], "left").select(
        "area", "grain", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows")
    )
