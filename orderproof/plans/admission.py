"""Admission of delivered files: bad files are held back whole before a publication run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderproof.functions import parse_date
from orderproof.plans import pipeline
from orderproof.plans.arrivals import row_checks
from orderproof.plans.pipeline import PipelineRun
from orderproof.sources.store import TableStore

#: The part of a file's rows that must keep the contract.
LEAST_GOOD = 0.98


def judge_files(raw_tables: dict[str, DataFrame], least_good: float = LEAST_GOOD) -> DataFrame:
    """Rows, failing rows and the verdict for every delivered file of every feed.

    A row fails if it breaks any clause by itself, once however many. Columns:
    feed, feed_file, rows, failing_rows, admitted.
    """
    frames = []
    for feed, checks in row_checks().items():
        broken = list(checks.values())
        if feed == "raw_orders":
            broken.append(parse_date("order_date").isNull())
        frames.append(
            raw_tables[feed]
            .groupBy(F.lit(feed).alias("feed"), "feed_file")
            .agg(
                F.count("*").alias("rows"),
                F.count_if(reduce(Column.__or__, broken)).alias("failing_rows"),
            )
        )
    good = F.col("rows") - F.col("failing_rows")
    # Whole per ten thousand, so that exactly the least part is enough.
    admitted = good * 10_000 >= F.col("rows") * round(least_good * 10_000)
    return reduce(DataFrame.unionByName, frames).withColumn("admitted", admitted)


def admission_run(
    spark: SparkSession, raw_tables: dict[str, DataFrame], root: str, least_good: float = LEAST_GOOD
) -> tuple[DataFrame, PipelineRun]:
    """Judge all files, store the rows of refused ones apart, and publish the others.

    Refused rows become the current tables ``refused_raw_orders`` and so on,
    unchanged. Returns the verdicts on the files and the finished run.
    """
    store = TableStore(spark, f"{root.rstrip('/')}/admission")
    verdicts = store.replace("delivered_files", judge_files(raw_tables, least_good))
    admitted = {}
    for feed, rows in raw_tables.items():
        refused = F.broadcast(
            verdicts.where((F.col("feed") == feed) & ~F.col("admitted")).select("feed_file")
        )
        store.replace(f"refused_{feed}", rows.join(refused, "feed_file", "left_semi").select(*rows.columns))
        admitted[feed] = rows.join(refused, "feed_file", "left_anti").select(*rows.columns)
    return verdicts, pipeline.publication_run(spark, admitted, f"{root.rstrip('/')}/published")
