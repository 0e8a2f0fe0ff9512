"""The corpus pipeline over small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from corpus_rows import SCHEMA, documents
from pyspark.sql import functions as F


def test_each_stage_keeps_the_columns(spark, tmp_path):
    docs = spark.createDataFrame(documents(n=200), SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")]
        counts.append(docs.count())
    start, good, lines, near, mixed = counts
    assert start > good == lines > near and mixed >= near
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("piece = 0").count() == mixed
