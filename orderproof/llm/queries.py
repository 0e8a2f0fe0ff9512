"""The corpus operators over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderproof.llm import (
    digests,
    divergence,
    language,
    lines,
    mixing,
    packing,
    quality,
    shards,
    simhash,
    suffixes,
    tokens,
    urls,
    whitening,
)
from orderproof.llm.common import hot_keys, split_join, stored
from orderproof.session import work_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which the documents are read in training, sources at target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, those dropped, and the digest of what stays."""
    return lines.frequent_lines(table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the URL of each page."""
    return urls.judge_urls(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of 50 bytes that an earlier one has."""
    found = suffixes.drop_repeated_passages(table(spark, folder, "documents"))
    lost = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_bytes",
        lost.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; sizes are nearly equal, no shard is to be added."""
    return shards.shard_documents(table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the first document that it resembles."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of those with its text.

    Documents arrive in two deliveries, the newer half of the doc_ids first,
    so that the newest copy is the first that the digest index sees.
    """
    rows = stored(digests.text_digests(table(spark, folder, "documents")), "digests")
    middle, size = rows.agg(F.avg("doc_id"), F.count("*")).first()
    middle = middle or 0
    location = work_dir(spark, "digest-index")
    name = location.rpartition("/")[2].replace("-", "_")
    index = digests.DigestIndex(spark, name, location, digests.buckets_for(size))
    index.add(rows.where(F.col("doc_id") > middle))
    index.add(rows.where(F.coalesce(F.col("doc_id") <= middle, F.lit(True))))
    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    stays = index.entries().withColumnRenamed("doc_id", "keep_id").join(sizes, "digest")
    hot = hot_keys(sizes, "digest", "group_size")
    return split_join(rows, stays, "digest", hot, "doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of each piece of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(table(spark, folder, "documents"), path)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four main axes of all, with unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return tokens.count_tokens(table(spark, folder, "documents"), path)
