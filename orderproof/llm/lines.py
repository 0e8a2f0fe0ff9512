"""Line deduplication: drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.llm.common import (
    WHITE_SPACE,
    ascii_lower,
    hot_keys,
    split_join,
    stored,
    with_text,
)

MIN_DOCUMENTS = 10


def frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1
) -> DataFrame:
    """``docs`` as ``row`` with ``lines``, ``dropped`` and ``kept_text``.

    A text splits at line feeds; null and empty texts have one empty line. A
    line's key is the line without ASCII white space at its ends, A to Z
    lower-cased. Keys of at least ``min_chars`` characters that occur in at
    least ``min_documents`` documents lose all their lines. Each row of
    ``docs`` counts as one document, repeated rows included. Columns:
    row (all columns of the input), n_lines, n_dropped, kept_text.

    Equal texts have equal lines, so lines are exploded once for each
    distinct text, as 16-byte hashes; a line then counts the text's copies.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = lambda line: ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
    hashed = docs.select(
        F.unhex(F.md5(text)).alias("digest"),
        F.transform(
            F.split(text, "\n"),
            lambda line: F.when(F.length(key(line)) >= min_chars, F.unhex(F.md5(key(line)))),
        ).alias("hashes"),
    )
    texts = stored(
        hashed.groupBy("digest").agg(
            F.any_value("hashes").alias("hashes"), F.count("*").alias("copies")
        ),
        "lines",
    )
    counts = (
        texts.select("copies", F.explode(F.array_distinct("hashes")).alias("line"))
        .where("line is not null")
        .groupBy("line")
        .agg(F.sum("copies").alias("documents"), F.count("*").alias("n_texts"))
        .where(F.col("documents") >= min_documents)
    )
    lines = texts.select("digest", F.posexplode("hashes").alias("position", "line"))
    dropped = (
        split_join(
            lines.where("line is not null"),
            counts.select("line"),
            "line",
            hot_keys(counts, "line", "n_texts"),
            "digest",
            "inner",
        )
        .groupBy("digest")
        .agg(F.collect_list("position").alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text)).alias("digest"))
    joined = split_join(
        rows, dropped, "digest", hot_keys(texts, "digest", "copies"), "row.doc_id"
    )
    whole = F.coalesce(F.col("row.text"), F.lit(""))
    split = F.split(whole, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped"))
    # The outer transform names the split lines, so that they are split once.
    rest = F.transform(
        F.array(split), lambda own: F.array_join(F.transform(kept, lambda i: own[i]), "\n")
    )[0]
    return joined.select(
        "row",
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), whole).otherwise(rest).alias("kept_text"),
    )


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the frequent lines gone from ``text``; every document stays.

    A null text stays null, unless its one empty line is dropped.
    """
    found = frequent_lines(docs, min_documents)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    return found.select(*with_text(docs, text))
