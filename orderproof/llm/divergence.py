"""How the sources of each language differ in their words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderproof.llm.common import stored

#: Documents of a language that must have a term.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers out of this.
SCALE = 1_000_000_000
#: Counts that a task folds before it hands its stripes on; about 100 MB.
FOLDED = 300_000
#: Bytes of a text whose terms are listed at once.
PIECE = 1 << 20
#: Shares that are compared at once.
BLOCK = 1 << 20

# ASCII letters and all other characters, as bytes of UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
GAP = re.compile(rb"[^a-z\x80-\xff]")

STRIPE = "lang string, term string, counts array<struct<source: string, n: bigint>>"
VALUE = "lang string, source string, part string, item string, value long"


def term_counts(text: bytes) -> Counter[bytes]:
    """Occurrences of each term, with A to Z lower-cased."""
    text, counts, at = text.lower(), Counter(), 0
    while at < len(text):
        gap = GAP.search(text, at + PIECE)
        end = gap.end() if gap else len(text)
        counts.update(TERM.findall(text, at, end))
        at = end
    return counts


def _stripes(folded: dict[str, dict[bytes, dict[str | None, int]]]) -> pa.RecordBatch:
    stripes = [(lang, term, own) for lang, terms in folded.items() for term, own in terms.items()]
    ends = np.cumsum([0] + [len(own) for *_, own in stripes], dtype=np.int32)
    entries = pa.StructArray.from_arrays(
        [
            pa.array([source for *_, own in stripes for source in own], pa.string()),
            pa.array([n for *_, own in stripes for n in own.values()], pa.int64()),
        ],
        ["source", "n"],
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang for lang, *_ in stripes], pa.string()),
            pa.array([term for _, term, _ in stripes], pa.binary()).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(ends), entries),
        ],
        ["lang", "term", "counts"],
    )


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold whole documents into stripes: a term's occurrences in each source.

    Source null holds the number of documents that have the term. The stripes
    are handed on, and new ones begun, whenever they grow too large.
    """
    folded: dict[str, dict[bytes, dict[str | None, int]]] = {}
    size = 0
    for batch in batches:
        columns = batch["text"].cast(pa.binary()), batch["lang"], batch["source"]
        for text, lang, source in zip(*columns, strict=True):
            source = source.as_py()
            terms = folded.setdefault(lang.as_py(), {})
            for term, n in term_counts(text.as_py()).items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = {None: 1, source: n}
                    size += 2
                else:
                    stripe[None] += 1
                    if source in stripe:
                        stripe[source] += n
                    else:
                        stripe[source] = n
                        size += 1
            if size > FOLDED:
                yield _stripes(folded)
                folded, size = {}, 0
    if size:
        yield _stripes(folded)


def merged_stripes(docs: DataFrame) -> DataFrame:
    """lang, term, documents and counts (source, n) of every term of ``docs``.

    Stripes move once, by term. As their counts are then added up within each
    partition, a term that every task has costs a row for each, not its text.
    """
    stripes = docs.mapInArrow(fold, STRIPE).repartition("lang", "term")
    return (
        stripes.select("lang", "term", F.inline("counts"))
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang", "term")
        .agg(
            F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
            F.collect_list(
                F.when(F.col("source").isNotNull(), F.struct("source", "n"))
            ).alias("counts"),
        )
    )


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), exactly: a long division by thousands."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return whole + 1


def distance(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The rounded chi-squared contribution of a share against an expected one."""
    return (own - other) ** 2 // other


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """What sets the sources of each language apart.

    Null text, lang and source count as empty. Terms are runs of letters and
    non-ASCII characters; those in at least ``min_documents`` documents of a
    language are kept. A source's share of a term is smoothed by one
    occurrence, in whole billionths. Columns lang, source, part, item, value
    and rank, by falling value: part ``pair`` has every other source of the
    language with the sum of distances over all kept terms, 0 if there are
    none; part ``term`` the ``top_terms`` terms that a source has more often
    than its language. Repeated rows count as often as they occur.

    The table of sources goes to all tasks. It is as long as the square root
    of the pairs that are returned for it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lang, source = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))
    kept = stored(
        merged_stripes(docs.select(text.alias("text"), lang, source)).where(
            F.col("documents") >= min_documents
        ),
        "stripes",
    )
    seen = stored(docs.select(lang, source).distinct(), "sources")
    sizes = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = {row.lang: row.terms for row in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    totals: dict[str, dict[str, int]] = {}
    for row in seen.join(sizes, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals.setdefault(row.lang, {})[row.source] = row.n or 0

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                names = list(totals[lang])
                sizes = np.array(list(totals[lang].values())) + terms[lang]
                everything = int(sizes.sum()) - (len(names) - 1) * terms[lang]
                pairs = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                own = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, BLOCK // len(names))
                for at in range(0, own.num_rows, step):
                    rows = own.slice(at, step)
                    counts = _matrix(rows["counts"], names)
                    share, usual = shares(counts, sizes), shares(counts.sum(axis=1), everything)
                    usual = usual[:, None]
                    term, who = np.nonzero((counts > 0) & (share > usual))
                    yield _values(
                        lang,
                        pa.array(names).take(pa.array(who)),
                        "term",
                        rows["term"].take(pa.array(term)),
                        distance(share, usual)[term, who],
                    )
                    for other in range(len(names)):
                        pairs[:, other] += distance(share, share[:, [other]]).sum(axis=0)
        for lang, pairs in sums.items():
            names = pa.array(list(totals[lang]))
            one, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield _values(
                lang, names.take(pa.array(one)), "pair", names.take(pa.array(other)), pairs[one, other]
            )

    values = stored(kept.mapInArrow(compared, VALUE), "distances")
    ranked = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    none = seen.join(seen.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = (
        values.where("part = 'pair'")
        .unionByName(none.select("*", F.lit("pair").alias("part"), F.lit(0).cast("long").alias("value")))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    best = values.where("part = 'term'").withColumn("rank", ranked).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", ranked).unionByName(best)


def _matrix(counts: pa.Array, names: list[str]) -> np.ndarray:
    """A row for each stripe, a column for each source."""
    entries = counts.flatten()
    source = entries.field("source").dictionary_encode()
    place = np.array([names.index(name) for name in source.dictionary.to_pylist()], np.int64)
    out = np.zeros((len(counts), len(names)), np.int64)
    row = np.repeat(np.arange(len(counts)), pc.list_value_length(counts).to_numpy())
    out[row, place[source.indices.to_numpy()]] = entries.field("n").to_numpy()
    return out


def _values(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    fixed = (pa.repeat(pa.scalar(text, pa.string()), len(value)) for text in (lang, part))
    columns = [next(fixed), source, next(fixed), item, pa.array(value)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])
