"""Language identification by mixtures of languages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Letter trigrams are hashed to so many features.
FEATURES = 1 << 14
#: Different texts of each language that its model is learned from, about: those
#: with the smallest hashes. All, if a language has fewer.
TRAIN_ROWS = 2_000
SMOOTHING = 0.5
TURNS = 12
#: What a further language must add to the log-likelihood, times the log of the
#: number of trigrams. Trigrams overlap, so it is more than the usual half.
PENALTY = 3.0


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """Features of the letter trigrams of a text, lower-cased; other characters count as gaps."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    keys = ((a << np.uint64(42)) ^ (b << np.uint64(21)) ^ c)[b > 0]
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64)


def fit_languages(rows: DataFrame, train_rows: int = TRAIN_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of each feature, from columns text and lang.

    Learns from about ``train_rows`` different texts of each language: one of n
    different texts gives those in the lowest ``train_rows / n`` of the range of
    hashes, however many copies each has. So no task sorts a language, and only
    chosen texts move. The table of languages is as long as the model, so it can
    be broadcast.
    """
    known = rows.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    texts = known.select("lang", "hash").distinct()
    sizes = texts.groupBy("lang").agg((F.lit(float(train_rows)) / F.count("*")).alias("part"))
    chosen = (
        known.join(F.broadcast(sizes), "lang")
        .where(F.col("hash") / F.lit(2.0**64) + F.lit(0.5) <= F.col("part"))
        .dropDuplicates(["lang", "hash"])
    )

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                own = np.bincount(trigrams(text), minlength=FEATURES)
                totals[lang] = totals.get(lang, 0) + own
        for lang, counts in totals.items():
            at = counts.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "feature": at, "n": counts[at]})

    counts = (
        chosen.select("lang", "text")
        .mapInPandas(counted, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), FEATURES), SMOOTHING)
    table[np.searchsorted(langs, counts["lang"]) if langs else [], counts["feature"]] += counts["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def proportions(features: np.ndarray, model: np.ndarray) -> np.ndarray:
    """The share of each language in a document, by expectation-maximisation.

    Starts from all languages. While leaving out the weakest one lowers the
    likelihood by less than the penalty for a language, it is left out.
    """
    grams, counts = np.unique(features, return_counts=True)
    logs = model[:, grams]
    best = logs.max(axis=0)
    likelihoods = np.exp(logs - best)
    total = counts.sum()
    penalty = PENALTY * np.log(total + 1)

    def fitted(langs: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
        own = likelihoods[langs]
        if len(langs) > 1:
            for _ in range(TURNS):
                shares = shares * (own @ (counts / (shares @ own))) / total
        return shares, float(counts @ np.log(shares @ own + 1e-300))

    langs = np.arange(len(model))
    shares, fit = fitted(langs, np.full(len(langs), 1 / len(langs)))
    while len(langs) > 1:
        rest = np.arange(len(langs)) != shares.argmin()
        start = shares[rest] + 1e-9
        fewer, fit_fewer = fitted(langs[rest], start / start.sum())
        if fit - fit_fewer > penalty:
            break
        langs, shares, fit = langs[rest], fewer, fit_fewer
    out = np.zeros(len(model))
    out[langs] = shares
    return out


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred, score and languages of each row, by its text alone.

    ``labelled`` (text, lang) is what is learned from. ``languages`` maps the
    languages found in the text to their shares; the largest is lang_pred and
    its share the score. A null text, one without letters, and any text if
    nothing was learned, is ``und`` with score 0.
    """
    langs, model = fit_languages(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                features = trigrams(text)
                if not len(features) or not langs:
                    rows.append((UNKNOWN, 0.0, {}))
                    continue
                shares = proportions(features, shared.value)
                top = int(shares.argmax())
                found = {langs[i]: float(shares[i]) for i in shares.nonzero()[0]}
                rows.append((langs[top], min(1.0, float(shares[top])), found))
            out = pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        named, "doc_id long, lang_pred string, score double, languages map<string, double>"
    )
