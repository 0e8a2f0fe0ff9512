"""Quality rules: decision lists learned from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"
)

#: Labelled documents that the rules are learned from at most: those with the smallest hashes.
TRAIN_ROWS = 20_000
#: What a rule must reach on rows it wasn't grown on: bad documents rejected over
#: those plus GOOD_WEIGHT times the good ones.
MIN_PURITY = 0.8
#: Bad documents that a rule must catch there.
MIN_CAUGHT = 3
THRESHOLDS = 32
#: Bad documents that are worth as much as one good one, when conditions are compared.
GOOD_WEIGHT = 20


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + 3 - max(end, at)
            end = at + 3
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a text; all zero for a null or empty one."""
    raw = (text or "").encode()
    words = raw.split()
    solid = raw.translate(None, WHITE)
    seen: set[bytes] = set()
    repeated = 0
    for line in raw.split(b"\n"):
        if line.strip(WHITE):
            repeated += line in seen
            seen.add(line)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words),
        len(solid.decode()),
        without(SYMBOLS),
        repeated,
        repeated_words(words),
        without(CAPITALS),
        without(b"!?"),
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of each row's whole text."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [text_counts(text) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=COUNTS, dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    columns = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        counted, columns
    )


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


#: Ratios that conditions test, each a count over a count.
RATIOS = {
    "symbols per word": ("n_symbols", "n_words"),
    "marks per word": ("n_marks", "n_words"),
    "capitals per character": ("n_capitals", "word_chars"),
    "characters per word": ("word_chars", "n_words"),
    "repeated share of words": ("n_repeat_words", "n_words"),
    "repeated lines per word": ("n_dup_lines", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    """A ratio is over a threshold, or at most it."""

    ratio: str
    over: bool
    threshold: float

    def column(self) -> Column:
        part, whole = RATIOS[self.ratio]
        value = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return value > self.threshold if self.over else value <= self.threshold

    def holds(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        value = ratios[self.ratio]
        return value > self.threshold if self.over else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, ratios: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(ratios) for c in rule), np.ones(size, bool))


def _purity(covered: np.ndarray, bad: np.ndarray) -> float:
    hits, misses = (covered & bad).sum(), (covered & ~bad).sum()
    return hits / (hits + GOOD_WEIGHT * misses)


def _grow(ratios: dict[str, np.ndarray], bad: np.ndarray, left: np.ndarray) -> Rule:
    """Add the condition of most information gain until no good document is covered."""
    rule: Rule = ()
    covered = left.copy()
    while (covered & ~bad).any() and len(rule) < len(RATIOS):
        purity = _purity(covered, bad)
        best, gain = None, 1e-9
        for name, values in ratios.items():
            points = np.unique(np.quantile(values[covered], np.linspace(0, 1, THRESHOLDS)))
            for threshold in ((points[:-1] + points[1:]) / 2).tolist():
                for over in (True, False):
                    now = covered & Condition(name, over, threshold).holds(ratios)
                    hits = (now & bad).sum()
                    if hits:
                        more = hits * np.log2(_purity(now, bad) / purity)
                        if more > gain:
                            best, gain = Condition(name, over, threshold), more
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(ratios)
    return rule


def learn_rules(counts: pd.DataFrame, bad: np.ndarray, held: np.ndarray) -> list[Rule]:
    """Sequential covering: rules that reject bad documents, best first.

    Each rule is grown on the rows outside ``held`` that no earlier rule covers,
    then pruned: of its first conditions, those stay that separate the ``held``
    rows best. Learning ends when a pruned rule is under MIN_PURITY or
    MIN_CAUGHT there. No bad rows give no rules.
    """
    ratios = {
        name: counts[part].to_numpy(float) / np.maximum(counts[whole].to_numpy(float), 1)
        for name, (part, whole) in RATIOS.items()
    }
    rules: list[Rule] = []
    open_ = np.ones(len(bad), bool)
    while (open_ & bad & ~held).any():
        grown = _grow(ratios, bad, open_ & ~held)
        scored = []
        for length in range(1, len(grown) + 1):
            covered = _covers(grown[:length], ratios, len(bad)) & open_ & held
            hits, misses = int((covered & bad).sum()), int((covered & ~bad).sum())
            scored.append((hits / max(1, hits + GOOD_WEIGHT * misses), hits, -length))
        if not scored:
            break
        purity, hits, length = max(scored)
        if hits < MIN_CAUGHT or purity < MIN_PURITY:
            break
        rules.append(grown[:-length])
        open_ &= ~_covers(rules[-1], ratios, len(bad))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality; 0 is bad), at most ``train_rows`` of them.

    A third of the rows, by hash, is held for pruning. Null labels are left out.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("labelled"), "quality")
        .orderBy(F.xxhash64("labelled"), "quality")
        .limit(train_rows)
    )
    rows = docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled")
    )
    known = chosen.withColumnRenamed("labelled", "doc_id")
    counts = with_counts(rows).join(F.broadcast(known), "doc_id").toPandas()
    counts = counts.sort_values(["doc_id", "quality"], ignore_index=True)
    held = counts["doc_id"].to_numpy() * 2654435761 % 2**32 % 3 == 0
    return learn_rules(counts, counts["quality"].to_numpy() == 0, held)


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: the number of the first rule that rejects, or null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        fits = reduce(lambda a, b: a & b, (c.column() for c in rule))
        out = F.when(fits, F.lit(number)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the COUNTS, base_failed, rule (that rejects; else null) and kept, for each row."""
    rules = fit_rules(docs, labels)
    return (
        with_counts(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("rule", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither the base rule nor a learned one rejects."""
    rules = fit_rules(docs, labels)

    @F.pandas_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    rows = docs.select(F.struct("*").alias("row"), counts("text").alias("own"))
    return (
        rows.select("row", "own.*").where(~base_failed() & verdict(rules).isNull()).select("row.*")
    )
