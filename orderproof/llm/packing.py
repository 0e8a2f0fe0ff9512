"""Best-fit packing of documents into training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderproof.llm.common import stored

#: ASCII punctuation but the apostrophe, which may belong to the letters after it.
MARKS = """!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""

CAPACITY = 2048
END_ID = 0
#: Pieces that are packed together on average.
COHORT = 4096
ISLANDS = 3
#: Times that the islands evolve; their best packings migrate in between.
ROUNDS = 2
CHILDREN = 40
POPULATION = 6
#: The part of the well-filled sequences that a child gets whole, and that of the
#: emptiest ones whose pieces find other places.
INJECTED = 0.1
DISSOLVED = 0.05
#: Distinct words whose ids a worker remembers.
REMEMBERED = 500_000
#: Bytes of text that are tokenized at once, and those of one document.
SLICE_BYTES = 8 << 20
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


class WordTokenizer:
    """A tokenizer that looks up each distinct word once.

    For tokenizers that ignore case and never join characters across white
    space, nor letters with the punctuation after them: a text's ids are then
    those of its words in turn.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _add(self, found: dict[str, list[int]]) -> None:
        at = len(self.codes)
        self.codes.update(zip(found, range(at, at + len(found)), strict=True))
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in found.values()], dtype=np.int64)
        self.ends = np.concatenate((self.ends, ends))
        ids = np.fromiter(chain.from_iterable(found.values()), np.uint32)
        self.ids = np.concatenate((self.ids, ids))

    def _encode(self, parts: list[str]) -> dict[str, list[int]]:
        """Plain words go to the model; the others through the whole tokenizer, many at once."""
        found, rest = {}, []
        for part in parts:
            if part.isascii() and part.isalpha():
                found[part] = [token.id for token in self.model.tokenize(part)]
            else:
                rest.append(part)
        for at in range(0, len(rest), 1000):
            own = rest[at : at + 1000]
            joined = self.tokenizer.encode(" ".join(own), add_special_tokens=False)
            starts = np.cumsum([0] + [len(part) + 1 for part in own])
            first = np.array(joined.offsets, np.int64).reshape(-1, 2)[:, 0]
            cuts, ids = np.searchsorted(first, starts).tolist(), joined.ids
            found |= {p: ids[a:b] for p, a, b in zip(own, cuts, cuts[1:], strict=False)}
        return found

    def _learn(self, words: list[str]) -> None:
        parts: dict[str, None] = {}
        ended = []
        for word in words:
            stem = word.rstrip(MARKS)
            if stem != word and stem[-1:].isascii() and stem[-1:].isalpha() and "<|" not in word:
                ended.append((word, stem, word[len(stem) :]))
                parts[stem] = parts[word[len(stem) :]] = None
            else:
                parts[word] = None
        self._add(self._encode([part for part in parts if part not in self.codes]))
        own = lambda part: self.ids[self.ends[c := self.codes[part]] : self.ends[c + 1]].tolist()
        self._add({word: own(stem) + own(end) for word, stem, end in ended})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where each text's begin and end."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.codes) > REMEMBERED:
            self.clear()
        if new := [word for word in distinct if word not in self.codes]:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))
        codes = codes[coded.indices.to_numpy()]
        starts, sizes = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate(([0], np.cumsum(counts)))]


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker."""
    return WordTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each row's token ids, with a closing END_ID.

    Documents of over ``capacity`` ids are cut into pieces of that length; the
    last may be shorter. Columns: doc_id, piece, start, length, ids_crc32 (of
    the ids as little-endian unsigned 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for at in slices(batch["text"]):
                own = batch.slice(*at)
                ids, ends = tokenizer.encode(own["text"])
                rows = []
                for row, (low, high) in enumerate(zip(ends, ends[1:], strict=False)):
                    whole = np.append(ids[low:high], END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), capacity)):
                        part = whole[start : start + capacity]
                        rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, *columns = map(pa.array, zip(*rows, strict=True))
                columns = [own["doc_id"].take(row), columns[0].cast("int32"), *columns[1:]]
                yield pa.RecordBatch.from_arrays(columns, PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Offsets and lengths of runs of texts of about SLICE_BYTES together."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for low, high in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield int(low), int(high - low)


def best_fit(
    lengths: np.ndarray,
    bins: np.ndarray,
    items: np.ndarray,
    capacity: int,
    priority: np.ndarray | None = None,
) -> np.ndarray:
    """``bins`` with each of ``items`` put, longest first, where it leaves the least room.

    ``bins`` holds each piece's bin, -1 for none. ``priority`` gives another
    order, largest first. Rooms are a bit set, so the tightest bin is found in
    one step.
    """
    priority = lengths if priority is None else priority
    placed = bins >= 0
    fill = np.bincount(bins[placed], lengths[placed]).astype(np.int64) if placed.any() else []
    rooms: dict[int, list[int]] = {}
    bits, number = 0, len(fill)
    for at, used in enumerate(fill):
        room = capacity - int(used)
        if 0 < room < capacity:
            rooms.setdefault(room, []).append(at)
            bits |= 1 << room
    out = bins.copy()
    order = items[np.argsort(-priority[items], kind="stable")]
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = bits >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                bits ^= 1 << room
        else:
            room, at, number = capacity, number, number + 1
        out[item] = at
        if room > length:
            rooms.setdefault(room - length, []).append(at)
            bits |= 1 << (room - length)
    return np.unique(out, return_inverse=True)[1]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; of as many, fuller full ones."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill), float((fill**2).sum())


def cross(
    lengths: np.ndarray, one: np.ndarray, other: np.ndarray, rng: np.random.Generator, capacity: int
) -> np.ndarray:
    """A child: some well-filled bins of ``one``, whole, injected into ``other``.

    Full bins are chosen if there are any, else the fuller half. Bins of
    ``other`` that hold an injected piece dissolve, so that no piece is there
    twice, and so do its emptiest ones; their other pieces are displaced and
    best-fitted anew.
    """
    fill = np.bincount(one, lengths)
    full = np.flatnonzero(fill == capacity)
    if not len(full):
        full = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    chosen = rng.choice(full, max(1, int(len(full) * INJECTED)), replace=False)
    injected = np.isin(one, chosen)
    emptiest = np.argsort(np.bincount(other, lengths), kind="stable")
    emptiest = emptiest[: max(1, int(len(emptiest) * DISSOLVED))]
    broken = np.isin(other, np.union1d(other[injected], emptiest))
    child = np.where(broken, -1, other)
    child[injected] = one[injected] + other.max() + 1
    displaced = np.flatnonzero(broken & ~injected)
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    return best_fit(lengths, child, displaced, capacity)


def evolve(
    lengths: np.ndarray, packings: list[np.ndarray], seed: int, capacity: int
) -> list[np.ndarray]:
    """Some generations of an island; its packings, best first.

    An empty population starts with the best fit of all pieces by length, and
    others in more and more random order: these are worse as a whole, but fill
    some bins exactly, which children then collect. It ends at the least
    possible number of bins.
    """
    rng = np.random.default_rng(seed)
    everything, none = np.arange(len(lengths)), np.full(len(lengths), -1)
    least = -(-int(lengths.sum()) // capacity)
    packings = list(packings) or [best_fit(lengths, none, everything, capacity)]
    rank = lambda packing: fitness(lengths, packing, capacity)
    packings.sort(key=rank, reverse=True)
    while len(packings) < POPULATION and packings[0].max() + 1 > least:
        spread = rng.normal(0, len(packings) / POPULATION, len(lengths))
        order = lengths * np.exp(spread)
        packings.append(best_fit(lengths, none, everything, capacity, order))
    for _ in range(CHILDREN):
        packings.sort(key=rank, reverse=True)
        if packings[0].max() + 1 <= least:
            break
        one, other = rng.choice(len(packings), 2, replace=False)
        packings[POPULATION - 1 :] = [
            cross(lengths, packings[one], packings[other], rng, capacity)
        ]
    return sorted(packings, key=rank, reverse=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in sequences of ``capacity`` ids.

    Full pieces are sequences of their own. The others are dealt by hash into
    cohorts of about COHORT pieces, so that no task sees more, however large
    the corpus. Each cohort evolves on ISLANDS islands; after each round the
    best packing of an island migrates to the next. Null and empty texts are a
    single END_ID; no rows give none. Repeated rows are packed as often as
    they occur. Columns: those of cut_documents, sequence_id, and offset, the
    ids before the piece in its sequence.
    """
    pieces = stored(
        cut_documents(docs, tokenizer_path, capacity).withColumn(
            "uid", F.monotonically_increasing_id()
        ),
        "pieces",
    )
    short = pieces.where(F.col("length") < capacity)
    cohorts = max(1, round(short.count() / COHORT))
    islands = (
        short.groupBy(F.pmod(F.xxhash64("uid"), F.lit(cohorts)).alias("cohort"))
        .agg(F.sort_array(F.collect_list(F.struct("uid", "length"))).alias("items"))
        .select(
            "cohort",
            F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
            F.col("items.uid").alias("uids"),
            F.col("items.length").alias("lengths"),
            F.expr("cast(array() as array<array<int>>)").alias("packings"),
        )
    )

    def evolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["packings"] = [
                [
                    p.astype(np.int32)
                    for p in evolve(
                        np.asarray(row.lengths, np.int64),
                        [np.asarray(p, np.int64) for p in row.packings],
                        row.cohort * ISLANDS + row.island,
                        capacity,
                    )
                ]
                for row in batch.itertuples()
            ]
            yield batch

    schema = "cohort long, island int, uids array<long>, lengths array<long>, packings array<array<int>>"
    for turn in range(ROUNDS):
        islands = stored(
            islands.repartition("cohort", "island").mapInPandas(evolved, schema), "islands"
        )
        if turn < ROUNDS - 1:
            arrived = islands.select(
                "cohort",
                F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                F.slice("packings", 1, 1).alias("arrived"),
            )
            islands = islands.join(arrived, ["cohort", "island"]).select(
                "cohort", "island", "uids", "lengths", F.concat("packings", "arrived").alias("packings")
            )

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bins, lengths = np.asarray(row.packing, np.int64), np.asarray(row.lengths)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(bins[order], bins[order])
                yield pd.DataFrame(
                    {
                        "uid": np.asarray(row.uids)[order],
                        "sequence_id": (row.cohort << 32) + bins[order],
                        "offset": before - before[first],
                    }
                )

    best = islands.groupBy("cohort").agg(
        F.max_by(
            F.struct("uids", "lengths", F.col("packings")[0].alias("packing")),
            F.struct(-F.array_max(F.col("packings")[0]), -F.col("island")),
        ).alias("best")
    )
    places = best.select("cohort", "best.*").mapInPandas(
        laid_out, "uid long, sequence_id long, offset long"
    )
    alone = -F.col("uid") - F.lit(1)
    return (
        pieces.join(places, "uid", "left")
        .withColumn("sequence_id", F.coalesce("sequence_id", alone))
        .withColumn("offset", F.coalesce("offset", F.lit(0).cast("long")))
        .drop("uid")
    )
