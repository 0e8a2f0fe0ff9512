"""Suffix-array deduplication: remove passages that an earlier document has.

Three exchanges between blocks of documents and buckets of passages:

1. Each block names the seeds of its text; buckets answer which of them occur
   in other blocks too.
2. Blocks send the segments around shared seeds; each bucket sorts all
   suffixes of its segments and answers which strings start earlier.
3. Blocks cut those strings out.

A string's seed is the smallest hash in it, so equal strings have equal seeds
and meet in one bucket, and segments whose seed is nowhere else need no sorting.

Where many documents share a passage, each brings other text before and after
it, so the seeds at its edges have ever more segments as the corpus grows. The
strings of such hot seeds go their own ways: each is a segment by itself, with a
hash of the whole string for a seed. Blocks name these first, as in step 1.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.llm.common import stored, stored_by

MATCH_BYTES = 50
#: Bytes of a seed: a power of two.
SEED_BYTES = 16
#: String starts in a segment at most: the bits of an answer.
MAX_STARTS = 50
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
#: Different segments of one seed that a bucket takes; they have up to 4 MB.
SEED_SEGMENTS = 40_000
#: Text of the blocks that one task reads, and how many such tasks there are at most.
PART_BYTES = 32 << 20
MAX_PARTS = 100_000
#: Compression level of texts.
LEVEL = 3
#: Text positions that are hashed at once.
PIECE = 1 << 17
LAST = np.iinfo(np.int64).max


def make_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Rows of about BLOCK_BYTES of text: block, doc_ids, sizes and text (compressed).

    They are stored in ``parts`` buckets by block.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        raw: list[bytes] = []
        size = 0
        packer = zstandard.ZstdCompressor(LEVEL)

        def block() -> pd.DataFrame:
            sizes = [len(x) for x in raw]
            row = (list(ids), sizes, packer.compress(b"".join(raw)))
            return pd.DataFrame([row], columns=["doc_ids", "sizes", "text"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if raw and size + len(text) > BLOCK_BYTES:
                    yield block()
                    ids, raw, size = [], [], 0
                ids.append(doc_id)
                raw.append(text.encode())
                size += len(raw[-1])
        if raw:
            yield block()

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    blocks = rows.mapInPandas(joined, "doc_ids array<long>, sizes array<long>, text binary")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    return stored_by(blocks, "block", parts, "blocks")


def unpacked(text: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text), np.uint8)


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes, a power of two, from each position (of the last axis)."""
    hashes, power, width = text.astype(np.uint64) + np.uint64(1), 0x100000001B3, 1
    while width < size:
        hashes = hashes[..., :-width] * np.uint64(power) + hashes[..., width:]
        power, width = power * power % 2**64, 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _seeds(text: np.ndarray, match: int, size: int = SEED_BYTES) -> np.ndarray:
    """The smallest hash of ``size`` bytes, a power of two, in the string from each position."""
    hashes = _hashes(text, size)
    wanted, width = match - size + 1, 1
    while 2 * width <= wanted:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    rest = wanted - width
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:])


def segments(text: np.ndarray, ends: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one seed: first start, number of starts, seed.

    Only strings of ``match`` bytes that lie within one document count.
    """
    firsts, counts, seeds = [], [], []
    whole = np.ones(max(0, len(text) - match + 1), bool)
    for end in ends.tolist():
        whole[max(0, end - match + 1) : end] = False
    for at in range(0, len(whole), PIECE):
        own = _seeds(text[at : at + PIECE + match - 1], match)
        valid = whole[at : at + PIECE]
        change = np.ones(len(own), bool)
        change[1:] = (own[1:] != own[:-1]) | (valid[1:] != valid[:-1])
        first = np.flatnonzero(change)
        count = np.diff(first, append=len(own))
        parts = -(-count // MAX_STARTS)
        if (parts > 1).any():
            step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            count = np.minimum(np.repeat(count, parts) - step * MAX_STARTS, MAX_STARTS)
            first = np.repeat(first, parts) + step * MAX_STARTS
        good = valid[first]
        firsts.append(first[good] + at)
        counts.append(count[good])
        seeds.append(own[first[good]])
    if not firsts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(counts), np.concatenate(seeds)


def _keys(seeds: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 further bits of each seed; the few that clash only add candidates."""
    n = np.uint64(buckets)
    return (seeds % n << np.uint64(32)) | (seeds // n & np.uint64(0xFFFFFFFF))


def _single_strings(
    text: np.ndarray, first: np.ndarray, count: np.ndarray, match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Every string start in the given segments, and a hash of its whole string."""
    starts = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    size = 1 << (match.bit_length() - 1)
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), PIECE // match):
        own = slice(at, at + PIECE // match)
        parts = _hashes(text[np.add.outer(starts[own], np.arange(match))], size)
        hashes[own] = parts[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ parts[:, -1]
    return starts, hashes


def _answered(answers: list | None, kind: str) -> np.ndarray:
    """The keys of one kind in the buckets' answers to a block."""
    found = [
        np.frombuffer(x["keys"], np.uint32).astype(np.uint64) | np.uint64(x["bucket"] << 32)
        for x in (answers if answers is not None else [])
        if x["kind"] == kind
    ]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _repeated(keys: np.ndarray) -> np.ndarray:
    ordered = np.sort(keys)
    return ordered[1:][ordered[1:] == ordered[:-1]]


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of values[low : high + 1] for each pair, from tables of doubling width."""
    out = np.zeros(len(low), values.dtype)
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    table, width = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(table[low[own]], table[high[own] + 1 - width])
        if len(table) > width:
            table = np.minimum(table[:-width], table[width:])
        width *= 2
    return out


def sort_suffixes(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of a collection in order, and the bytes each shares with the one before.

    ``text`` holds the documents in turn; no byte may be 255. Suffixes are
    named by their first position, the empty one of a document by its end.

    Columns are added from the right. Each round puts one more symbol of every
    document in front of its last suffix. Where that suffix belongs follows from
    the Burrows-Wheeler transform so far: among the suffixes that start with
    the symbol, in the order of the symbol's occurrences. What it shares with
    its neighbours is one more than the least between those occurrences. The
    transform, the common prefixes and the names lie in files that each round
    reads and writes from start to end.
    """
    starts = np.concatenate(([0], ends[:-1]))
    symbols = text + np.uint8(1)

    def before(at: np.ndarray, document: np.ndarray) -> np.ndarray:
        """The symbol in front of each position; 0 at the start of its document."""
        return np.where(at > starts[document], symbols[np.maximum(at, 1) - 1], 0).astype(np.uint8)

    n = len(ends)
    with ExitStack() as opened:
        files = [opened.enter_context(tempfile.TemporaryFile()) for _ in range(3)]
        document = np.arange(n)
        places = np.arange(n)
        columns = [before(ends, document), np.zeros(n, np.uint8), ends.astype(np.int32)]
        while len(places):
            # Files only grow, so each is written over from its start.
            for column, file in zip(columns, files, strict=True):
                file.seek(0)
                column.tofile(file)
                file.seek(0)
            bwt, lcp, names = (
                np.fromfile(file, column.dtype) for column, file in zip(columns, files, strict=True)
            )
            # Occurrences in order: the symbol above its place, in one number each.
            kind = np.uint32 if len(bwt) <= 1 << 24 else np.uint64
            shift = kind(np.iinfo(kind).bits - 8)
            order = (bwt.astype(kind) << shift) | np.arange(len(bwt), dtype=kind)
            fresh = np.sort(order[places[bwt[places] > 0]])
            if not len(fresh):
                break
            order.sort()
            ended = len(bwt) - np.count_nonzero(bwt)
            new = np.searchsorted(order, fresh)
            around = np.stack((new - 1, new, np.minimum(new + 1, len(order) - 1)))
            lower, here, upper = (order[around] & ((kind(1) << shift) - kind(1))).astype(np.int64)
            document = document[np.searchsorted(places, here)]
            same_lower = (new > 0) & (bwt[lower] == bwt[here])
            same_upper = (new + 1 < len(order)) & (bwt[upper] == bwt[here])
            low = np.concatenate((lower[same_lower], here[same_upper])) + 1
            high = np.concatenate((here[same_lower], upper[same_upper]))
            shared = _range_minima(lcp, low, high) + np.uint8(1)
            at = names[here] - 1
            places = new - ended + n
            old = np.ones(len(bwt) - ended + n, bool)
            old[places] = False
            columns = []
            for column, own in ((bwt, before(at, document)), (lcp, 0), (names, at)):
                columns.append(np.empty(len(old), column.dtype))
                columns[-1][old] = column
                columns[-1][places] = own
            with_lower = np.count_nonzero(same_lower)
            columns[1][places[same_lower]] = shared[:with_lower]
            columns[1][places[same_upper] + 1] = shared[with_lower:]
    return columns[2], columns[1]


def meeting(text: np.ndarray, ends: np.ndarray, match: int) -> np.ndarray:
    """Whether each segment may share a string of ``match`` bytes with another one.

    Compares each string's seed together with a longer one, of the longest power
    of two in ``match``. Segments that share a string share both.
    """
    size = 1 << (match.bit_length() - 1)
    lengths = np.diff(ends, prepend=0)
    heads = text[np.add.outer(ends - lengths, np.arange(match)).ravel()]
    short = _seeds(heads, match)[::match] * np.uint64(0x9E3779B97F4A7C15)
    seeds = np.concatenate(
        [
            _seeds(text[at : at + PIECE + match - 1], match, size)
            for at in range(0, len(text) - match + 1, PIECE)
        ]
    )
    own = np.repeat(np.arange(len(ends)), lengths)[: len(seeds)]
    used = np.arange(len(seeds)) + match <= ends[own]
    used[1:] &= (seeds[1:] != seeds[:-1]) | (own[1:] != own[:-1])
    seeds, own = seeds[used] ^ short[own[used]], own[used]
    order = np.argsort(seeds)
    seeds, own = seeds[order], own[order]
    same = (seeds[1:] == seeds[:-1]) & (own[1:] != own[:-1])
    out = np.zeros(len(ends), bool)
    out[own[1:][same]] = out[own[:-1][same]] = True
    return out


def first_owners(
    text: np.ndarray, ends: np.ndarray, owners: np.ndarray, match: int
) -> np.ndarray:
    """For the string of ``match`` bytes from each position, the least owner of a segment with it."""
    names, lcp = sort_suffixes(text, ends)
    groups = np.flatnonzero(lcp < match)
    own = owners[np.minimum(np.searchsorted(ends, names, side="right"), len(ends) - 1)]
    least = np.minimum.reduceat(own, groups)
    out = np.full(len(text) + 1, LAST)
    out[names] = np.repeat(least, np.diff(groups, append=len(names)))
    return out


def _exchange(named: DataFrame, kind: str) -> DataFrame:
    """For each block, those of its keys that other blocks have too, by bucket.

    ``named`` has the different keys of each block and how many different
    segments each key has there. Keys with over SEED_SEGMENTS are of kind hot.
    """

    def answered(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(x, np.uint32) for x in rows["keys"]]
        numbers = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["numbers"]])
        keys, at, blocks = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        hot = np.bincount(at, numbers) > SEED_SEGMENTS
        frames = []
        for name, chosen in ((kind, ~hot), ("hot", hot)) if kind == "seed" else ((kind, True),):
            twice = keys[(blocks > 1) & chosen]
            own = [p[np.isin(p, twice, assume_unique=True)].tobytes() for p in parts]
            frames.append(rows[["bucket", "block"]].assign(kind=name, keys=own))
        found = pd.concat(frames)
        return found[found["keys"].str.len() > 0]

    return named.groupBy("bucket").applyInPandas(
        answered, "bucket long, block long, kind string, keys binary"
    )


def _by_bucket(block: int, keys: np.ndarray) -> pd.DataFrame:
    """A row for each bucket with the different ``keys`` of a block, and how often each is there."""
    keys, numbers = np.unique(keys, return_counts=True)
    own, first = np.unique(keys >> np.uint64(32), return_index=True)
    split = lambda x: [p.tobytes() for p in np.split(x.astype(np.uint32), first[1:])] if len(keys) else []
    return pd.DataFrame(
        {"bucket": own.astype(np.int64), "block": block, "keys": split(keys), "numbers": split(numbers)}
    )


NAMED = "bucket long, block long, keys binary, numbers binary"


def _shared_seeds(blocks: DataFrame, buckets: int, match: int) -> DataFrame:
    """For each block, its seeds that other blocks have too, hot ones apart."""

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text = unpacked(row.text)
                first, count, seeds = segments(text, np.cumsum(row.sizes), match)
                keys = _keys(seeds, buckets)
                again = np.isin(keys, _repeated(keys))
                raw, ends = text.tobytes(), first + count + match - 1
                different = {
                    (key, raw[a:b])
                    for key, a, b in zip(
                        keys[again].tolist(), first[again].tolist(), ends[again].tolist(), strict=True
                    )
                }
                more = np.array([key for key, _ in different], np.uint64)
                yield _by_bucket(row.block, np.concatenate((keys[~again], more)))

    return _exchange(blocks.select("block", "sizes", "text").mapInPandas(named, NAMED), "seed")


def _answers(shared: DataFrame, parts: int) -> DataFrame:
    """The answers to each block in one row, in partitions like those of the stored blocks."""
    return (
        shared.repartition(parts, "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "kind", "keys")).alias("answers"))
    )


def _shared_strings(
    blocks: DataFrame, shared: DataFrame, buckets: int, parts: int, match: int
) -> DataFrame:
    """For each block, its strings with hot seeds that other blocks have too."""

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text = unpacked(row.text)
                first, count, seeds = segments(text, np.cumsum(row.sizes), match)
                hot = np.isin(_keys(seeds, buckets), _answered(row.answers, "hot"))
                hashes = _single_strings(text, first[hot], count[hot], match)[1]
                yield _by_bucket(row.block, _keys(hashes, buckets))

    asked = blocks.join(_answers(shared.where("kind = 'hot'"), parts), "block")
    return _exchange(asked.mapInPandas(named, NAMED), "string")


def _shared_segments(
    blocks: DataFrame, shared: DataFrame, buckets: int, parts: int, match: int
) -> DataFrame:
    """Segments with shared seeds: one row for each bucket, and one (bucket -1) that says where.

    A block sends equal segments once, with the smallest doc_id that has them;
    their text is compressed.
    """

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(LEVEL)
        for batch in batches:
            for row in batch.itertuples():
                text, ends = unpacked(row.text), np.cumsum(row.sizes)
                first, count, seeds = segments(text, ends, match)
                keys = _keys(seeds, buckets)
                hot = np.isin(keys, _answered(row.answers, "hot"))
                starts, hashes = _single_strings(text, first[hot], count[hot], match)
                strings = _keys(hashes, buckets)
                known = np.concatenate((_answered(row.answers, "seed"), _repeated(keys)))
                own = np.isin(keys, known) & ~hot
                known = np.concatenate((_answered(row.answers, "string"), _repeated(strings)))
                single = np.isin(strings, known)
                first = np.concatenate((first[own], starts[single]))
                count = np.concatenate((count[own], np.ones(np.count_nonzero(single), count.dtype)))
                bucket = np.concatenate((keys[own], strings[single])) >> np.uint64(32)
                bucket = bucket.astype(np.int64)
                if not len(first):
                    continue
                ids = np.asarray(row.doc_ids)[np.searchsorted(ends, first, side="right")]
                order = np.lexsort((ids, bucket))
                first, count, bucket, ids = first[order], count[order], bucket[order], ids[order]
                raw, numbers = text.tobytes(), {}
                number = np.array(
                    [
                        numbers.setdefault((b, raw[a : a + n + match - 1]), len(numbers))
                        for a, n, b in zip(first.tolist(), count.tolist(), bucket.tolist(), strict=True)
                    ]
                )
                # Numbers rise in order of their first row, which has the smallest doc_id.
                lead = np.unique(number, return_index=True)[1]
                places = np.stack((first, count, number, ids > ids[lead][number]))
                sent = [(-1, row.block, places.astype(np.int32).tobytes(), b"", b"")]
                strings = [string for _, string in numbers]
                cuts = np.flatnonzero(np.diff(bucket[lead], prepend=-1, append=-1))
                for low, high in pairwise(cuts.tolist()):
                    sizes = np.array([len(x) for x in strings[low:high]], np.int32)
                    sent.append(
                        (
                            int(bucket[lead[low]]),
                            row.block,
                            sizes.tobytes(),
                            packer.compress(b"".join(strings[low:high])),
                            ids[lead[low:high]].tobytes(),
                        )
                    )
                yield pd.DataFrame(sent, columns=["bucket", "block", "sizes", "text", "ids"])

    return blocks.join(_answers(shared, parts), "block", "left").mapInPandas(
        chosen, "bucket long, block long, sizes binary, text binary, ids binary"
    )


def _earlier_strings(sent: DataFrame, match: int) -> DataFrame:
    """For each segment a block sent, a bit for each start whose string an earlier document has."""

    def sorted_out(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = [np.frombuffer(x, np.int32) for x in rows["sizes"]]
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows["ids"]])
        raw = b"".join(map(zstandard.ZstdDecompressor().decompress, rows["text"]))
        ends = np.cumsum(np.concatenate(sizes), dtype=np.int64)
        least: dict[bytes, int] = {}
        strings = [raw[a:b] for a, b in pairwise([0, *ends.tolist()])]
        for string, doc_id in zip(strings, ids.tolist(), strict=True):
            least[string] = min(least.get(string, LAST), doc_id)
        number = {string: i for i, string in enumerate(least)}
        lengths, first = np.array([len(x) for x in least]), np.fromiter(least.values(), np.int64)
        # A segment that shares no string with another needs no sorting.
        met = meeting(np.frombuffer(b"".join(least), np.uint8), np.cumsum(lengths), match)
        owners = np.repeat(first, lengths)
        if met.any():
            text = np.frombuffer(b"".join(compress(least, met)), np.uint8)
            found = first_owners(text, np.cumsum(lengths[met]), first[met], match)
            owners[np.repeat(met, lengths)] = found[:-1]
        begins = (np.cumsum(lengths) - lengths)[[number[x] for x in strings]]
        starts = np.concatenate(sizes) - match + 1
        bits = np.zeros(len(ids), np.uint64)
        for k in range(int(starts.max())):
            earlier = (k < starts) & (owners[np.minimum(begins + k, len(owners) - 1)] < ids)
            bits |= earlier.astype(np.uint64) << np.uint64(k)
        parts = np.split(bits, np.cumsum([len(x) for x in sizes])[:-1])
        return pd.DataFrame(
            {"bucket": rows["bucket"], "block": rows["block"], "bits": [p.tobytes() for p in parts]}
        )

    return (
        sent.where("bucket >= 0")
        .groupBy("bucket")
        .applyInPandas(sorted_out, "bucket long, block long, bits binary")
    )


def drop_repeated_passages(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """Remove each byte covered by a ``match``-byte string that an earlier document has.

    Texts are UTF-8 bytes; null ones are empty. A string is earlier if it also
    starts in a document with a smaller doc_id, on the input; matches lie within
    one document each and may overlap. Rows with one doc_id are no earlier than
    each other, and rows without one come last. ``match`` is from SEED_BYTES to
    200. Columns: doc_id, n_bytes, spans (start and end of each maximal removed
    run) and kept (the remaining bytes, which may cut a character).
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets, parts = -(-total // BUCKET_BYTES), min(-(-total // PART_BYTES), MAX_PARTS)
    blocks = make_blocks(docs, parts)
    shared = stored(_shared_seeds(blocks, buckets, match), "seeds")
    strings = stored(_shared_strings(blocks, shared, buckets, parts, match), "strings")
    shared = shared.unionByName(strings)
    sent = stored(_shared_segments(blocks, shared, buckets, parts, match), "segments")
    bits = _earlier_strings(sent, match)
    places = sent.where("bucket = -1").select("block", F.col("sizes").alias("places"))
    places = places.repartition(parts, "block")
    answers = (
        bits.repartition(parts, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "bits"))).alias("answers"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, ends = unpacked(row.text), np.cumsum([0, *row.sizes])
                change = np.zeros(len(text) + 1, np.int64)
                if row.places is not None:
                    first, count, number, later = np.frombuffer(row.places, np.int32).reshape(4, -1)
                    earlier = np.frombuffer(b"".join(x["bits"] for x in row.answers), np.uint64)
                    own = np.where(later > 0, np.uint64(2**64 - 1), earlier[number])
                    for k in range(int(count.max())):
                        hit = (k < count) & (own >> np.uint64(k) & np.uint64(1) > 0)
                        np.add.at(change, first[hit] + k, 1)
                        np.add.at(change, first[hit] + k + match, -1)
                gone = np.cumsum(change)[:-1] > 0
                rows = []
                for doc_id, (low, high) in zip(row.doc_ids, pairwise(ends.tolist()), strict=True):
                    mask = gone[low:high]
                    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                    spans = edges.reshape(-1, 2).tolist()
                    rows.append((doc_id, high - low, spans, text[low:high][~mask].tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    found = blocks.join(places, "block", "left").join(answers, "block", "left")
    return found.mapInPandas(
        cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(int(LAST))))
