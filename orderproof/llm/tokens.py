"""Token counts by finite-state transducers compiled from a byte-level BPE tokenizer.

Two transducers run one after the other. The first reads characters and marks
where words begin. It has eight states, so a text is cut into chunks, each
chunk becomes a map from the state before it to the state after it, and a
parallel prefix scan composes the maps. The second reads the bytes of a word;
each of its transitions carries the number of tokens that the byte adds to the
word so far, which is negative where earlier tokens merge. It starts anew at
each word, so all words of a slice run side by side.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from orderproof.llm.packing import slices

#: Tokens above which a document is over the limit.
LIMIT = 512
#: Characters that are scanned at once, and those of one chunk.
SLICE = 1 << 20
CHUNK = 256
#: Compiled states that a worker holds; 1.5 kB each.
MAX_STATES = 3 << 14
#: Bytes after which the few words that are longer continue one by one.
SIDE_BY_SIDE = 64
#: Lone surrogates never occur in a text; these stand for an added token and for a text's end.
ADDED, END = "\ud800", "\ud801"
#: The kind of token before a word's first: it joins nothing.
FIRST = 0
#: A rank after all others.
NEVER = 1 << 62
#: Tokens that go on from a place in the tree, up to which all are compared.
FEW = 64

# What the first transducer reads: kinds of characters, told apart by what follows them.
(
    LETTER,
    NUMBER,
    OTHER,
    SPACE,  # Before a character that it joins.
    BREAK,  # Other white space before anything but white space.
    GAP,  # White space before white space or the end.
    SHORT,  # An apostrophe before s, t, m or d.
    LONG,  # An apostrophe before re, ve or ll.
    STOP,  # An added token or the end of a text.
) = range(9)
# Its states: the word that is open, if any. ONE and TWO still take so many letters.
CLOSED, LETTERS, NUMBERS, OTHERS, GAPS, OPENED, ONE, TWO = range(8)


def word_rules() -> tuple[np.ndarray, np.ndarray]:
    """For each state and symbol: the next state, and whether a word begins."""
    after = np.array([LETTERS, NUMBERS, OTHERS, OPENED, CLOSED, GAPS, ONE, TWO, CLOSED], np.uint8)
    follows = np.tile(after, (8, 1))
    begins = np.ones((8, 9), bool)
    for state, symbol in ((LETTERS, LETTER), (NUMBERS, NUMBER), (GAPS, GAP)):
        begins[state, symbol] = False
    for state in (OTHERS, OPENED):
        for symbol in (OTHER, SHORT, LONG):
            follows[state, symbol], begins[state, symbol] = OTHERS, False
    begins[OPENED, [LETTER, NUMBER]] = False
    for state, rest in ((ONE, CLOSED), (TWO, ONE)):
        follows[state, LETTER], begins[state, LETTER] = rest, False
    return follows, begins


def states_before(symbols: np.ndarray, follows: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The state before each symbol and after the last one, entered in ``state``."""
    size, states = len(symbols), len(follows)
    chunks = np.full((-(-size // CHUNK), CHUNK), STOP, np.uint8)
    chunks.reshape(-1)[:size] = symbols
    columns = np.ascontiguousarray(chunks.T)
    flat = np.ascontiguousarray(follows.T).reshape(-1)
    maps = np.tile(np.arange(states, dtype=np.uint8), (len(chunks), 1))
    for column in columns:
        maps = flat[column[:, None].astype(np.intp) * states + maps]
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    now = np.concatenate(([state], maps[:-1, state])).astype(np.uint8)
    before = np.empty_like(columns)
    for at, column in enumerate(columns):
        before[at] = now
        now = flat[column.astype(np.intp) * states + now]
    before = before.T.reshape(-1)[:size]
    return before, int(follows[before[-1], symbols[-1]])


class Merges:
    """The vocabulary as a tree of bytes, and which tokens may stand side by side."""

    def __init__(self, model: dict):
        # Printable bytes stand for themselves; the others follow from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in set(plain)]
        names = {chr(b): b for b in plain} | {chr(256 + at): b for at, b in enumerate(others)}
        ids = model["vocab"]
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            one, two, whole = ids[left], ids[right], ids[left + right]
            if whole in self.parts or any(len(p) > 1 and ids[p] not in self.parts for p in (left, right)):
                raise ValueError(f"merge {rank} makes a token again or from parts not yet made")
            self.ranks[one, two] = rank
            self.parts[whole] = one, two, rank
        self.children: dict[int, int] = {}
        self.token = [-1]
        self.below: list[list[int]] = [[]]
        for name, token in ids.items():
            if len(name) > 1 and token not in self.parts:
                continue  # No merge makes it.
            node = 0
            for char in name:
                key = node << 8 | names[char]
                if key not in self.children:
                    self.children[key] = len(self.token)
                    self.below[node].append(len(self.token))
                    self.token.append(-1)
                    self.below.append([])
                node = self.children[key]
            self.token[node] = token
        before: dict[int, list[tuple[int, int]]] = {}
        for (left, right), rank in self.ranks.items():
            before.setdefault(left, []).append((right, rank))
        kinds: dict[frozenset, int] = {frozenset(): FIRST}
        self.joins: list[dict[int, int]] = [{}]
        self.kind: dict[int, int] = {}
        for token in ids.values():
            first: dict[int, int] = {}
            for symbol, until in self._edge(token, 1):
                for right, rank in before.get(symbol, ()):
                    if rank < until:
                        first[right] = min(rank, first.get(right, rank))
            self.kind[token] = kinds.setdefault(frozenset(first.items()), len(kinds))
            if len(kinds) > len(self.joins):
                self.joins.append(first)
        self.starts = {
            token: [(s, min(until, NEVER - 1)) for s, until in self._edge(token, 0)]
            for token in ids.values()
        }
        self.longer: dict[int, list[int]] = {}
        self.alike: dict[tuple[int, int], int | None] = {}
        self.first_alike: dict[tuple, int] = {}

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The symbols at one side of a token while it grows, each with the rank that absorbs it."""
        yield token, NEVER
        while token in self.parts:
            rank, token = self.parts[token][2], self.parts[token][side]
            yield token, rank

    def fits(self, kind: int, token: int) -> bool:
        """Whether a token may follow one of this kind: no merge joins their edges.

        Merges happen in the order of their ranks, and of equal ones the
        leftmost is first. Tokens are of one kind if they join the same symbols
        at the same ranks before others absorb them.
        """
        joins = self.joins[kind]
        for symbol, until in self.starts[token]:
            if joins.get(symbol, NEVER) <= until:
                return False
        return True

    def _longer(self, node: int) -> list[int]:
        """Tokens that go on from ``node``; empty if there are more than FEW."""
        if node not in self.longer:
            todo, found = list(self.below[node]), []
            while todo and len(found) <= FEW:
                at = todo.pop()
                todo += self.below[at]
                if self.token[at] >= 0:
                    found.append(self.token[at])
            self.longer[node] = found if len(found) <= FEW else []
        return self.longer[node]

    def going_on(self, kind: int, node: int) -> int | None:
        """A kind after which the same tokens go on from ``node``; None if none does."""
        if not self.below[node]:
            return None
        if (kind, node) not in self.alike:
            found: int | None = kind
            if tokens := self._longer(node):
                fit = tuple(token for token in tokens if self.fits(kind, token))
                found = self.first_alike.setdefault((node, fit), kind) if fit else None
            self.alike[kind, node] = found
        return self.alike[kind, node]


class WordTransducer:
    """Counts the tokens of words, one byte after the other.

    A state is what a word's bytes so far leave open: for each place where a
    token may have begun that goes on, the node reached in the tree, the kind of
    token before it, and the tokens up to there less those of the whole. The last
    token of every beginning of a word is known for certain, as only one fits
    what is before it. States are compiled when they are first reached; if
    there are too many, all but those in use are forgotten.
    """

    START = ((0, FIRST, 0),)

    def __init__(self, merges: Merges):
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.next = np.full((1 << 10, 256), -1, np.int32)
        self.added = np.zeros((1 << 10, 256), np.int16)
        self._number(self.START)

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > len(self.next):
                self.next = np.concatenate((self.next, np.full_like(self.next, -1)))
                self.added = np.concatenate((self.added, np.zeros_like(self.added)))
        return self.numbers[state]

    def _compile(self, state: int, byte: int) -> None:
        merges, longer, last, total = self.merges, [], -1, 0
        for node, kind, count in self.states[state]:
            child = merges.children.get(node << 8 | byte)
            if child is None:
                continue
            token = merges.token[child]
            if token >= 0 and merges.fits(kind, token):
                last, total = token, count + 1
            if (alike := merges.going_on(kind, child)) is not None:
                longer.append((child, alike, count))
        rest = ((node, kind, count - total) for node, kind, count in longer)
        found = ((0, merges.kind[last], 0), *rest)
        self.next[state, byte] = self._number(found)  # May enlarge both tables.
        self.added[state, byte] = total

    def _compiled(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """``states`` by their current numbers, once all their transitions are known."""
        if len(self.states) > MAX_STATES:
            used, at = np.unique(states, return_inverse=True)
            kept = [self.states[s] for s in used]
            self._forget()
            states = np.array([self._number(s) for s in kept], np.int64)[at]
        missing = self.next[states, read] < 0
        for key in np.unique(states[missing] << 8 | read[missing]).tolist():
            self._compile(key >> 8, key & 255)
        return states

    def counts(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word of ``text``, an array of bytes."""
        order = np.argsort(-lengths, kind="stable")
        at, size = starts[order], lengths[order]
        totals = np.zeros(len(order), np.int64)
        states = np.zeros(len(order), np.int64)
        longest = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(min(longest, SIDE_BY_SIDE)), side="left")
        for step, n in enumerate(active.tolist()):
            states, read = states[:n], text[at[:n] + step].astype(np.int64)
            if self.next[states, read].min() < 0:
                states = self._compiled(states, read)
            totals[:n] += self.added[states, read]
            states = self.next[states, read].astype(np.int64)
        # By their meaning, as numbers change when states are forgotten.
        waiting = [self.states[s] for s in states[: int((size > SIDE_BY_SIDE).sum())]]
        for word, state in enumerate(waiting):
            low, high = int(at[word]), int(at[word] + size[word])
            totals[word] += self.read(text[low + SIDE_BY_SIDE : high].tobytes(), state)[0]
        out = np.empty_like(totals)
        out[order] = totals
        return out

    def read(self, text: bytes, state: tuple = START) -> tuple[int, tuple]:
        """Tokens that the next bytes of a word add, and the state after them."""
        total, at = 0, self._number(state)
        for byte in text:
            found = self.next.item(at, byte)
            if found < 0:
                at = int(self._compiled(np.array([at]), np.array([byte]))[0])
                found = self.next.item(at, byte)
            total += self.added.item(at, byte)
            at = found
        return total, self.states[at]


class TokenCounter:
    """Counts tokens as the tokenizer file at ``path`` gives them.

    For byte-level BPE without normalizer, prefix space or rules for single
    tokens; anything else is refused.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        parts = json.loads(tokenizer.to_str())
        model, splitter, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        unusual = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")
        if (
            model["type"] != "BPE"
            or parts["normalizer"]
            or not plain.items() <= splitter.items()
            or model["ignore_merges"]
            or any(model[key] for key in unusual)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        ):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self.kinds = _kinds()
        self.follows, self.begins = word_rules()
        self.words = WordTransducer(Merges(model))

    def _symbols(self, codes: np.ndarray) -> np.ndarray:
        """What the first transducer reads for all but the last two characters."""
        kinds = self.kinds[np.minimum(codes, len(self.kinds) - 1)]
        symbols, after = kinds[:-2].copy(), kinds[1:-1]
        white = (symbols == SPACE) | (symbols == BREAK)
        symbols[white & ((after == SPACE) | (after == BREAK) | (after == STOP))] = GAP
        for at in np.flatnonzero(codes[:-2] == ord("'")):
            one, two = codes[at + 1], codes[at + 2]
            if one in (ord("s"), ord("t"), ord("m"), ord("d")):
                symbols[at] = SHORT
            elif (one, two) in ((ord("r"), ord("e")), (ord("v"), ord("e")), (ord("l"), ord("l"))):
                symbols[at] = LONG
        return symbols

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        whole = "".join(self.added.sub(ADDED, text) + END for text in texts)
        totals = np.zeros(len(texts) + 1, np.int64)
        state, text, word = CLOSED, 0, WordTransducer.START
        for low in range(0, len(whole), SLICE):
            own = whole[low : low + SLICE + 2] + (END * 2 if low + SLICE >= len(whole) - 2 else "")
            own = own[: min(SLICE, len(whole) - low) + 2]
            codes = np.frombuffer(own.encode("utf-32-le", "surrogatepass"), np.uint32)
            symbols, codes = self._symbols(codes), codes[:-2]
            before, state = states_before(symbols, self.follows, state)
            begins = np.flatnonzero(self.begins[before, symbols])
            data = np.frombuffer(own[:-2].encode("utf-8", "surrogatepass"), np.uint8)
            edges = np.append(np.flatnonzero((data & 0xC0) != 0x80)[begins], len(data))
            # The word that was open goes on up to the first that begins here.
            totals[text] += self.words.read(data[: edges[0]].tobytes(), word)[0]
            ends = np.cumsum(codes == ord(END))
            owner, plain = text + ends[begins], symbols[begins] != STOP
            np.add.at(totals, owner[codes[begins] == ord(ADDED)], 1)
            starts, sizes = edges[:-1][plain], np.diff(edges)[plain]
            np.add.at(totals, owner[plain], self.words.counts(data, starts, sizes))
            if len(begins):
                tail = data[edges[-2] :].tobytes() if plain[-1] else b""
                word = self.words.read(tail)[1]
            else:
                word = self.words.read(data.tobytes(), word)[1]
            text += int(ends[-1])
        return totals[:-1]


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of each code point, as the tokenizer's own patterns see it."""
    # Planes 4 to 13 are unassigned, 15 and 16 private.
    codes = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    everything, codes = "".join(map(chr, codes)), np.array(codes)
    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BREAK)):
        own = np.full(len(codes), True)
        for _, (low, high) in Split(Regex(pattern), "removed").pre_tokenize_str(everything):
            own[low:high] = False
        kinds[codes[own]] = kind
    kinds[ord(" ")] = SPACE
    kinds[[ord(ADDED), ord(END)]] = STOP
    return kinds


@lru_cache(1)
def _counter(path: str) -> TokenCounter:
    """One counter for each worker, as compiled states are worth keeping."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of each row's text.

    Added tokens within a text count as one, none are put around it. Null and
    empty texts have 0 tokens. Each executor reads the tokenizer file itself.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            for at in slices(batch["text"]):
                own = batch.slice(*at)
                counts = pa.array(counter.counts(own["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"]
                )

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text,
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    found = rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
