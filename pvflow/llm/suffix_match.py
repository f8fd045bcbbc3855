"""Find benchmark passages in training documents with suffix arrays over the training text.

Every task turns its documents into shards and sorts all suffixes of a shard's
words.  Each suffix of each benchmark item is then binary-searched in every
shard.  Its neighbours in the order give its longest verbatim match; where
that reaches a whole window, the range of suffixes that begin with the window
gives all places of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.textcols import ALPHANUMERIC, LOWER, Texts, find_words, hash_spans, kept_rows, slices, texts, with_findings

#: Benchmark text sent to every task at once; larger benchmarks are searched in several passes.
BLOCK_BYTES = 50_000_000
SHARD_BYTES = 8_000_000

MATCH_LIST = "array<struct<item_id: string, doc_start: int, item_start: int, length: int>>"
REPORT = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
_MATCH = pa.struct([("item_id", pa.string()), ("doc_start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())])


class Items(NamedTuple):
    """Benchmark items as word hashes; words ``bounds[i]`` to ``bounds[i + 1]`` are item i's."""

    names: list[str | None]
    words: np.ndarray
    bounds: np.ndarray


def hashed_words(docs: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each document's words begin."""
    docs = Texts(LOWER[docs.data], docs.bounds)
    words = find_words(docs, ALPHANUMERIC)
    return hash_spans(docs.data, words.starts, words.ends), np.searchsorted(words.doc, np.arange(len(docs.bounds)))


class SuffixArray:
    """All suffixes of a shard's words in order.

    Words are numbered within the shard, and number 0 ends each document, so
    no match runs from one document into the next.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.known, numbers = np.unique(hashes, return_inverse=True)
        docs = np.arange(len(bounds) - 1)
        self.doc_starts = bounds[:-1] + docs
        self.text = np.zeros(len(hashes) + len(docs) + 1, np.int64)
        self.text[np.arange(len(hashes)) + np.repeat(docs, np.diff(bounds))] = numbers + 1
        self.order = self._sorted()

    def _sorted(self) -> np.ndarray:
        """Sort by the first words, then double the span; only suffixes that are still equal are sorted again."""
        n = end = len(self.text) - 1
        text = self.text + 1
        text[end] = 0  # the shard's end comes before everything else
        bits = int(text.max()).bit_length()
        span = min(3, 63 // bits)
        key = text[:n].copy()
        for k in range(1, span):
            key = (key << bits) | text[np.minimum(np.arange(n) + k, end)]
        order = np.argsort(key)
        fresh = np.ones(n, bool)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.zeros(n + 1, np.int64)  # place of the first suffix with the same words; 0 past the end
        rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) + 1
        while not fresh.all():
            tied = ~fresh
            tied[:-1] |= ~fresh[1:]
            places = np.flatnonzero(tied)
            at = order[places]
            group, following = rank[at], rank[np.minimum(at + span, end)]
            again = np.lexsort((following, group))
            at, group, following = at[again], group[again], following[again]
            order[places] = at
            fresh[places[1:]] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
            rank[at] = np.maximum.accumulate(np.where(fresh[places], places, 0)) + 1
            span *= 2
        return order

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The shard's numbers of given words; -1 for words that it lacks."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, -1)

    def compare(self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words shared by ``query[start:start + length]`` and the suffix at ``at``, and whether that suffix is smaller."""
        shared, smaller, live = np.zeros(len(at), np.int64), np.zeros(len(at), bool), np.arange(len(at))
        while len(live := live[shared[live] < lengths[live]]):
            mine, theirs = query[starts[live] + shared[live]], self.text[at[live] + shared[live]]
            same = mine == theirs
            smaller[live[~same]] = theirs[~same] < mine[~same]
            live = live[same]
            shared[live] += 1
        return shared, smaller

    def search(self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray, after: bool = False) -> np.ndarray:
        """The first place whose suffix is not smaller than the words asked for, or the first after all that begin with them."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        while (live := np.flatnonzero(low < high)).size:
            middle = (low[live] + high[live]) // 2
            shared, smaller = self.compare(query, starts[live], lengths[live], self.order[middle])
            if after:
                smaller |= shared == lengths[live]
            low[live[smaller]] = middle[smaller] + 1
            high[live[~smaller]] = middle[~smaller]
        return low

    def longest(self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Length of the longest match of each query, which is with a neighbour of its place in the order."""
        place = self.search(query, starts, lengths)
        beside = (np.minimum(place, len(self.order) - 1), np.maximum(place - 1, 0))
        return np.maximum(*(self.compare(query, starts, lengths, self.order[x])[0] for x in beside))


def find_runs(items: Items, window: int, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every longest run of words that a document shares with an item and that holds a whole window.

    Returns document, first word there, item, first word there and length of each run.
    """
    shard = SuffixArray(hashes, bounds)
    query = shard.numbers(items.words)
    item = np.repeat(np.arange(len(items.names)), np.diff(items.bounds))
    starts = np.arange(len(query))
    left = items.bounds[item + 1] - starts
    needed = np.minimum(window, np.diff(items.bounds))[item]
    maybe = (query > 0) & (left >= needed)
    starts, item, left, needed = starts[maybe], item[maybe], left[maybe], needed[maybe]
    found = shard.longest(query, starts, left) >= needed
    starts, item, needed = starts[found], item[found], needed[found]
    low, high = shard.search(query, starts, needed), shard.search(query, starts, needed, after=True)
    which = np.repeat(np.arange(len(starts)), high - low)
    at = shard.order[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    order = np.lexsort((at, at - starts[which], item[which]))
    at, which = at[order], which[order]
    first = np.ones(len(at), bool)  # windows that follow each other in both texts are one run
    first[1:] = (np.diff(at) != 1) | (np.diff(starts[which]) != 1) | (np.diff(item[which]) != 0)
    heads = np.flatnonzero(first)
    which, at = which[heads], at[heads]
    length = np.diff(heads, append=len(first)) + needed[which] - 1
    doc = np.searchsorted(shard.doc_starts, at, side="right") - 1
    return doc, at - shard.doc_starts[doc], item[which], starts[which] - items.bounds[item[which]], length


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim matches of benchmark items (item_id, text) in documents (doc_id, text).

    Words are runs of digits, letters and characters outside ASCII, with A-Z
    lower-cased.  A match covers at least ``window`` words, or the whole item
    if that is shorter.  Null or empty texts have no words and no matches; of
    a repeated ``item_id`` every row is searched.  One row per row of ``docs``:
    doc_id, n_words, and matches (item_id, doc_start, item_start, length, in
    words from 0).  Other columns are ignored.
    """
    found, names = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), []
    for items in item_blocks(benchmark, block_bytes):
        own = {f"matches_{len(names)}": ("matches", MATCH_LIST)} | ({} if names else {"n_words": ("n_words", "long")})
        found = with_findings(found, partial(_search, items, window), own)
        names.append(f"matches_{len(names)}")
    return found.select("doc_id", "n_words", F.concat(*names).alias("matches"))


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """All benchmark items that have a text, in blocks of about ``block_bytes``; at least one block."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        chosen = items.where(block == k).toArrow().combine_chunks()
        column = pa.chunked_array(chosen.column("text").chunks, pa.string()).combine_chunks()
        words, bounds = hashed_words(texts(column))
        yield Items(chosen.column("item_id").to_pylist(), words, bounds)


def _search(items: Items, window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, size=SHARD_BYTES):
            hashes, bounds = hashed_words(texts(rows.column("text")))
            doc, doc_start, item, item_start, length = find_runs(items, window, hashes, bounds)
            order = np.lexsort((item_start, item, doc_start, doc))
            found = pa.StructArray.from_arrays(
                [
                    pa.array([items.names[k] for k in item[order].tolist()], pa.string()),
                    *(pa.array(x[order], pa.int32()) for x in (doc_start, item_start, length)),
                ],
                fields=list(_MATCH),
            )
            cuts = np.searchsorted(doc[order], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(cuts), found)],
                ["doc_id", "n_words", "matches"],
            )


def contamination_report(matches: DataFrame) -> DataFrame:
    """Per document: words inside matches, matching items, and the hash of their sorted, comma-joined ids."""
    return matches.mapInArrow(_report, REPORT)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for found in batch.column("matches").to_pylist():
            names, hit, end = {m["item_id"] for m in found} - {None}, 0, 0
            for first, last in sorted((m["doc_start"], m["doc_start"] + m["length"]) for m in found):
                hit += max(0, last - max(first, end))
                end = max(end, last)
            rows.append((hit, len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), hit > 0))
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), *(pa.array(x, t) for x, t in zip(columns, types))],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
        )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    clean = lambda found: pc.equal(pc.list_value_length(found.column("matches")), 0)
    for items in item_blocks(benchmark, block_bytes):
        docs = kept_rows(docs, partial(_search, items, window), clean)
    return docs
