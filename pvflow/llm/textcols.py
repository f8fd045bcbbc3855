"""Vectorised work on Arrow text columns: words, 64-bit hashes, and values remembered per distinct word.

Spark hands text to Python in Arrow batches.  These helpers look at the UTF-8
bytes of many documents at once, so a word costs a few array operations
instead of a Python object.  Every separator used here is an ASCII character,
so it can never be part of a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4_000_000
BLOCK_BYTES = 250_000

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space (space and 0x09 to 0x0D).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII digits, a-z and everything outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
#: Lower-cases A-Z and nothing else.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_HEAD = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive documents; document i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of words and the position of each word's document."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds at most ``size`` bytes of text or list entries, or one longer row."""
    values = batch.column(column)
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    lengths = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = total[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(total, done + size, side="right")))
        yield batch.slice(at, upto - at)
        at = upto


def kept_rows(docs: DataFrame, judge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], keep: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one pass and without a join.

    ``judge`` gives a row of findings for each row, in the same order, and
    ``keep`` says which findings pass.
    """

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in judge(iter([batch])):
                yield batch.slice(at, found.num_rows).filter(keep(found))
                at += found.num_rows

    return docs.mapInArrow(passed, docs.schema)


def with_findings(docs: DataFrame, judge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], findings: dict[str, tuple[str, str]]) -> DataFrame:
    """``docs`` with what ``judge`` finds for each row beside it, in one pass and whatever the rows' ids.

    ``findings`` names each new column with the judge's column and its type.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in judge(iter([batch])):
                columns = [*batch.slice(at, found.num_rows).columns, *(found.column(own) for own, _ in findings.values())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *findings])
                at += found.num_rows

    return docs.mapInArrow(joined, ", ".join(f"`{name}` {kind}" for name, kind in [*docs.dtypes, *((x, kind) for x, (_, kind) in findings.items())]))


def texts(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    raw = np.frombuffer(data, np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0]))
    return Texts(raw, bounds - bounds[0])


def find_words(docs: Texts, in_word: np.ndarray) -> Words:
    """Longest runs of the bytes marked in ``in_word``, never across documents."""
    inside = in_word[docs.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = docs.bounds[:-1][docs.bounds[:-1] < len(inside)]
    first[edges] |= inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(docs.bounds, starts, side="right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(33))
    values = values * _MIX_1
    values ^= values >> np.uint64(29)
    values *= _MIX_2
    values ^= values >> np.uint64(32)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live, at = np.arange(len(starts)), starts
    while len(live):
        out[live] = mix(out[live] ^ (eight[at] & _HEAD[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive word hashes; documents must be cut apart by the caller."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out ^ words[k : n + k]) + np.uint64(k + 1)
    return out


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[starts[i]:starts[i] + lengths[i]]`` for every i."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, one position of each, and for every input its distinct value's place."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The text of each span."""
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]


def span_blocks(starts: np.ndarray, ends: np.ndarray, size: int = BLOCK_BYTES) -> list[np.ndarray]:
    """Positions of the spans in order, parted into blocks of about ``size`` bytes of text (or one longer span)."""
    block = np.cumsum(ends - starts) // size
    return np.split(np.arange(len(starts)), np.flatnonzero(np.diff(block)) + 1)


class SpanCache:
    """Values of text spans, computed once per distinct span and kept in bounded memory.

    ``compute`` takes the bytes, starts and ends of distinct spans and returns
    all their values in order and how many each has; it gets a block of text at
    a time.  Corpora repeat their words, so most spans are found here.  When
    spans and values fill more than ``limit`` bytes, the cache starts afresh;
    results are the same, only computed again.
    """

    def __init__(self, compute: Callable[..., tuple[np.ndarray, np.ndarray]], limit: int = 80_000_000):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.lengths, self.values = np.empty(0, np.int64), np.empty(0, np.int64), None

    def values_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All values of the given spans in order, and how many belong to each span."""
        if self.values is not None and self.values.nbytes + 4 * self.keys.nbytes > self.limit:
            self.clear()
        distinct, first, which = distinct_hashes(hash_spans(data, starts, ends))
        at = np.searchsorted(self.keys, distinct)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == distinct[known]
        if not known.all():
            new = first[~known]
            blocks = [self.compute(data, starts[new[x]], ends[new[x]]) for x in span_blocks(starts[new], ends[new])]
            found, lengths = (np.concatenate(x) for x in zip(*blocks))
            base = 0 if self.values is None else len(self.values)
            self.values = found if self.values is None else np.concatenate([self.values, found])
            rows = len(self.starts) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, base + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.keys = np.insert(self.keys, at[~known], distinct[~known])
            self.rows = np.insert(self.rows, at[~known], rows)
            at = np.searchsorted(self.keys, distinct)
        if not len(which):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        row = self.rows[at][which]
        return ragged(self.values, self.starts[row], self.lengths[row]), self.lengths[row]
