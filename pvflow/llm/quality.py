"""Quality rules for documents: counts that plain rules use, and how much a text resembles trusted ones.

A text's n-grams of bytes are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one from trusted texts and one from the whole
corpus, give every text a log-likelihood ratio.  Divided by the number of its
n-grams it is compared with one threshold, the same for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.textcols import NOT_SPACE, Texts, distinct_hashes, find_words, hash_spans, kept_rows, mix, shingle_hashes, slices, texts

GRAM_BYTES = 4
BUCKETS = 1 << 16
#: Mean log-likelihood ratio per n-gram below which a text is unlike the trusted ones.
MIN_RATIO = -0.5
_UNITS = 1 << 24  # ratios are summed as whole numbers, so equal texts always get equal sums

_COUNTS = "bucket int, trusted long, corpus long"
RULES = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, ratio double, kept boolean"""
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def gram_buckets(docs: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram inside a document, and where each document's n-grams begin."""
    n = max(len(docs.data) - GRAM_BYTES + 1, 0)
    grams = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        grams = grams << np.uint32(8) | docs.data[k : n + k]
    inside = np.ones(n, bool)
    for k in range(1, GRAM_BYTES):
        edges = docs.bounds[1:-1] - k
        inside[edges[(edges >= 0) & (edges < n)]] = False
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    before = np.concatenate([[0], np.cumsum(inside)])
    return buckets[inside], before[np.minimum(docs.bounds, n)]


def good_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct()


def trusted_ids(labels: DataFrame, limit: int = 20_000) -> DataFrame:
    """Up to ``limit`` of the ``good_ids``, chosen by a hash of the id."""
    return good_ids(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def count_grams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count hashed n-grams in all of ``docs`` and in those whose ``doc_id`` is in ``trusted`` (a bounded number of ids)."""
    chosen = np.sort(np.array([r[0] for r in trusted.select("doc_id").collect()], np.int64))
    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_count, chosen), _COUNTS)
    return counts.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus"))


def _count(chosen: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for rows in slices(batch):
            buckets, starts = gram_buckets(texts(rows.column("text")))
            good = np.isin(rows.column("doc_id").to_numpy(zero_copy_only=False), chosen)
            total[0] += np.bincount(buckets[np.repeat(good, np.diff(starts))], minlength=BUCKETS)
            total[1] += np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(total[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen, pa.int32()), pa.array(total[0, seen]), pa.array(total[1, seen])], ["bucket", "trusted", "corpus"]
    )


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of trusted over corpus probability for each of the fixed number of buckets, one added to every count."""
    found, total = counts.toArrow(), np.ones((2, BUCKETS))
    for row, name in enumerate(("trusted", "corpus")):
        total[row, found.column("bucket").to_numpy()] += found.column(name).to_numpy()
    if total[0].sum() == BUCKETS:
        return np.zeros(BUCKETS)  # nothing is known to be good, so nothing is judged
    shares = np.log(total / total.sum(axis=1, keepdims=True))
    return shares[0] - shares[1]


def apply_rules(docs: DataFrame, counts: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts and verdict for every document's whole text, one row per row of ``docs`` (doc_id, text).

    Words end at ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words inside three-word
    windows that occur more than once.  ``base_failed`` marks texts with fewer
    than ``min_words`` words or more than ``max_repeat_percent`` percent of
    repeated ones.  ``kept`` is false for those and where ``ratio`` is below
    ``min_ratio``.  A null text has no words.  Other columns are ignored.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(partial(_apply, log_ratios(counts), min_words, max_repeat_percent, min_ratio), RULES)


def keep_good(docs: DataFrame, counts: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The documents that the rules of ``apply_rules`` keep, with all their columns."""
    rules = partial(_apply, log_ratios(counts), min_words, max_repeat_percent, min_ratio)
    return kept_rows(docs, rules, lambda found: found.column("kept"))


def repeated_words(words: np.ndarray, starts: np.ndarray, size: int = 3) -> np.ndarray:
    """Per document, the words inside ``size``-word windows that it holds at least twice."""
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    windows = shingle_hashes(words, size)
    whole = doc[: len(windows)] == doc[size - 1 :] if len(windows) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    _, _, which = distinct_hashes(mix(windows[at] ^ mix(doc[at].astype(np.uint64))))
    twice = at[np.bincount(which)[which] > 1] if len(at) else at
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[twice + k] = True
    return np.bincount(doc[covered], minlength=len(starts) - 1)


def duplicate_lines(docs: Texts) -> np.ndarray:
    """Per document, the lines with a word that equal an earlier line."""
    lines = find_words(docs, np.arange(256) != 0x0A)
    words = np.concatenate([[0], np.cumsum(NOT_SPACE[docs.data])])
    filled = words[lines.ends] > words[lines.starts]
    hashes = hash_spans(docs.data, lines.starts[filled], lines.ends[filled])
    doc = lines.doc[filled]
    _, first, which = distinct_hashes(mix(hashes ^ mix(doc.astype(np.uint64))))
    size = len(docs.bounds) - 1
    return np.bincount(doc, minlength=size) - np.bincount(doc[first], minlength=size)


def _apply(ratios: np.ndarray, min_words: int, max_repeat: int, min_ratio: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    units = np.rint(ratios * _UNITS).astype(np.int64)
    for batch in batches:
        for rows in slices(batch):
            docs = texts(rows.column("text"))
            size = rows.num_rows
            words = find_words(docs, NOT_SPACE)
            starts = np.searchsorted(words.doc, np.arange(size + 1))
            within = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[docs.bounds])
            n_words = np.diff(starts)
            repeats = repeated_words(hash_spans(docs.data, words.starts, words.ends), starts)
            buckets, grams = gram_buckets(docs)
            total = np.diff(np.concatenate([[0], np.cumsum(units[buckets])])[grams])
            ratio = total / _UNITS / np.maximum(np.diff(grams), 1)
            failed = (n_words < min_words) | (100 * repeats > max_repeat * n_words)
            columns = [
                n_words,
                within(NOT_SPACE[docs.data] & ((docs.data & 0xC0) != 0x80)),
                within(_SYMBOL[docs.data]),
                duplicate_lines(docs),
                repeats,
                failed,
                ratio,
                ~failed & (ratio >= min_ratio),
            ]
            names = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed ratio kept".split()
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x) for x in columns)], names)
