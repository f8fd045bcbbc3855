"""Tell the language of a text by unigram piece models that sum over all segmentations.

Every language has its own probabilities over the pieces of one fixed public
vocabulary.  A word's likelihood is the sum over all ways to split it into
pieces, which a forward pass gives without listing them.  Expected piece counts
(forward and backward) fit the probabilities to labelled texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.pieces import SLICE_BYTES, Vocabulary, vocabulary
from pvflow.llm.storage import stored
from pvflow.llm.textcols import SpanCache, distinct_hashes, hash_spans, kept_rows, ragged, slices, span_blocks, strings, texts, with_findings

PREDICTIONS = "doc_id long, lang_pred string, score double, fit double"
UNDETERMINED = "und"
_COUNTS = "lang string, piece int, log_probability double"
_PARTS = "lang string, part string, times long"
_AMOUNTS = "lang string, piece int, amount double"


class Lattice:
    """All pieces found in a list of distinct parts; nodes are the places between characters."""

    def __init__(self, pieces: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts
        text = np.insert(ragged(data, starts, sizes), np.cumsum(sizes), 0x0A).tobytes().decode()
        size = pieces.size
        last, piece = np.divmod(np.fromiter((e * size + x[0] for e, x in pieces.automaton.iter(text)), np.int64), size)
        width = pieces.widths[piece]
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        lengths = characters[ends] - characters[starts]
        self.last = np.cumsum(lengths + 1) - 1  # node at each part's end
        self.first = self.last - lengths
        bare = np.ones(len(text), bool)  # characters that are no piece by themselves count as an unknown piece
        bare[last[width == 1]] = False
        bare[self.last] = False
        alone = np.flatnonzero(bare)
        self.begin = np.concatenate([last + 1 - width, alone])
        self.end = np.concatenate([last + 1, alone + 1])
        self.piece = np.concatenate([piece, np.full(len(alone), pieces.size)])
        self.part = np.searchsorted(self.first, self.begin, side="right") - 1
        self.n_nodes = len(text) + 1

    def sums(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log sum over all paths from each part's start to every node, or from every node to the part's end."""
        source, target = (self.end, self.begin) if backward else (self.begin, self.end)
        origin = self.last if backward else self.first
        step = np.abs(target - origin[self.part])
        order = np.lexsort((target, step))
        source, target, step, weights = source[order], target[order], step[order], weights[order]
        total = np.full((self.n_nodes, weights.shape[1]), -np.inf)
        total[origin] = 0.0
        cuts = np.flatnonzero(np.diff(step, prepend=0, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            heads = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            total[target[a:b][heads]] = np.logaddexp.reduceat(total[source[a:b]] + weights[a:b], heads)
        return total

    def shares(self, logs: np.ndarray) -> np.ndarray:
        """How likely each piece found is to be in its part's segmentation."""
        weights = logs[self.piece][:, None]
        before, after = self.sums(weights), self.sums(weights, backward=True)
        return np.exp(before[self.begin, 0] + weights[:, 0] + after[self.end, 0] - before[self.last, 0][self.part])


def fit_languages(labelled: DataFrame, model_file: str, rounds: int = 3) -> DataFrame:
    """Fit piece probabilities for each language of ``labelled`` (text, lang) to all its texts.

    Rows without a text or language are left out.  Returns a row per language
    and piece; the piece after the vocabulary's last stands for characters
    outside it.
    """
    spark = labelled.sparkSession
    parts = stored(spark, count_parts(labelled, model_file), "language-parts")
    logs: dict[str, np.ndarray] = {}
    for _ in range(rounds + 1):
        shared = spark.sparkContext.broadcast(logs)
        shares = parts.mapInArrow(partial(_expected_pieces, model_file, shared), _AMOUNTS)
        logs = _log_probabilities(shares.groupBy("lang", "piece").agg(F.sum("amount").alias("amount")).toArrow(), vocabulary(model_file).size + 1)
    columns = {
        "lang": pa.array([lang for lang, values in logs.items() for _ in values], pa.string()),
        "piece": pa.array([k for values in logs.values() for k in range(len(values))], pa.int32()),
        "log_probability": pa.array([x for values in logs.values() for x in values], pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns), _COUNTS)


def count_parts(labelled: DataFrame, model_file: str) -> DataFrame:
    """How often each part of text that no piece crosses occurs in each language: lang, part and ``times``.

    Languages repeat their words, so there are far fewer parts than text.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", F.col("text").cast("string"))
    return usable.mapInArrow(partial(_count_parts, model_file), _PARTS).groupBy("lang", "part").agg(F.sum("times").alias("times"))


def _by_language(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for rows in slices(batch, column, SLICE_BYTES):
            for lang in rows.column("lang").unique().to_pylist():
                yield lang, rows.filter(pc.equal(rows.column("lang"), lang))


def _count_parts(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _by_language(batches, "text"):
        docs, starts = vocabulary(model_file).parts(texts(rows.column("text")))
        ends = np.append(starts[1:], len(docs.data))
        _, first, which = distinct_hashes(hash_spans(docs.data, starts, ends))
        parts = pa.array(strings(docs.data, starts[first], ends[first]), pa.string())
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(parts)), parts, pa.array(np.bincount(which))], ["lang", "part", "times"])


def _expected_pieces(model_file: str, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each piece is expected in the parts; without probabilities yet, every piece found counts."""
    pieces, logs, found = vocabulary(model_file), shared.value, {}
    for lang, rows in _by_language(batches, "part"):
        parts, times = texts(rows.column("part")), rows.column("times").to_numpy()
        starts, ends = parts.bounds[:-1], parts.bounds[1:]
        for x in span_blocks(starts, ends):
            lattice = Lattice(pieces, parts.data, starts[x], ends[x])
            amounts = times[x][lattice.part] * (lattice.shares(logs[lang]) if logs else 1.0)
            found[lang] = found.get(lang, 0.0) + np.bincount(lattice.piece, amounts, pieces.size + 1)
    for lang, amounts in found.items():
        piece = np.flatnonzero(amounts)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(piece)), pa.array(piece, pa.int32()), pa.array(amounts[piece])], ["lang", "piece", "amount"]
        )


def _log_probabilities(found: pa.Table, size: int) -> dict[str, np.ndarray]:
    """Per language, log shares of its pieces' amounts, with a tenth of an occurrence added to every piece."""
    logs = {}
    for lang in sorted(found.column("lang").unique().to_pylist()):
        own = found.filter(pc.equal(found.column("lang"), lang))
        counts = np.full(size, 0.1)
        counts[own.column("piece").to_numpy()] += own.column("amount").to_numpy()
        logs[lang] = np.log(counts / counts.sum())
    return logs


def predict_language(docs: DataFrame, model: DataFrame, model_file: str) -> DataFrame:
    """Predict the language of every document's whole text from the text alone.

    Returns doc_id, ``lang_pred`` and ``score``, the share of that language's
    likelihood in the sum over all languages (ties: the first in alphabetical
    order).  ``fit`` is the log likelihood per character, which tells whether
    the text is like that language at all.  Texts that are null or have no
    letter, and any text when the model knows no language, give ``und`` with
    score 0 and no fit.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(_predictor(model, model_file), PREDICTIONS)


def least_fits(labelled: DataFrame, model: DataFrame, model_file: str) -> dict[str, float]:
    """For each language, the lowest fit among its ``labelled`` texts (doc_id, text, lang) that are told rightly."""
    columns = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "lang")
    found = with_findings(columns, _predictor(model, model_file), {"told": ("lang_pred", "string"), "fit": ("fit", "double")})
    return {r["lang"]: r["least"] for r in found.where("told = lang").groupBy("lang").agg(F.min("fit").alias("least")).collect()}


def keep_known_languages(docs: DataFrame, model: DataFrame, model_file: str, min_score: float, least: dict[str, float]) -> DataFrame:
    """The documents in a known language, with all their columns.

    Their language is told with at least ``min_score``, and they fit it no
    worse than the ``least`` fit of its labelled texts.  Texts that are null or
    have no letter go, and so do languages without a ``least`` fit.
    """
    names, bounds = pa.array(list(least), pa.string()), pa.array(list(least.values()), pa.float64())

    def known(found: pa.RecordBatch) -> pa.Array:
        bound = bounds.take(pc.index_in(found.column("lang_pred"), names))
        good = pc.and_(pc.greater_equal(found.column("score"), min_score), pc.greater_equal(found.column("fit"), bound))
        return pc.fill_null(good, False)

    return kept_rows(docs, _predictor(model, model_file), known)


def _predictor(model: DataFrame, model_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    found = model.orderBy("lang", "piece").toArrow()  # a row per language and piece of the vocabulary
    languages = found.column("lang").unique().to_pylist()
    logs = found.column("log_probability").to_numpy().reshape(max(len(languages), 1), -1).T.astype(np.float32)
    shared = model.sparkSession.sparkContext.broadcast((languages, logs))
    return partial(_predict, model_file, uuid.uuid4().hex, shared)


class _Scorer:
    """Log likelihoods of parts of text under every language, computed once per distinct part."""

    def __init__(self, pieces: Vocabulary, logs: np.ndarray):
        self.pieces, self.logs, self.cache = pieces, logs, SpanCache(self._score)

    def _score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lattice = Lattice(self.pieces, data, starts, ends)
        total = lattice.sums(self.logs[lattice.piece])[lattice.last]
        return total.astype(np.float32).ravel(), np.full(len(starts), self.logs.shape[1])

    def likelihoods(self, column: pa.Array) -> np.ndarray:
        docs, starts = self.pieces.parts(texts(column))
        values, _ = self.cache.values_of(docs.data, starts, np.append(starts[1:], len(docs.data))[: len(starts)])
        total = np.zeros((len(starts) + 1, self.logs.shape[1]))
        np.cumsum(values.reshape(len(starts), -1), axis=0, out=total[1:], dtype=np.float64)
        return np.diff(total[np.searchsorted(starts, docs.bounds)], axis=0)


_scorers: dict[str, _Scorer] = {}


def _scorer(model_file: str, run: str, shared) -> _Scorer:
    """The scorer of one prediction run, kept for the worker's later tasks; an earlier run's is dropped."""
    if run not in _scorers:
        _scorers.clear()
        _scorers[run] = _Scorer(vocabulary(model_file), shared.value[1])
    return _scorers[run]


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predict(model_file: str, run: str, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    languages, _ = shared.value
    for batch in batches:
        for rows in slices(batch, size=SLICE_BYTES):
            known = np.array([bool(languages) and _has_letter(x) for x in rows.column("text").to_pylist()])
            names, scores, fit = np.full(len(known), UNDETERMINED, object), np.zeros(len(known)), np.zeros(len(known))
            if known.any():
                logs = _scorer(model_file, run, shared).likelihoods(rows.column("text"))
                best = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                names[known], scores[known] = np.array(languages, object)[best[known]], share[known]
                fit = logs.max(axis=1) / np.maximum(pc.fill_null(pc.utf8_length(rows.column("text")), 0).to_numpy(zero_copy_only=False), 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(fit, mask=~known)],
                ["doc_id", "lang_pred", "score", "fit"],
            )
