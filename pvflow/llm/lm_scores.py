"""Score documents by cross-entropy difference between a target and a background language model.

Both models count pairs of neighbouring pieces of one shared vocabulary: the
background over the whole corpus, the target over trusted documents.  They are
matched in order and smoothing.  A document's score is the mean loss of its
pieces under the target minus that under the background; low scores mark texts
that read like the target.

Trusted documents are dealt into two halves, with a target model each.  Every
document is scored by the half that it isn't in, so none is scored by a model
that has seen it, and good texts score alike whether or not they are trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm.pieces import SLICE_PIECES, encode_pieces, vocabulary
from pvflow.llm.storage import stored
from pvflow.llm.textcols import distinct_hashes, slices

#: Pairs held by one task while it counts, and pairs that tasks may hold while they score.
PAIRS_IN_MEMORY = 2_000_000
MODELS = ("target_0", "target_1", "corpus")
_COUNTS = "pair long, target_0 long, target_1 long, corpus long"
_PRIOR = 10.0

SCORES = "doc_id long, n_tokens long, target_loss double, corpus_loss double, score double"


def _pairs(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all (previous, current) pairs, ``size`` standing before a text's first piece, and the pieces per text."""
    ids = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    previous = np.empty_like(ids)
    previous[1:] = ids[:-1]
    previous[(np.cumsum(counts) - counts)[counts > 0]] = size
    return previous * (size + 1) + ids, counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, "piece_ids", SLICE_PIECES)


def count_pairs(encoded: DataFrame, trusted: DataFrame, size: int) -> DataFrame:
    """Count neighbouring pieces in all of ``encoded`` (doc_id, piece_ids, half) and in each half of the documents listed in ``trusted``.

    Both may be of any size.
    """
    good = trusted.select(F.col("doc_id").cast("long")).distinct().withColumn("good", F.lit(True))
    flagged = encoded.join(good.hint("shuffle_hash"), "doc_id", "left")  # the pieces need no sorting
    half = F.when(F.col("good"), F.col("half")).otherwise(-1).alias("half")
    counts = flagged.select("piece_ids", half).mapInArrow(partial(_count, size), _COUNTS)
    return counts.groupBy("pair").agg(*[F.sum(x).alias(x) for x in MODELS])


def _count(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.empty((1 + len(MODELS), 0), np.int64)
    for rows in _slices(batches):
        pairs, counts = _pairs(rows.column("piece_ids"), size)
        half = np.repeat(rows.column("half").to_numpy(), counts)
        found, _, which = distinct_hashes(pairs)
        new = np.stack([found, *(np.bincount(x, minlength=len(found)) for x in (which[half == 0], which[half == 1], which))])
        held = _merged(np.concatenate([held, new], axis=1))
        if held.shape[1] > PAIRS_IN_MEMORY:
            yield _as_rows(held)
            held = held[:, :0]
    yield _as_rows(held)


def _merged(held: np.ndarray) -> np.ndarray:
    """Add up columns of the same pair."""
    if not held.shape[1]:
        return held
    held = held[:, np.argsort(held[0])]
    first = np.flatnonzero(np.diff(held[0], prepend=-1))
    return np.stack([held[0, first], *(np.add.reduceat(x, first) for x in held[1:])])


def _as_rows(held: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", *MODELS])


def pair_losses(counts: DataFrame, size: int) -> DataFrame:
    """Loss of every counted pair under each model: the pair's share, mixed with the share of its second piece alone."""
    model = counts.withColumns({"previous": F.expr(f"pair div {size + 1}"), "current": F.expr(f"pair % {size + 1}")})
    named = lambda tail: [F.sum(x).alias(f"{x}_{tail}") for x in MODELS]
    total = counts.agg(*named("all"))
    # One row per piece of the vocabulary and one row of totals.
    model = model.join(F.broadcast(model.groupBy("previous").agg(*named("before"))), "previous")
    model = model.join(F.broadcast(model.groupBy("current").agg(*named("alone"))), "current")
    model = model.join(F.broadcast(total), F.lit(True))
    loss = lambda x: -F.log(
        (F.col(x) + _PRIOR * (F.col(f"{x}_alone") + 1) / (F.col(f"{x}_all") + size)) / (F.col(f"{x}_before") + _PRIOR)
    )
    return model.select("pair", *[loss(x).alias(x) for x in MODELS])


def score_documents(
    spark: SparkSession, docs: DataFrame, trusted: DataFrame, model_file: str, pairs_in_memory: int = PAIRS_IN_MEMORY
) -> DataFrame:
    """Cross-entropy difference of every document's whole text, one row per row of ``docs`` (doc_id, text).

    The models' table grows with the corpus.  Up to ``pairs_in_memory`` pairs,
    every task holds it; beyond that it is joined to the documents' pairs, with
    the same result.  Losses and score are null for texts that are null or
    empty.  Other columns are ignored.
    """
    size = vocabulary(model_file).size
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    encoded = stored(spark, encode_pieces(docs, model_file).select("doc_id", "piece_ids", half), "pieces")
    model = stored(spark, pair_losses(stored(spark, count_pairs(encoded, trusted, size), "pair-counts"), size), "pair-losses")
    if model.count() <= pairs_in_memory:
        table = model.toArrow()
        order = np.argsort(table.column("pair").to_numpy())
        held = tuple(table.column(x).to_numpy()[order] for x in ("pair", *MODELS))
        return encoded.mapInArrow(partial(_score, spark.sparkContext.broadcast(held), size), SCORES)
    rows = encoded.withColumn("row", F.monotonically_increasing_id())
    rows = stored(spark, rows, "numbered-pieces")
    pairs = rows.mapInArrow(partial(_row_pairs, size), "row long, pair long, times long")
    sums = pairs.join(model, "pair").groupBy("row").agg(
        *(F.sum(F.col("times") * F.col(x)).alias(x) for x in MODELS)
    )
    tokens = F.greatest(F.size("piece_ids"), F.lit(0)).cast("long")
    scored = rows.select("row", "doc_id", "half", tokens.alias("n_tokens")).join(sums, "row", "left")
    unseen = F.when(F.col("half") == 0, F.col("target_1")).otherwise(F.col("target_0"))
    target, corpus = unseen / F.col("n_tokens"), F.col("corpus") / F.col("n_tokens")
    return scored.select("doc_id", "n_tokens", target.alias("target_loss"), corpus.alias("corpus_loss"), (target - corpus).alias("score"))


def _row_pairs(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of every row and how often it holds them."""
    for rows in _slices(batches):
        pairs, counts = _pairs(rows.column("piece_ids"), size)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((pairs, owner))
        pairs, owner = pairs[order], owner[order]
        first = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
        times = np.diff(first, append=len(pairs))
        row = rows.column("row").to_numpy()[owner[first]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, pairs[first], times)], ["row", "pair", "times"])


def _score(shared, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, *losses = shared.value
    for rows in _slices(batches):
        pairs, counts = _pairs(rows.column("piece_ids"), size)
        found, _, which = distinct_hashes(pairs)
        at = np.searchsorted(known, found)
        cuts = np.concatenate([[0], np.cumsum(counts)])
        sums = [np.diff(np.concatenate([[0.0], np.cumsum(x[at][which])])[cuts]) for x in losses]
        empty = counts == 0
        unseen = np.where(rows.column("half").to_numpy() == 0, sums[1], sums[0])
        target, corpus = (np.divide(x, counts, where=~empty, out=np.zeros(len(counts))) for x in (unseen, sums[2]))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(counts), *(pa.array(x, mask=empty) for x in (target, corpus, target - corpus))],
            ["doc_id", "n_tokens", "target_loss", "corpus_loss", "score"],
        )
