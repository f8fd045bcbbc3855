"""Compression of embeddings to short codes: each part of a vector is replaced by its nearest codebook entry.

Vectors lie in blocks of neighbours along a Hilbert curve.  A block keeps the
smallest and largest value (its box) and the sum of every component.  Distances
between the box and the codebook entries show which entries can be nearest to
anything in the block.  Often one is left, and the block's stored sums serve as
they are; else only the few left are compared, in exact whole numbers.  So
codes and codebooks don't depend on how vectors fall into blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.dimensions import join_summary
from pvflow.llm.storage import stored
from pvflow.llm.vectors import matrix, summed

BLOCK_ROWS = 1024
CURVE_BITS = 7
#: Entries must be smaller than this, so that squared distances fit a long.
MOST = 1 << 27


def hilbert_index(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with whole coordinates below ``2 ** bits``, a row each."""
    axes = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of ever smaller cubes
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    out = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            out = (out << 1) | ((axis >> level) & 1)
    return out


def _with_curve(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """Add ``curve``: each vector's place along the curve through the sums of its parts."""
    width = length // parts
    totals = [F.aggregate(F.slice("vector", k * width + 1, width), F.lit(0).cast("long"), lambda a, x: a + x) for k in range(parts)]
    ranges = rows.select(F.array(*totals).alias("t")).agg(*[f(F.col("t")[k]) for k in range(parts) for f in (F.min, F.max)]).first()
    low, high = np.array(ranges[::2], float), np.array(ranges[1::2], float)
    scale = (2**CURVE_BITS - 1) / np.maximum(high - low, 1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix(batch.column("vector"), length).reshape(-1, parts, width).sum(axis=2)
            yield batch.append_column("curve", pa.array(hilbert_index(((sums - low) * scale).astype(np.int64))))

    return rows.mapInArrow(placed, f"{_ddl(rows)}, curve long")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def vector_blocks(spark: SparkSession, vectors: DataFrame, length: int, parts: int = 8) -> DataFrame:
    """Sort vectors (key, label, vector) along the curve and store them in blocks with boxes and sums.

    Vectors at one place of the curve are dealt out by key, so a vector that
    many rows share fills several tasks.
    """
    kinds = dict(vectors.dtypes)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                values = matrix(block.column("vector"), length)
                if np.abs(values).max() >= MOST:
                    raise ValueError("a vector has an entry too large to code exactly")
                one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                yield pa.record_batch({
                    "keys": one(block.column("key")),
                    "labels": one(block.column("label")),
                    "vectors": pa.array([values.astype("<i4").tobytes()]),
                    "low": one(pa.array(values.min(axis=0))),
                    "high": one(pa.array(values.max(axis=0))),
                    "sums": one(pa.array(values.sum(axis=0))),
                })

    ordered = _with_curve(vectors, length, parts).repartitionByRange("curve", "key").sortWithinPartitions("curve", "key").drop("curve")
    columns = f"keys array<{kinds['key']}>, labels array<{kinds['label']}>, vectors binary, low array<long>, high array<long>, sums array<long>"
    return stored(spark, ordered.mapInArrow(gathered, columns), "vector-blocks")


def _shortlists(low: np.ndarray, high: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """For each part and entry, whether the entry can be nearest to a vector inside the box."""
    below, above = low[:, None] - codebooks, codebooks - high[:, None]
    nearest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each row's nearest entry (the first of equals) and its squared distance."""
    apart = np.stack([np.square(values - entry).sum(axis=1) for entry in entries])
    best = apart.argmin(axis=0)
    return best, apart[best, np.arange(len(values))]


def _blocks(batch: pa.RecordBatch, length: int, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's row, its vectors (vector, part, component), box and sums."""
    low, high, sums = (matrix(batch.column(x), length).reshape(-1, parts, length // parts) for x in ("low", "high", "sums"))
    for row, raw in enumerate(batch.column("vectors")):
        values = np.frombuffer(raw.as_buffer(), "<i4").astype(np.int64).reshape(-1, parts, length // parts)
        yield row, values, low[row], high[row], sums[row]


def fit_codebooks(blocks: DataFrame, start: np.ndarray, rounds: int = 6) -> np.ndarray:
    """Improve codebooks (part, entry, component): each round replaces every entry by the rounded-down mean of what it is nearest to.

    Entries that are nearest to nothing stay as they are.
    """
    parts, entries, width = start.shape
    codebooks = start
    boxes = blocks.select("vectors", "low", "high", "sums")
    for _ in range(rounds):

        def gained(batch: pa.RecordBatch, codebooks: np.ndarray = codebooks) -> np.ndarray:
            total = np.zeros((parts, entries, width + 1), np.int64)  # last: the count
            for _, values, low, high, sums in _blocks(batch, parts * width, parts):
                for part, possible in enumerate(_shortlists(low, high, codebooks)):
                    chosen = np.flatnonzero(possible)
                    if len(chosen) == 1:
                        total[part, chosen[0], :width] += sums[part]
                        total[part, chosen[0], width] += len(values)
                        continue
                    own = np.ascontiguousarray(values[:, part])
                    best, _ = _nearest(own, codebooks[part, chosen])
                    for k, entry in enumerate(chosen):
                        mine = best == k
                        total[part, entry, :width] += own[mine].sum(axis=0)
                        total[part, entry, width] += mine.sum()
            return total.ravel()

        total = summed(boxes, parts * entries * (width + 1), gained, exact=True).reshape(parts, entries, width + 1)
        count = total[:, :, width:]
        codebooks = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)
    return codebooks


def assign_codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each vector's code (two hex digits a part) and squared distance from what the code stands for: key, label, code, error."""
    parts, entries, width = codebooks.shape
    digits = np.array([b"%02x" % k for k in range(entries)])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, low, high, _ in _blocks(batch, parts * width, parts):
                code, error = np.empty((len(values), parts), np.int64), np.zeros(len(values), np.int64)
                for part, possible in enumerate(_shortlists(low, high, codebooks)):
                    chosen = np.flatnonzero(possible)
                    best, apart = _nearest(np.ascontiguousarray(values[:, part]), codebooks[part, chosen])
                    code[:, part] = chosen[best]
                    error += apart
                text = np.ascontiguousarray(digits[code]).view(f"S{2 * parts}").ravel()
                own = [batch.column(x).slice(row, 1).flatten() for x in ("keys", "labels")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(text.astype(str), pa.string()), pa.array(error)], ["key", "label", "code", "error"])

    kinds = {name: kind.removeprefix("array<")[:-1] for name, kind in blocks.dtypes}
    return blocks.select("keys", "labels", "vectors", "low", "high", "sums").mapInArrow(
        coded, f"key {kinds['keys']}, label {kinds['labels']}, code string, error long"
    )


def compress_vectors(spark: SparkSession, vectors: DataFrame, length: int, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Code whole-number vectors (key, label, vector) of one ``length``, a multiple of ``parts``.

    Codebooks start from the vectors with the smallest keys (the smaller vector
    first where keys repeat); a table with fewer than ``entries`` vectors has
    smaller codebooks.  Returns the coded rows and the codebooks.
    """
    if length % parts:
        raise ValueError(f"vectors of {length} entries can't be cut into {parts} equal parts")
    if not length:
        kinds = dict(vectors.dtypes)
        none = f"key {kinds['key']}, label {kinds['label']}, code string, error long"
        return spark.createDataFrame([], none), np.empty((parts, 0, 0), np.int64)
    first = vectors.select("key", "vector").orderBy("key", "vector").limit(entries).collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    blocks = vector_blocks(spark, vectors, length, parts)
    codebooks = fit_codebooks(blocks, start, rounds)
    return stored(spark, assign_codes(blocks, codebooks), "vector-codes"), codebooks


def code_report(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Coded rows with the error summed over their label (null labels together) and a digest of the codebooks."""
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = join_summary(coded, by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("key", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
