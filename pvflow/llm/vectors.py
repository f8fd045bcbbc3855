"""Embedding columns: usable vectors on an integer grid, and sums that tasks add up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector with entries, none of them null, NaN or infinite."""
    bound = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < bound))
    return vector.isNotNull() & (F.size(vector) > 0) & usable


def on_grid(vector: Column, steps: int, origin: int = 0) -> Column:
    """Each entry as the whole number of ``1 / steps`` at or below it, plus ``origin``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(steps))) + F.lit(origin).cast("long"))


def grid_vectors(rows: DataFrame, column: str, steps: int, origin: int = 0) -> tuple[DataFrame, int]:
    """``rows`` with ``column`` on the integer grid, and the vectors' length (0 without any).

    Rows whose vector is null or empty or holds null, NaN or infinite entries
    are left out, and so are vectors shorter than the longest.
    """
    usable = rows.where(finite(F.col(column)))
    length = usable.agg(F.max(F.size(column))).first()[0] or 0
    return usable.where(F.size(column) == length).withColumn(column, on_grid(F.col(column), steps, origin)), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """A list column of equally long vectors as an array with a row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def summed(rows: DataFrame, size: int, partial: Callable[[pa.RecordBatch], np.ndarray], exact: bool = False) -> np.ndarray:
    """The sum of the ``size`` numbers that ``partial`` makes of each batch, over all rows.

    Each task adds up its own batches first, so a task sends ``size`` numbers however
    many rows it reads.  ``exact`` sums whole numbers, otherwise doubles.
    """
    kind = np.int64 if exact else np.float64

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            if batch.num_rows:
                total += partial(batch)
        yield pa.record_batch({"place": np.arange(size, dtype=np.int32), "value": total})

    parts = rows.mapInArrow(of_task, f"place int, value {'long' if exact else 'double'}")
    out = np.zeros(size, kind)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out
