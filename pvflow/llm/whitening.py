"""Whitening of embeddings: principal components scaled to unit variance, from distributed centred products.

The covariance matrix is never formed.  Every step of the eigenvalue search
asks Spark for the product of the covariance with a few vectors: each task
centres its rows exactly, in whole numbers, and adds up its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pvflow.llm.eigenpairs import largest_eigenpairs
from pvflow.llm.storage import stored
from pvflow.llm.vectors import matrix, summed

#: Components whose variance is a smaller share of the total are rounding, not data.
LEAST_SHARE = 1e-12
#: Whole numbers from here on don't fit a long.
LONG_END = 2.0**63


class Whitening(NamedTuple):
    """A fitted transform: components are columns, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _from_mean(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector's distance from the mean, in exact whole numbers."""
    return n * vectors - sums


def fit_whitening(spark: SparkSession, vectors: DataFrame, column: str, length: int, components: int = 16) -> Whitening:
    """Fit on whole-number vectors of one ``length``, each distinct vector counted once.

    The distinct vectors are stored once in the shared folder; every product
    reads them there.  ``identity_error`` is the largest absolute entry of the
    whitened vectors' covariance minus the identity, taken in a pass of its
    own.  Without vectors, or if all are equal, there are no components.
    """
    fit_list = stored(spark, vectors.select(column).distinct(), "distinct-vectors")

    def count_and_sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(matrix(batch.column(0), length).sum(axis=0), batch.num_rows)

    *sums, n = summed(fit_list, length + 1, count_and_sums, exact=True).tolist()
    sums = np.array(sums, np.int64)
    if not n:
        return Whitening(0, sums, np.empty((length, 0)), np.empty(0), 0.0, 0.0)

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def share(batch: pa.RecordBatch) -> np.ndarray:
            centred = _from_mean(matrix(batch.column(0), length), n, sums) / n
            return (centred.T @ (centred @ block)).ravel()

        return summed(fit_list, block.size, share).reshape(block.shape) / n

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([np.square(_from_mean(matrix(batch.column(0), length), n, sums) / n).sum()])

    total = float(summed(fit_list, 1, squares)[0]) / n
    if not total:
        return Whitening(n, sums, np.empty((length, 0)), np.empty(0), 0.0, 0.0)
    variances, found = largest_eigenpairs(covariance_times, length, components)
    real = variances > LEAST_SHARE * total
    variances, found = variances[real], found[:, real]
    scaled = found / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(variances))).max()
    return Whitening(n, sums, found, variances, total, float(error))


def whiten(vectors: DataFrame, key: str, column: str, length: int, fitted: Whitening) -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate, with the fit's figures beside it.

    ``deviation`` is the exact squared distance from the mean times ``n``
    squared; it is null where that exceeds a long.
    """
    count = len(fitted.variances)
    turn = fitted.components / np.sqrt(fitted.variances)
    explained = fitted.variances / fitted.total_variance if count else fitted.variances

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (rows := batch.num_rows) or not count:
                continue
            apart = _from_mean(matrix(batch.column(1), length), fitted.n, fitted.sums)
            too_large = np.square(apart.astype(float)).sum(axis=1) >= 0.999 * LONG_END
            deviation = pa.array(np.square(apart).sum(axis=1), mask=too_large)
            each = np.repeat(np.arange(rows), count)
            yield pa.record_batch({
                key: batch.column(0).take(pa.array(each)),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                "n": np.full(rows * count, fitted.n),
                "deviation": deviation.take(pa.array(each)),
                "whitened": ((apart / fitted.n) @ turn).ravel(),
                "explained": np.tile(explained, rows),
                "identity_error": np.full(rows * count, fitted.identity_error),
            })

    kind = dict(vectors.dtypes)[key]
    columns = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.select(key, column).mapInArrow(projected, columns)
