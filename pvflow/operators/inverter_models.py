"""A linear model of AC power for every inverter, next to one model for all of them.

Spark ML fits one model a call.  Here a single aggregation gathers means and
covariances of every inverter's examples, and each inverter's elastic net is
solved on its own small matrix.  The penalties are those of the pooled
baseline in :mod:`pvflow.operators.models`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.dimensions import join_summary
from pvflow.functions.metrics import rmse
from pvflow.operators.models import LINEAR_PARAMS
from pvflow.schemas import FEATURE_COLUMNS

INVERTER = ["plant_id", "source_key"]


def elastic_net(inner: np.ndarray, outer: np.ndarray, lasso: float, ridge: float) -> np.ndarray:
    """The w with least ``w·inner·w / 2 - outer·w + lasso·|w| + ridge·w·w / 2``.

    Coordinate steps find out which weights are zero and the signs of the
    others; given those, the weights follow from linear equations.
    """
    inner = inner + ridge * np.eye(len(outer))
    w = np.zeros(len(outer))
    for _ in range(2000):
        for _ in range(10):
            for j, pull in enumerate(outer):
                pull = pull - inner[j] @ w + inner[j, j] * w[j]
                w[j] = np.sign(pull) * max(abs(pull) - lasso, 0.0) / inner[j, j]
        used = w != 0
        exact = np.zeros_like(w)
        exact[used] = np.linalg.solve(inner[np.ix_(used, used)], outer[used] - lasso * np.sign(w[used]))
        slope = np.abs(outer - inner @ exact)[~used]
        if (exact[used] * w[used] > 0).all() and (slope <= lasso * (1 + 1e-9)).all():
            return exact
    return w


def linear_weights(count: int, means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Intercept and weights from the means and (population) covariances of features and, last, the label.

    A constant feature gets weight 0; a constant label gives a constant model.
    """
    spread = np.sqrt(np.diag(covariances) * count / max(count - 1, 1))
    weights = np.zeros(len(means) - 1)
    vary = spread[:-1] > 0
    if spread[-1] > 0 and vary.any():
        scale, penalty, mix = spread[:-1][vary], LINEAR_PARAMS["regParam"], LINEAR_PARAMS["elasticNetParam"]
        inner = covariances[:-1, :-1][np.ix_(vary, vary)] / np.outer(scale, scale)
        outer = covariances[:-1, -1][vary] / scale
        weights[vary] = elastic_net(inner, outer, penalty * mix, penalty * (1 - mix) / spread[-1]) / scale
    return np.append(means[-1] - weights @ means[:-1], weights)


def fit_linear_by_group(train: DataFrame, group: list[str], features: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """One linear model per ``group`` of labelled examples: the group, train_rows and weights (intercept first)."""
    values = [F.col("features")[k] for k in range(features)] + [F.col("label")]
    pairs = [(i, j) for i in range(features + 1) for j in range(i + 1)]
    moments = train.groupBy(*group).agg(
        F.count("*").alias("train_rows"),
        F.array(*[F.avg(v) for v in values]).alias("means"),
        F.array(*[F.covar_pop(values[i], values[j]) for i, j in pairs]).alias("covariances"),
    )

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = []
            for count, means, flat in zip(batch.pop("train_rows"), batch.pop("means"), batch.pop("covariances")):
                full = np.zeros((features + 1, features + 1))
                for (i, j), value in zip(pairs, flat):
                    full[i, j] = full[j, i] = value
                weights.append((count, linear_weights(count, np.asarray(means), full)))
            yield batch.assign(train_rows=[n for n, _ in weights], weights=[w for _, w in weights])

    kinds = dict(train.dtypes)
    return moments.mapInPandas(solved, ", ".join([*(f"{c} {kinds[c]}" for c in group), "train_rows bigint", "weights array<double>"]))


def compare_with_pooled(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per inverter with rows on both sides: its own model's and the pooled model's error on its test rows."""
    pooled = fit_linear_by_group(train, []).first()["weights"]
    own = fit_linear_by_group(train, INVERTER)
    own = own.select(*[F.col(c).alias(f"_{c}") for c in INVERTER], "train_rows", "weights")
    scored = join_summary(test, own, (F.col("plant_id").eqNullSafe(F.col("_plant_id"))) & (F.col("source_key").eqNullSafe(F.col("_source_key"))))

    def residual(weights):
        return F.col("label") - sum((weights[k + 1] * F.col("features")[k] for k in range(len(pooled) - 1)), weights[0])

    return scored.groupBy(*INVERTER, "train_rows").agg(
        F.count("*").alias("test_rows"),
        rmse(residual(F.col("weights"))).alias("own_rmse"),
        rmse(residual([F.lit(w) for w in pooled])).alias("pooled_rmse"),
    )
