"""Shapley values of boosted trees: how far each feature moves a prediction from the model's average output.

A set of features is worth the model's expected output when only they are
known.  Where a tree splits on a known feature the row's value decides;
elsewhere both branches count, by the share of training rows that took them.

So a leaf is worth its value times one factor per feature: for a known feature
1 or 0, whether the row meets all of the leaf's conditions on it, and for an
unknown one the share of training rows that these conditions let through.
Averaging such a product over all orders of the features is an integral of a
polynomial, which a few Gauss-Legendre points give exactly.  A leaf's effects
then depend only on which features meet its conditions, so a task tabulates
them once for all 2^features cases and only looks them up for its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.operators.models import with_vector
from pvflow.schemas import FEATURE_COLUMNS

#: A tree's table has 2^features rows per leaf.
MAX_FEATURES = 12
ROWS_AT_ONCE = 1024


@dataclass
class Leaves:
    """Leaves of one tree: what each adds to the output, and its conditions ``low < x <= high`` per feature.

    ``share`` is the share of training rows that the conditions on a feature let through.
    """

    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def expected(self) -> float:
        """The tree's output when no feature is known."""
        return float((self.value * self.share.prod(axis=1)).sum())

    def effects(self) -> np.ndarray:
        """Effect of each feature, per leaf and per set of features (as bits) that meet the leaf's conditions."""
        n = self.share.shape[1]
        met = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
        points, weights = np.polynomial.legendre.leggauss(n // 2 + 1)
        found = np.zeros((len(self.value), 1 << n, n))
        for t, weight in zip((points + 1) / 2, weights / 2):
            factors = t * met + (1 - t) * self.share[:, None, :]
            for i in range(n):
                found[:, :, i] += weight * np.delete(factors, i, axis=2).prod(axis=2)
        return found * (met - self.share[:, None, :]) * self.value[:, None, None]


def tree_leaves(model: GBTRegressionModel, nodes: DataFrame) -> list[Leaves]:
    """The leaves of every tree; ``nodes`` are the node rows of the saved model, as many as its settings allow."""
    trees: dict[int, dict] = {}
    for row in nodes.select("treeID", "nodeData.*").collect():
        trees.setdefault(row["treeID"], {})[row["id"]] = row
    return [_leaves(trees[k], weight, model.numFeatures) for k, weight in enumerate(model.treeWeights)]


def _leaves(tree: dict, weight: float, n: int) -> Leaves:
    found, open_nodes = [], [(0, np.full(n, -np.inf), np.full(n, np.inf), np.ones(n))]
    while open_nodes:
        number, low, high, share = open_nodes.pop()
        node = tree[number]
        if node["leftChild"] < 0:
            found.append((weight * node["prediction"], low, high, share))
            continue
        feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        for side, child in ((0, node["leftChild"]), (1, node["rightChild"])):
            bounds, passed = [low.copy(), high.copy()], share.copy()
            if side:
                bounds[0][feature] = max(low[feature], threshold)
            else:
                bounds[1][feature] = min(high[feature], threshold)
            passed[feature] *= tree[child]["impurityStats"][0] / node["impurityStats"][0]  # numbers of training rows
            open_nodes.append((child, *bounds, passed))
    return Leaves(*(np.array(column) for column in zip(*found)))


def _explain(trees: list[Leaves], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = [tree.effects() for tree in trees]
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            x = rows.column("features").flatten().to_numpy().reshape(len(rows), -1)
            total = np.zeros_like(x)
            for tree, table in zip(trees, tables):
                met = np.zeros((len(x), len(tree.value)), np.int64)
                for i in range(x.shape[1]):
                    met |= ((x[:, i, None] > tree.low[:, i]) & (x[:, i, None] <= tree.high[:, i])).astype(np.int64) << i
                total += table[np.arange(len(tree.value)), met].sum(axis=1)
            effects = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, effects], [*rows.schema.names, "effects"])


def explain_predictions(model: GBTRegressionModel, nodes: DataFrame, examples: DataFrame, features=tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Each example's prediction, the model's ``base`` output and the effect of every feature, which add up to the prediction.

    ``examples`` are labelled examples as the model was fitted on.  Repeated rows stay repeated.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"at most {MAX_FEATURES} features can be explained, not {len(features)}")
    trees = tree_leaves(model, nodes)
    scored = model.transform(with_vector(examples)).select(
        "date_time", "plant_id", "source_key", F.col("label").alias("ac_power"), "prediction", "features"
    )
    explained = scored.mapInArrow(partial(_explain, trees), scored.select("*", F.col("features").alias("effects")).schema)
    return explained.select(
        "date_time",
        "plant_id",
        "source_key",
        "ac_power",
        "prediction",
        F.lit(sum(tree.expected() for tree in trees)).alias("base"),
        *[F.col("effects")[i].alias(f"{name}_effect") for i, name in enumerate(features)],
    )


def effect_importances(explained: DataFrame, features=tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Each feature's mean absolute effect over all explained rows, in the target's unit."""
    means = explained.agg(*[F.avg(F.abs(F.col(f"{name}_effect"))).alias(name) for name in features])
    return means.unpivot([], list(features), "feature", "importance")
