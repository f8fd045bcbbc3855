"""Effects of features on boosted predictions, against the definition of Shapley values on made-up readings."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvflow.operators import explanations, models
from pvflow.plans import training
from pvflow.schemas import FEATURE_COLUMNS
from tests.test_models_and_export import _examples


def _read_tree(text):
    """Nested (feature, threshold, left, right) or a leaf's value, from a tree's printed form."""
    lines = iter([line.strip() for line in text.splitlines()[1:] if line.strip()])

    def node():
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split()[-1])
        feature, threshold = int(line.split()[2]), float(line.split()[4].rstrip(")"))
        left = node()
        next(lines)
        return feature, threshold, left, node()

    return node()


def _worth(tree, known, x, train):
    """Expected output for the row ``x`` when only the features ``known`` are known."""
    if isinstance(tree, float):
        return tree
    feature, threshold, left, right = tree
    goes_left = train[:, feature] <= threshold
    if feature in known:
        side, rows = (left, goes_left) if x[feature] <= threshold else (right, ~goes_left)
        return _worth(side, known, x, train[rows])
    return goes_left.mean() * _worth(left, known, x, train[goes_left]) + (~goes_left).mean() * _worth(right, known, x, train[~goes_left])


def _shapley(worth, n):
    found = []
    for i in range(n):
        others = [j for j in range(n) if j != i]
        found.append(sum(
            (worth({*s, i}) - worth(set(s))) / (n * comb(n - 1, k)) for k in range(n) for s in combinations(others, k)
        ))
    return found


def test_effects_follow_the_definition(spark, tmp_path):
    examples = _examples(spark, 200, seed=5).persist()
    model = models.fit_gbt(examples, maxIter=3, maxDepth=4)
    model.save(f"{tmp_path}/model")
    nodes = spark.read.parquet(f"{tmp_path}/model/data")
    some = examples.limit(6).unionByName(examples.limit(1))  # with a repeated row
    found = explanations.explain_predictions(model, nodes, some.orderBy("ts")).collect()
    train = np.array([r["features"] for r in examples.collect()])
    trees = [(w, _read_tree(t.toDebugString)) for t, w in zip(model.trees, model.treeWeights)]
    inputs = {(r["date_time"], r["source_key"], r["label"]): r["features"] for r in some.collect()}
    assert len(found) == 7
    for row in found:
        x = inputs[row["date_time"], row["source_key"], row["ac_power"]]
        worth = lambda known: sum(w * _worth(tree, known, x, train) for w, tree in trees)
        effects = [row[f"{name}_effect"] for name in FEATURE_COLUMNS]
        assert effects == pytest.approx(_shapley(worth, 7), abs=1e-8)
        assert row["base"] == pytest.approx(worth(set()))
        assert row["base"] + sum(effects) == pytest.approx(row["prediction"])


def test_main_model_is_explained_on_its_test_rows(spark, tmp_path):
    examples = _examples(spark, 300, seed=6).persist()
    result = training.explain_main(examples, str(tmp_path), {"maxIter": 4, "maxDepth": 6})
    effects = [F.col(f"{name}_effect") for name in FEATURE_COLUMNS]
    off = F.abs(F.col("base") + sum(effects, F.lit(0.0)) - F.col("prediction"))
    row = result.explanations.agg(F.count("*"), F.max(off), F.count_distinct("base")).first()
    assert row[0] == training.main_split(examples).test_rows and row[1] < 1e-6 and row[2] == 1
    sizes = {r["feature"]: r["importance"] for r in result.importances.collect()}
    means = result.explanations.agg(*[F.avg(F.abs(e)) for e in effects]).first()
    assert sizes == pytest.approx(dict(zip(FEATURE_COLUMNS, means)))


def test_a_model_without_splits_has_no_effects(spark, tmp_path):
    flat = _examples(spark, 20).withColumn("label", F.lit(5.0))
    result = training.explain_main(flat, str(tmp_path), {"maxIter": 2, "maxDepth": 2})
    row = result.explanations.first()
    assert row["base"] == row["prediction"] == 5.0
    assert all(row[f"{name}_effect"] == 0 for name in FEATURE_COLUMNS)
