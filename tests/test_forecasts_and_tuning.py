"""Forecasts, per-inverter models and the choice of settings, against plain loops and solvers on made-up readings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pvflow.operators import inverter_models, models
from pvflow.schemas import CLEAN_COLUMNS, CLEAN_TYPES, ddl
from tests.test_models_and_export import _examples, _objective

T0 = dt.datetime(2024, 5, 1)
STEP = dt.timedelta(minutes=15)
FAST = {"maxIter": 2, "maxDepth": 2}


def clean_rows(spark, values):
    """Clean rows (inverter, interval number, ac_power, irradiation) with measures that tell the interval."""
    rows = []
    for key, k, ac, irradiation in values:
        ts = T0 + k * STEP
        rows.append((str(ts), 1, key, float(ac), float(k), 20.0, 30.0, float(irradiation), ts.hour, ts.day, ts.month))
    return spark.createDataFrame(rows, ddl([(c, CLEAN_TYPES[c]) for c in CLEAN_COLUMNS]))


def test_grouped_linear_models_reach_the_minimum(spark):
    groups = [_examples(spark, 60 + 40 * k, seed=k, noise=20.0).drop("source_key").selectExpr("*", f"'i{k}' as source_key") for k in range(3)]
    train = groups[0].unionByName(groups[1]).unionByName(groups[2])
    fitted = {r["source_key"]: r for r in inverter_models.fit_linear_by_group(train, inverter_models.INVERTER).collect()}
    for k, own in enumerate(groups):
        data = own.collect()
        x, y = np.array([r["features"] for r in data]), np.array([r["label"] for r in data])
        best = LinearRegression(featuresCol="_vec", labelCol="label", regParam=0.1, elasticNetParam=0.5, solver="normal", maxIter=20000, tol=1e-15).fit(models.with_vector(own))
        row = fitted[f"i{k}"]
        assert row["train_rows"] == len(data)
        reached = _objective(x, y, row["weights"][0], np.array(row["weights"][1:]))
        assert reached <= _objective(x, y, best.intercept, best.coefficients.toArray()) * (1 + 1e-8)


def test_constant_labels_and_single_rows(spark):
    rows = [([float(k)] * 7, 5.0, "constant") for k in range(4)] + [([1.0] * 7, 2.0, "single")]
    train = spark.createDataFrame(rows, "features array<double>, label double, source_key string").selectExpr("*", "1L as plant_id")
    test = train.where("source_key != 'single' or label > 0").selectExpr("features", "label + 1 as label", "source_key", "plant_id")
    found = {r["source_key"]: r for r in inverter_models.compare_with_pooled(train, test).collect()}
    assert found["constant"]["own_rmse"] == pytest.approx(1.0) and found["single"]["own_rmse"] == pytest.approx(1.0)
    assert (found["constant"]["train_rows"], found["constant"]["test_rows"]) == (4, 4)
