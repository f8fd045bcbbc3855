"""Learners, the sweep, and CSV export/import round trips."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvflow.operators import models
from pvflow.plans import training
from pvflow.schemas import FEATURE_COLUMNS

T = dt.datetime


def _examples(spark, n=400, seed=1, noise=1.0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        irr = float(rng.uniform(0.05, 1.0))
        amb = float(rng.uniform(15, 35))
        mod = amb + 25 * irr + float(rng.normal(0, 1))
        dc = 1300 * irr + float(rng.normal(0, 5))
        hour, day = 6 + i % 12, 1 + (i // 12) % 28
        y = 3.0 + 0.95 * dc - 2.0 * amb + float(rng.normal(0, noise))
        ts = T(2024, 5, day, hour)
        rows.append(([irr, amb, mod, dc, float(hour), float(day), 5.0], y, ts.strftime("%Y-%m-%d %H:%M:%S"), 1, "A", ts))
    return spark.createDataFrame(
        rows, "features array<double>, label double, date_time string, plant_id bigint, source_key string, ts timestamp_ntz"
    )


def _objective(x, y, b, w, lam=0.1, alpha=0.5):
    s = x.std(axis=0, ddof=1)
    sy = y.std(ddof=1)
    r = y - b - x @ w
    return (r @ r) / (2 * len(y)) + lam * (alpha * np.sum(s * np.abs(w)) + (1 - alpha) / (2 * sy) * np.sum(s**2 * w**2))


def test_linear_fit_minimizes_the_stated_objective(spark):
    ex = _examples(spark)
    fitted = models.fit_linear(ex)
    # Spark ML's elastic net on the same objective, run far past its default stopping rule.
    from pyspark.ml.regression import LinearRegression

    tight = LinearRegression(
        featuresCol="_vec", labelCol="label", regParam=0.1, elasticNetParam=0.5, solver="normal", maxIter=20000, tol=1e-15
    ).fit(models.with_vector(ex))
    data = ex.select("features", "label").collect()
    x = np.array([r["features"] for r in data])
    y = np.array([r["label"] for r in data])
    terms = dict(models.linear_terms(fitted))
    best = {"intercept": tight.intercept, **dict(zip(FEATURE_COLUMNS, tight.coefficients.toArray()))}
    j = _objective(x, y, terms["intercept"], np.array([terms[f] for f in FEATURE_COLUMNS]))
    j_best = _objective(x, y, best["intercept"], np.array([best[f] for f in FEATURE_COLUMNS]))
    assert j <= j_best * (1 + 1e-9)
    assert terms["month"] == 0.0  # constant on the training rows


def test_linear_fit_recovers_planted_coefficients_without_penalty(spark):
    ex = _examples(spark, noise=0.01)
    terms = dict(models.linear_terms(models.fit_linear(ex, regParam=0.0)))
    assert terms["dc_power"] == pytest.approx(0.95, abs=1e-3)
    assert terms["ambient_temperature"] == pytest.approx(-2.0, abs=1e-2)


def test_gbt_importances_sum_to_one_and_rank(spark):
    ex = _examples(spark)
    model = models.fit_gbt(ex, maxIter=5)
    imp = training.importances_frame(spark, model).collect()
    assert len(imp) == 7 and math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert sorted(r["rank"] for r in imp) == list(range(1, 8))
    assert min(imp, key=lambda r: r["rank"])["importance"] == max(r["importance"] for r in imp)


def test_boosted_trees_are_grown_on_weighted_cells_that_stand_for_all_rows(spark):
    ex = _examples(spark, n=300).withColumn("features", F.transform("features", lambda x: F.round(x / 20) * 20 - 20))
    repeated = ex.unionByName(ex).unionByName(ex.where("label > 500"))
    rows = repeated.collect()
    cells = models.binned_cells(repeated, 64).collect()
    distinct = {tuple(r["features"]) for r in rows}
    assert len(cells) == len(distinct) < len(rows) and {tuple(c["features"]) for c in cells} == distinct
    for c in cells:
        labels = [r["label"] for r in rows if r["features"] == c["features"]]
        assert c["weight"] == len(labels) and c["label"] == pytest.approx(np.mean(labels))
    # A tree's leaf gives the mean label of all rows that it holds, repeats counted.
    scored = models.score(models.fit_gbt(repeated, maxIter=1, maxDepth=2), repeated, "m").select("label", "prediction").collect()
    for p in {r["prediction"] for r in scored}:
        assert p == pytest.approx(np.mean([r["label"] for r in scored if r["prediction"] == p]))


def test_bins_stand_for_the_nearest_values(spark):
    ex = _examples(spark, n=500)
    values = models.bin_values(ex, 16)
    assert all(len(v) <= 16 for v in values) and values[4] == [float(h) for h in range(6, 18)] and values[6] == [5.0]
    nearest = {tuple(min(v, key=lambda a: abs(a - x)) for v, x in zip(values, r["features"])) for r in ex.collect()}
    assert {tuple(c["features"]) for c in models.binned_cells(ex, 16).collect()} == nearest


def test_trees_are_grown_in_even_tasks_however_the_cells_were_stored(spark):
    def sizes(cells):
        return models.spread_cells(cells).groupBy(F.spark_partition_id()).count().toPandas()["count"].tolist()

    cells = spark.range(0, 20_000, 1, 1).select(F.array(F.col("id").cast("double")).alias("features"))
    halves = sizes(cells)  # all in one partition before
    assert len(halves) == 2 and sum(halves) == 20_000 and min(halves) > 9_000
    assert sizes(cells.limit(500).repartition(40)) == [500]


def test_assemble_features_fails_on_missing_feature(spark):
    rows = [("2024-05-01 12:00:00", 1, "A", 1.0, None, 20.0, 30.0, 0.5, 12, 1, 5, T(2024, 5, 1, 12))]
    df = spark.createDataFrame(
        rows,
        "date_time string, plant_id bigint, source_key string, ac_power double, dc_power double, "
        "ambient_temperature double, module_temperature double, irradiation double, hour int, day int, month int, ts timestamp_ntz",
    )
    with pytest.raises(Exception):
        models.assemble_features(df).collect()


def test_sweep_skips_empty_splits_and_curve_orders(spark):
    ex = _examples(spark, n=120)
    # All rows at one time: every share leaves the test side empty, so nothing is kept.
    same_time = ex.withColumn("ts", F.lit(T(2024, 5, 1, 12)))
    assert training.sweep(same_time, gbt_overrides={"maxIter": 2}).count() == 0
    assert training.sensitivity_curve(training.sweep(same_time, gbt_overrides={"maxIter": 2})).count() == 0
    swept = training.sweep(ex, shares=(0.7, 0.29), gbt_overrides={"maxIter": 2})
    curve = training.sensitivity_curve(swept).collect()
    assert [(r["position"], r["train_pct"], r["test_pct"]) for r in curve] == [(1, 29, 71), (2, 70, 30)]
    for r in swept.collect():
        assert r["train_rows"] + r["test_rows"] == 120 and r["rmse"] >= 0 and r["r2"] <= 1


def test_catalog_stage_table_is_replaced_not_appended(spark, tmp_path):
    from pvflow.sources.tables import read_table, replace_table

    first = spark.createDataFrame([(1,), (2,)], "k int")
    second = spark.createDataFrame([(3,)], "k int")
    replace_table(first, "stage_table_check", str(tmp_path / "t"))
    replace_table(second, "stage_table_check", str(tmp_path / "t"))
    assert [r["k"] for r in read_table(spark, "stage_table_check").collect()] == [3]
    spark.sql("DROP TABLE stage_table_check")


def test_held_out_accuracy_of_both_models(spark):
    ex = _examples(spark, n=600, seed=7)
    split = training.main_split(ex)
    for model, floor in ((models.fit_linear(split.train), 0.99), (models.fit_gbt(split.train), 0.9)):
        scored = models.score(model, split.test, "m").select("label", "prediction").collect()
        y = np.array([r["label"] for r in scored])
        p = np.array([r["prediction"] for r in scored])
        r2 = 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
        assert r2 > floor


def test_published_metrics_match_the_written_predictions(spark, tmp_path):
    from pvflow import jobs

    clean = jobs.clean(spark, sample_dir_small())
    result = training.train_and_evaluate(clean, str(tmp_path / "model"), gbt_overrides={"maxIter": 5})
    metrics = {(r["model"], r["train_pct"]): r for r in result.metrics.collect()}
    preds = spark.read.parquet(str(tmp_path / "model" / "predictions")).collect()
    for name in ("LinearRegression", "GBTRegressor"):
        rows = [r for r in preds if r["model"] == name]
        y = np.array([r["ac_power"] for r in rows])
        res = np.array([r["residual"] for r in rows])
        assert np.allclose(res, y - np.array([r["prediction"] for r in rows]))
        m = metrics[(name, 80)]
        assert m["test_pct"] == 20
        assert m["rmse"] == pytest.approx(float(np.sqrt(np.mean(res**2))), rel=1e-9)
        assert m["r2"] == pytest.approx(float(1 - np.sum(res**2) / np.sum((y - y.mean()) ** 2)), rel=1e-9)
    sweep_pcts = sorted(pct for (model, pct) in metrics if pct != 80)
    assert sweep_pcts == [30, 40, 50, 60, 70]
    lengths = {name: sum(1 for r in preds if r["model"] == name) for name in ("LinearRegression", "GBTRegressor")}
    assert lengths["LinearRegression"] == lengths["GBTRegressor"] > 0


def sample_dir_small():
    from tests.conftest import sample_dir

    return sample_dir("sf0.001")
