"""Splits, running totals, quantiles, samples, histograms and metrics against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pvflow.functions.ordering import running_total
from pvflow.operators import evaluation, splits
from tests.conftest import assert_same_rows

T = dt.datetime


def test_decimal_share_is_exact(spark):
    # 100 rows at distinct times: ceil(0.55 * 100) is 55 (binary doubles would give 56).
    rows = [(T(2024, 1, 1) + dt.timedelta(minutes=15 * i),) for i in range(100)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = splits.exact_cutoffs(df, [0.55]).first()
    assert out["train_rows"] == 55 and out["test_rows"] == 45
    assert out["cutoff"] == rows[54][0]


def test_ties_go_to_train_and_shares_are_clamped(spark):
    times = [T(2024, 1, 1, 10)] * 3 + [T(2024, 1, 1, 11)] * 3 + [T(2024, 1, 1, 12)] * 4
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    out = {r["train_share"]: r for r in splits.exact_cutoffs(df, [0.5, 0.0, 1.0]).collect()}
    assert (out[0.5]["cutoff"], out[0.5]["train_rows"], out[0.5]["test_rows"]) == (T(2024, 1, 1, 11), 6, 4)
    assert out[0.01]["train_rows"] == 3 and out[0.01]["usable"]
    assert out[0.99]["train_rows"] == 10 and not out[0.99]["usable"]


def test_split_with_an_empty_side_fails(spark):
    df = spark.createDataFrame([(T(2024, 1, 1),)] * 5, "ts timestamp_ntz")
    with pytest.raises(ValueError):
        splits.chronological_split(df, 0.8)
    with pytest.raises(ValueError):
        splits.exact_cutoffs(df.limit(0))


def test_approx_cutoff_rank_within_bound(spark):
    rng = random.Random(3)
    times = [T(2024, 1, 1) + dt.timedelta(minutes=15 * rng.randrange(4000)) for _ in range(20000)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").repartition(7)
    n = len(times)
    srt = sorted(times)
    for r in splits.approx_cutoffs(df, [0.8, 0.3]).collect():
        target = math.ceil(r["train_share"] * n - 1e-9)
        below = sum(1 for t in srt if t < r["cutoff"])
        at_or_below = sum(1 for t in srt if t <= r["cutoff"])
        assert below <= target + 0.001 * n and at_or_below >= target - 0.001 * n
        assert r["train_rows"] == at_or_below


def test_running_total_matches_cumsum(spark):
    rng = random.Random(5)
    data = [(i, rng.randrange(0, 5)) for i in rng.sample(range(100000), 3000)]
    df = spark.createDataFrame(data, "k long, w long")
    got = {r["k"]: r["c"] for r in running_total(df, ["k"], "w", "c", ranges=6).collect()}
    total = 0
    for k, w in sorted(data):
        total += w
        assert got[k] == total


def _clean(spark, rows):
    schema = (
        "date_time string, plant_id bigint, source_key string, ac_power double, dc_power double, "
        "ambient_temperature double, module_temperature double, irradiation double, hour int, day int, month int"
    )
    return spark.createDataFrame(rows, schema)


def test_metrics_r2_is_not_squared_correlation(spark):
    preds = spark.createDataFrame(
        [("m", 1.0, 2.0), ("m", 2.0, 3.0), ("m", 3.0, 4.0), ("k", 5.0, 4.0), ("k", 5.0, 6.0)],
        "model string, ac_power double, prediction double",
    ).withColumn("residual", F.col("ac_power") - F.col("prediction"))
    got = {r["model"]: r for r in evaluation.model_comparison(preds).collect()}
    # Perfectly correlated but biased: r2 = 1 - 3/2 = -0.5, squared correlation would say 1.
    assert got["m"]["r2"] == pytest.approx(-0.5) and got["m"]["rmse"] == pytest.approx(1.0)
    assert got["k"]["r2"] is None


def test_split_is_the_same_in_any_session_time_zone(spark):
    times = [T(2024, 3, 10, 1, 45) + dt.timedelta(minutes=15 * i) for i in range(12)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            cut = splits.exact_cutoffs(df, [0.5]).first()
            approx = splits.approx_cutoffs(df, [0.5]).first()
            sides = sorted(tuple(r) for r in splits.chronological_split(df, 0.5).collect())
            results.append((cut["cutoff"], cut["train_rows"], approx["cutoff"], approx["train_rows"], sides))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0][0] == T(2024, 3, 10, 3, 0) and results[0][1] == 6
    assert results[0] == results[1] == results[2]


def test_rank_within_matches_sorting(spark):
    from pvflow.functions.ordering import rank_within

    rng = random.Random(21)
    rows = [(rng.choice("ab"), float(rng.randrange(40)) if rng.random() > 0.05 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, k long")
    got = {(r["g"], r["k"]): r["rank"] for r in rank_within(df, "g", [F.col("v").desc_nulls_last(), F.col("k")]).collect()}
    for g in "ab":
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [got[(g, r[2])] for r in members] == list(range(1, len(members) + 1))
