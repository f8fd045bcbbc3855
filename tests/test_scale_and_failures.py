"""Bad input fails loudly, nothing is capped, and busy dates or few-valued keys are spread over tasks."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from pvflow import jobs
from pvflow.functions.timeparse import LITERAL_PATTERNS, parse_times
from pvflow.operators import evaluation
from pvflow.plans import training
from pvflow.schemas import GENERATION_COLUMNS, PLANT_COLUMNS, WEATHER_COLUMNS, ddl
from pvflow.sources.tables import read_or_empty
from tests.conftest import assert_same_rows
from tests.test_plans import plan_text

T = dt.datetime
NOON = "2024-05-01 12:00:00"
PLANTS = "plant_id bigint, gen_time_format string, weather_time_format string"


def _plants(spark):
    return spark.createDataFrame([(1, "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss")], PLANTS)


def test_more_patterns_than_literal_branches(spark):
    n = LITERAL_PATTERNS + 6
    plants = spark.createDataFrame([(i, f"yyyy-MM-dd HH:mm:ss'{'x' * i}'", None) for i in range(1, n + 1)], PLANTS)
    rows = spark.createDataFrame([(NOON + "x" * i, i) for i in range(1, n + 1)], "date_time string, plant_id bigint")
    parsed = parse_times(rows, plants, "gen_time_format", "generation").collect()
    assert len(parsed) == n and {r["ts"] for r in parsed} == {T(2024, 5, 1, 12)}


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "k int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")  # made up: a damaged file
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "broken"), "k int").count()


def test_two_dimensional_bins_without_shuffling_rows_on_the_group(spark):
    rows = [("m", 0.0, 0.0, 0.0), ("m", 50.0, 25.0, 25.0), ("m", 50.0, 50.0, 0.0), ("n", 7.0, 7.0, 0.0)]
    scored = spark.createDataFrame(rows, "model string, ac_power double, prediction double, residual double")
    static = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(static)
    try:
        spark.conf.set(static, "-1")
        bins = evaluation.actual_vs_predicted_bins(scored)
        text = plan_text(bins)
        found = {tuple(r) for r in bins.collect()}
    finally:
        spark.conf.set(static, before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert found == {("m", 0, 0, 1), ("m", 49, 25, 1), ("m", 49, 49, 1), ("n", 25, 25, 1)}


def test_fits_read_few_parts_however_many_the_weather_join_has(spark, tmp_path):
    times = [f"2024-05-{d:02d} 12:00:00" for d in range(1, 29)]
    tables = {
        "generation": ([(t, 1, "A", 2.0 * i, 1.0 * i, 0.0, 0.0, T(2024, 6, 1)) for i, t in enumerate(times)], GENERATION_COLUMNS),
        "weather": ([(t, 1, "W", 20.0, 30.0, 0.5, T(2024, 6, 1)) for t in times], WEATHER_COLUMNS),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, ddl(columns)).write.parquet(f"{tmp_path}/{name}.parquet")
    plants = _plants(spark).select([F.col(c) if c in _plants(spark).columns else F.lit(None).cast(kind).alias(c) for c, kind in PLANT_COLUMNS])
    plants.write.parquet(f"{tmp_path}/plants.parquet")
    changed = {"spark.sql.shuffle.partitions": "64", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        with training.persisted(jobs.examples(spark, str(tmp_path))) as joined:
            expected = joined.collect()
            assert joined.rdd.getNumPartitions() == 64
        with training.persisted(jobs.stored_examples(spark, str(tmp_path))) as stored:
            assert stored.rdd.getNumPartitions() <= 8
            assert_same_rows(stored.collect(), expected)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
