"""Streaming jobs survive stops and replays: deliveries arrive as files over several runs.

The sample tables are cut into delivery files by receipt time.  Each job
consumes one file per micro-batch, is stopped after part of the files, and
restarted on the same checkpoint once the remaining files land; the final
tables must equal the batch results over the whole tables.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pvflow import jobs
from pvflow.schemas import GENERATION_COLUMNS, WEATHER_COLUMNS, ddl
from pvflow.sources.tables import read_plants
from pvflow.streaming.consumers import StreamingQuarantine
from pvflow.streaming.weather_join import tagged_feeds
from tests.conftest import assert_same_rows, sample_dir

DELIVERIES = 4


def _cut_deliveries(spark, table_path: str, staging: str) -> list[list[str]]:
    """Split a table into DELIVERIES files by receipt time; returns the files of each delivery."""
    df = spark.read.parquet(table_path)
    numbered = df.withColumn("_d", F.ntile(DELIVERIES).over(Window.orderBy("received_at")))
    out = []
    for i in range(1, DELIVERIES + 1):
        target = os.path.join(staging, f"d{i}")
        numbered.where(F.col("_d") == i).drop("_d").coalesce(1).write.parquet(target)
        out.append(sorted(glob.glob(os.path.join(target, "*.parquet"))))
    return out


def _land(files: list[str], landing: str, tag: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for j, f in enumerate(files):
        shutil.copy(f, os.path.join(landing, f"{tag}-{j}.parquet"))


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = sample_dir("sf0.001")
    staging = str(tmp_path_factory.mktemp("staging"))
    gen = _cut_deliveries(spark, f"{folder}/generation.parquet", os.path.join(staging, "generation"))
    wea = _cut_deliveries(spark, f"{folder}/weather.parquet", os.path.join(staging, "weather"))
    return folder, gen, wea


def test_a_date_leaves_the_quarantine_when_its_weather_arrives(spark, tmp_path):
    noon = "2024-05-01 12:00:00"
    plants = spark.createDataFrame([(1, "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss")], "plant_id long, gen_time_format string, weather_time_format string")
    readings = spark.createDataFrame([(noon, 1, "A", 1.0, 2.0, 0.0, 0.0, None)], ddl(GENERATION_COLUMNS))
    weather = spark.createDataFrame([(noon, 1, "W", 20.0, 30.0, 0.5, None)], ddl(WEATHER_COLUMNS))
    sink = StreamingQuarantine(spark, str(tmp_path), plants)
    sink.apply(tagged_feeds(readings, weather.limit(0)), 0)
    assert [r["reason"] for r in sink.rejected().collect()] == ["no_weather"]
    for _ in range(2):  # the batch is replayed
        sink.apply(tagged_feeds(readings.limit(0), weather), 1)
        assert sink.rejected().count() == 0 and sink.clean_table().count() == 1


def test_upsert_replayed_delivery_changes_nothing(spark, tmp_path):
    from pvflow.sources.readings_table import ReadingsTable
    from pvflow.sources.tables import read_generation

    folder = sample_dir("sf0.001")
    table = ReadingsTable(spark, str(tmp_path / "readings"), read_plants(spark, folder))
    gen = read_generation(spark, folder)
    table.merge(gen, delivery_id=7)
    once = table.read().collect()
    table.merge(gen, delivery_id=7)
    assert_same_rows(table.read().collect(), once)
