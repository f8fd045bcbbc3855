"""CSV feed files with differing headers: exact text, binding by name, failures and inferred types."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pvflow import jobs
from pvflow.schemas import GENERATION_COLUMNS, WEATHER_COLUMNS
from pvflow.sources.csv_feeds import infer_types, read_csv_feed, read_csv_inferred

PLANTS = "plant_id long, gen_time_format string, weather_time_format string"
DAY_FIRST, ISO = "dd-MM-yyyy HH:mm", "yyyy-MM-dd HH:mm:ss"


@pytest.fixture
def feeds(tmp_path):
    """Two plants' files of each feed, in a folder whose name holds a blank, with odd inverter names made up for the test."""
    folders = [tmp_path / "my feeds" / name for name in ("generation", "weather")]
    for folder in folders:
        folder.mkdir(parents=True)
    (folders[0] / "plant a.csv").write_text(
        "date_time,plant_id,source_key,dc_power,ac_power,daily_yield,total_yield,received_at\n"
        '01-02-2024 12:00,1," A ",10.5,9.25,,100.0,2024-02-01 12:16:32.620743\n'
        '01-02-2024 12:00,1,"two\nli""nes",1.0,,"",1E-3,2024-02-01 12:16:32\n'
        '01-02-2024 12:00,1,"",1.0,2.0,,,2024-02-01 12:16:32\n'
    )
    (folders[0] / "b.csv").write_bytes(
        b"\xef\xbb\xbfreceived_at,ac_power,extra_note,plant_id,source_key,dc_power,date_time,total_yield,daily_yield\r\n"
        b"2024-02-01 12:17:00.000001,NaN,hello,2,,4.0,2024-02-01 12:00:00,7.0,1.5\r\n"
    )
    (folders[1] / "a.csv").write_text(
        "irradiation,date_time,plant_id,source_key,ambient_temperature,module_temperature,received_at\n"
        "0.5,2024-02-01 12:00:00,1,W,20.0,30.0,2024-02-01 12:16:32\n"
    )
    return folders


def raw_from(spark, feeds, out):
    plants = spark.createDataFrame([(1, DAY_FIRST, ISO), (2, ISO, ISO)], PLANTS)
    return jobs.build_dataset_from_csv(spark, str(feeds[0]), str(feeds[1]), plants, out)


def test_raw_table_from_files_with_different_headers(spark, feeds, tmp_path):
    out = str(tmp_path / "raw")
    raw_from(spark, feeds, out)
    rows = {(r["plant_id"], r["source_key"]): r for r in raw_from(spark, feeds, out).collect()}
    assert set(rows) == {(1, " A "), (1, 'two\nli"nes'), (1, ""), (2, None)}
    assert spark.read.parquet(out).count() == 4  # the second run replaced the first
    first, other = rows[1, " A "], rows[2, None]
    assert (first["date_time"], first["dc_power"], first["daily_yield"], first["irradiation"]) == ("2024-02-01 12:00:00", 10.5, None, 0.5)
    assert first["received_at"] == dt.datetime(2024, 2, 1, 12, 16, 32, 620743)
    assert rows[1, 'two\nli"nes']["total_yield"] == 0.001 and rows[1, 'two\nli"nes']["daily_yield"] is None
    assert math.isnan(other["ac_power"]) and other["daily_yield"] == 1.5 and other["irradiation"] is None


def test_further_columns_pass_through(spark, feeds):
    found = read_csv_feed(spark, str(feeds[0]), GENERATION_COLUMNS)
    assert found.columns == [name for name, _ in GENERATION_COLUMNS] + ["extra_note"]
    assert {r["plant_id"]: r["extra_note"] for r in found.collect()} == {1: None, 2: "hello"}


@pytest.mark.parametrize("bad", ["plant_id,irradiation\n1,0.5\n", "", "plant_id,plant_id\n1,1\n"])
def test_a_file_without_a_column_fails_before_anything_is_written(spark, feeds, tmp_path, bad):
    (feeds[1] / "b.csv").write_text(bad)
    with pytest.raises(ValueError):
        raw_from(spark, feeds, str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_text_that_is_no_number_fails(spark, feeds, tmp_path):
    (feeds[1] / "b.csv").write_text((feeds[1] / "a.csv").read_text().replace("0.5", "half"))
    with pytest.raises(Exception, match="half"):
        read_csv_feed(spark, str(feeds[1]), WEATHER_COLUMNS).collect()


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "-20", None, ""], "int"), (["+3000000000", "1"], "bigint"), (["99999999999999999999"], "double"),
        (["1", ".5", "1e-7", "NaN", "-Infinity"], "double"), (["2024-02-29"], "date"), (["2024-02-30"], "string"),
        (["2024-02-29", "2024-02-28 23:59:59.123"], "timestamp"), (["2024-02-28 24:00:00"], "string"),
        (["true", "FALSE"], "boolean"), (["true", "1"], "string"), ([" 1"], "string"), (["1\n"], "string"),
        ([None, ""], "string"), (["28-02-2024 10:00"], "string"), (["1", "2024-02-29"], "string"),
    ],
)
def test_inferred_type_is_the_first_that_all_values_fit(spark, values, expected):
    text = spark.createDataFrame([(v,) for v in values], "v string")
    row = infer_types(text, F.lit(1)).first()
    assert (row["inferred_type"], row["feed_type"]) == (expected, expected)
    assert row["filled"] == sum(bool(v) for v in values)


def test_types_per_plant_and_feed(spark, feeds):
    types = {(r["plant_id"], r["column_name"]): (r["inferred_type"], r["feed_type"]) for r in jobs.csv_feed_types(spark, {"generation": str(feeds[0])}).collect()}
    assert types[1, "date_time"] == ("string", "string") and types[2, "date_time"] == ("timestamp", "string")
    assert types[1, "extra_note"] == ("string", "string") and types[1, "dc_power"] == ("double", "double")
    inferred = dict(read_csv_inferred(spark, str(feeds[0])).dtypes)
    assert (inferred["plant_id"], inferred["received_at"], inferred["source_key"]) == ("int", "timestamp_ntz", "string")
