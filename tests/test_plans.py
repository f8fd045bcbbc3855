"""Physical plans stay on the JVM and read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from pvflow import jobs
from tests.conftest import sample_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["hourly_profile", "weather_coverage", "validate_feeds", "feature_correlations", "assemble_features", "rejected_rows"],
)
def test_no_python_in_the_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sample_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_times_are_parsed_before_cleaning_and_columns_are_pruned(spark):
    text = plan_text(jobs.hourly_profile(spark, sample_dir("sf0.001")))
    # A filter on a measure in the scan would hide rows whose time text is bad.
    assert "IsNotNull(ac_power)" not in text and "IsNotNull(irradiation)" not in text
    # The hourly profile needs neither the yields nor the receipt times.
    assert "daily_yield" not in text and "received_at" not in text
    # Cleaning makes the weather outer join an inner join.
    assert "Join Inner" in text


def test_epoch_seconds_is_zone_free(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from pvflow.functions.timeparse import epoch_seconds

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(epoch_seconds(F.col("ts")).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds())
