"""Performance reports on a few hand-built readings."""

from __future__ import annotations

import datetime as dt

import pytest

from pvflow.operators import performance

NOON = dt.datetime(2024, 5, 1, 12)
DAY = NOON.date()
STEP = dt.timedelta(minutes=15)


def readings(spark, rows):
    """(inverter, quarter hours after noon, ac_power, dc_power, daily_yield), all of plant 1."""
    table = [(1, key, NOON + k * STEP, str(NOON + k * STEP), ac, dc, total) for key, k, ac, dc, total in rows]
    return spark.createDataFrame(table, "plant_id long, source_key string, ts timestamp_ntz, date_time string, ac_power double, dc_power double, daily_yield double")


def inverters(spark, *keys):
    return spark.createDataFrame([(1, key, 100.0, 120.0) for key in keys], "plant_id long, source_key string, ac_capacity_kw double, dc_capacity_kw double")


def test_energy_clipping_and_resets(spark):
    rows = readings(spark, [("a", 0, 100.0, 140.0, 5.0), ("a", 1, 100.0, 90.0, 4.0), ("a", 2, None, 1.0, None), ("a", 3, 40.0, 44.0, 6.0)])
    plants = spark.createDataFrame([(1, 10.0)], "plant_id long, capacity_kw double")
    assert tuple(performance.plant_daily_energy(rows, plants).first()) == (1, DAY, 3, 60.0, 0.25)
    assert tuple(performance.inverter_clipping(rows, inverters(spark, "a")).first()) == (1, "a", DAY, 3, 1, 10.0)
    assert tuple(performance.daily_yield_resets(rows).first()) == (1, "a", DAY, 3, 1)


def test_availability_counts_quarter_hours_of_daylight(spark):
    weather = spark.createDataFrame(
        [(1, NOON + k * STEP, light) for k, light in ((0, 0.0), (1, 0.1), (4, 0.2), (4, 0.2), (5, float("nan")))], "plant_id long, ts timestamp_ntz, irradiation double"
    )
    rows = readings(spark, [("a", k, ac, 0.0, 0.0) for k, ac in ((0, 1.0), (1, 0.0), (1.5, 2.0), (3, None), (4, float("nan")), (5, 1.0))] + [("unknown", 2, 1.0, 0.0, 0.0)])
    found = performance.inverter_availability(rows, weather, inverters(spark, "a", "silent")).collect()
    assert sorted(map(tuple, found)) == [(1, "a", DAY, 4, 3, 1, 0.75), (1, "silent", DAY, 4, 0, 0, 0.0)]


def test_ratio_against_the_plants_median(spark):
    clean = spark.createDataFrame(
        [(1, key, str(NOON), ac, 0.5) for key, ac in (("a", 60.0), ("b", 30.0), ("c", 0.0), ("unknown", 1.0))] + [(1, "dark", str(NOON), 1.0, 0.0)],
        "plant_id long, source_key string, date_time string, ac_power double, irradiation double",
    )
    found = {r["source_key"]: r for r in performance.inverter_performance_ratio(clean, inverters(spark, "a", "b", "c", "dark")).collect()}
    assert {key: (r["expected_kwh"], r["performance_ratio"], r["relative_ratio"]) for key, r in found.items()} == {
        "a": (15.0, 1.0, 2.0), "b": (15.0, 0.5, 1.0), "c": (15.0, 0.0, 0.0)
    }


def test_short_gaps_are_filled_and_long_ones_marked(spark):
    rows = readings(spark, [("a", 0, 1.0, 0.0, 0.0), ("a", 0.5, 3.0, 0.0, 0.0), ("a", 3, 8.0, 0.0, 0.0), ("a", 4, None, 0.0, 0.0), ("a", 7, 0.0, 0.0, 0.0)])
    found = performance.regular_power_series(rows, longest_gap=2).orderBy("ts").collect()
    assert [r["ts"] for r in found] == [NOON + k * STEP for k in range(8)]
    assert [r["ac_power"] for r in found] == [2.0, pytest.approx(4.0), pytest.approx(6.0), 8.0, None, None, None, 0.0]
    assert [r["status"] for r in found] == ["measured", "filled", "filled", "measured", "missing", "missing", "missing", "measured"]
