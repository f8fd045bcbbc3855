"""The clean table stored by day, under made-up deliveries in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from pvflow.schemas import GENERATION_COLUMNS, PLANT_COLUMNS, WEATHER_COLUMNS, ddl
from pvflow.sources.clean_days import CleanDays

D1, D2, D3 = "2024-05-01", "2024-05-02", "2024-05-03"
NAN = float("nan")


@pytest.fixture()
def feeds(spark):
    plants = frame(spark, PLANT_COLUMNS, [{"plant_id": 1, "gen_time_format": "yyyy-MM-dd HH:mm:ss", "weather_time_format": "yyyy-MM-dd HH:mm:ss"}])

    def make(readings, conditions):
        """Readings (day, inverter, ac_power, hour received) and weather rows (day, irradiation, hour received), all at noon."""
        received = lambda hour: dt.datetime(2024, 5, 4, hour)
        generation = [
            {"date_time": f"{day} 12:00:00", "plant_id": 1, "source_key": key, "ac_power": ac, "dc_power": 1.0, "received_at": received(hour)}
            for day, key, ac, hour in readings
        ]
        weather = [
            {"date_time": f"{day} 12:00:00", "plant_id": 1, "irradiation": light, "ambient_temperature": NAN, "received_at": received(hour)}
            for day, light, hour in conditions
        ]
        return frame(spark, GENERATION_COLUMNS, generation), frame(spark, WEATHER_COLUMNS, weather)

    return plants, make


def frame(spark, columns, rows):
    return spark.createDataFrame([tuple(row.get(name) for name, _ in columns) for row in rows], ddl(columns))


FIRST = ([(D1, "a", 1.0, 1), (D1, "b", 2.0, 1), (D2, "a", 3.0, 1), (D3, "a", 4.0, 1)], [(D1, 0.5, 1), (D2, 0.5, 1), (D3, 0.5, 1)])
# a's reading of day 1 is restated, b's loses its value, c is new; day 2 loses its weather, and day 3 isn't touched.
SECOND = ([(D1, "a", 1.5, 2), (D1, "b", None, 2), (D1, "c", 9.0, 2)], [(D2, None, 2)])


def changes(rows):
    return {str(r["date"]): tuple(r)[1:] for r in rows.collect()}


def test_changes_per_touched_day(spark, feeds, tmp_path):
    plants, make = feeds
    table = CleanDays(spark, str(tmp_path), plants)
    assert table.read().count() == 0
    assert changes(table.fold(*make(*FIRST), 0)) == {D1: (0, 2, 2, 0, 0), D2: (0, 1, 1, 0, 0), D3: (0, 1, 1, 0, 0)}
    untouched = sorted((tmp_path / "clean" / f"date={D3}").glob("*.parquet"))
    assert changes(table.fold(*make(*SECOND), 1)) == {D1: (2, 2, 1, 1, 1), D2: (1, 0, 0, 1, 0)}
    assert untouched == sorted((tmp_path / "clean" / f"date={D3}").glob("*.parquet"))
    # The same rows again change nothing.
    assert changes(table.fold(*make(*SECOND), 1)) == {D1: (2, 2, 0, 0, 0), D2: (0, 0, 0, 0, 0)}
    assert changes(table.fold(*make([], []), 2)) == {}
    assert {(r["date_time"][:10], r["source_key"], r["ac_power"]) for r in table.read().collect()} == {(D1, "a", 1.5), (D1, "c", 9.0), (D3, "a", 4.0)}
