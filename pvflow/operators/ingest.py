"""Feed parsing, the weather join and the raw table.

Generation readings (one per inverter and 15-minute interval) and weather
readings (one per plant and interval) arrive with differently written times.
Both are parsed with their plant's pattern, then every reading is left-joined
to the weather rows of its plant and interval.

The join is one equi-join on ``(ts, plant_id)`` over all plants together.  Spark
chooses the strategy from measured sizes (broadcast-hash while the weather
side is small, sort-merge once it grows with plants and time); the reading
side is the streamed side, so a busy interval of a large plant never has to be
buffered, and adaptive execution splits skewed partitions of that side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.timeparse import parse_times
from pvflow.schemas import RAW_COLUMNS, WEATHER_MEASURES


def parse_generation(generation: DataFrame, plants: DataFrame, strict: bool = True) -> DataFrame:
    """Generation rows with ``ts``, calendar columns and canonical ``date_time``."""
    return parse_times(generation, plants, "gen_time_format", "generation", strict)


def parse_weather(weather: DataFrame, plants: DataFrame, strict: bool = True) -> DataFrame:
    """Weather rows with ``ts``, calendar columns and canonical ``date_time``."""
    return parse_times(weather, plants, "weather_time_format", "weather", strict)


MATCH_FLAG = "weather_matched"


def weather_join(
    parsed_generation: DataFrame, parsed_weather: DataFrame, with_match_flag: bool = False
) -> DataFrame:
    """Left-join each reading to every weather row of its plant and interval.

    A reading matching k weather rows appears k times; one matching none
    appears once with NULL weather; weather without readings is dropped.
    ``with_match_flag`` adds a boolean ``weather_matched`` column, which tells a
    reading without weather from one whose weather row has NULL measures.
    """
    measures = parsed_weather.select("ts", "plant_id", *WEATHER_MEASURES)
    if with_match_flag:
        measures = measures.withColumn(MATCH_FLAG, F.lit(True))
    joined = parsed_generation.join(measures, ["ts", "plant_id"], "left")
    if with_match_flag:
        flag = F.coalesce(F.col(MATCH_FLAG), F.lit(False)).alias(MATCH_FLAG)
        return joined.select(*RAW_COLUMNS, flag)
    return joined.select(*RAW_COLUMNS)


def union_feeds(frames: list[DataFrame], required: list[str]) -> DataFrame:
    """Stack the feeds of several plants by column name, keeping repeated rows.

    A feed that lacks a ``required`` column is an error; any other column is
    NULL for the feeds without it.
    """
    if not frames:
        raise ValueError("no feeds to union")
    for frame in frames:
        if lacking := [name for name in required if name not in frame.columns]:
            raise ValueError(f"a feed lacks required columns: {', '.join(lacking)}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def raw_rows(
    generation: DataFrame,
    weather: DataFrame,
    plants: DataFrame,
    strict: bool = True,
    with_match_flag: bool = False,
) -> DataFrame:
    """The raw stage rows: parsed readings left-joined to parsed weather."""
    return weather_join(
        parse_generation(generation, plants, strict),
        parse_weather(weather, plants, strict),
        with_match_flag,
    )
