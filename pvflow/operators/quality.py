"""Data-quality checks on the feeds before and around ingest.

Every check is a chain of grouped aggregations, each on the previous one's
much smaller output: rows collapse to distinct rows, distinct rows to keys,
keys to plants.  Each step aggregates map-side before its shuffle, so a key
or a row repeated a billion times costs one record per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.dimensions import join_dimension
from pvflow.functions.timeparse import epoch_micros
from pvflow.operators.ingest import parse_generation, parse_weather
from pvflow.schemas import GENERATION_COLUMNS, WEATHER_COLUMNS

GENERATION_NAMES = [name for name, _ in GENERATION_COLUMNS]
WEATHER_NAMES = [name for name, _ in WEATHER_COLUMNS]

INTERVAL_SECONDS = 15 * 60


def _profile_feed(parsed: DataFrame, feed: str, names: list[str], key: list[str], target: str) -> DataFrame:
    """One feed's per-plant profile from rows carrying the original columns plus ``ts``."""
    # Distinct rows over the original columns (NULL = NULL and NaN = NaN in grouping).
    distinct_rows = parsed.groupBy(*names, "ts").agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("ts").isNull(), F.col("_n")).otherwise(0)).alias("_bad"),
        F.sum(F.when(F.col(target).isNull(), F.col("_n")).otherwise(0)).alias("_null"),
        F.sum(F.when(F.isnan(F.col(target)), F.col("_n")).otherwise(0)).alias("_nan"),
    )
    return per_key.groupBy("plant_id").agg(
        F.lit(feed).alias("feed"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_bad").cast("bigint").alias("bad_time"),
        F.sum("_null").cast("bigint").alias("null_target"),
        F.sum("_nan").cast("bigint").alias("nan_target"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("_rows") >= 2).cast("bigint").alias("repeated_keys"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def validate_feeds(generation: DataFrame, weather: DataFrame, plants: DataFrame) -> DataFrame:
    """Per feed and plant: rows, unparseable times, missing/NaN target, repeats, repeated keys, time range.

    Never fails on bad rows: times that do not parse count as ``bad_time``.
    Repeats are counted over the delivered columns; keys use the parsed time.
    """

    gen = parse_generation(
        generation.withColumn("_orig", F.col("date_time")), plants, strict=False
    ).withColumn("date_time", F.col("_orig"))
    wea = parse_weather(
        weather.withColumn("_orig", F.col("date_time")), plants, strict=False
    ).withColumn("date_time", F.col("_orig"))
    g = _profile_feed(gen, "generation", GENERATION_NAMES, ["ts", "plant_id", "source_key"], "ac_power")
    w = _profile_feed(wea, "weather", WEATHER_NAMES, ["ts", "plant_id"], "irradiation")
    cols = ["feed", "plant_id", "rows", "bad_time", "null_target", "nan_target",
            "exact_repeats", "repeated_keys", "first_ts", "last_ts"]
    return g.select(*cols).unionByName(w.select(*cols))


def _key_counts(parsed: DataFrame, name: str) -> DataFrame:
    return parsed.groupBy("ts", "plant_id").agg(F.count(F.lit(1)).alias(name))


def weather_coverage(parsed_generation: DataFrame, parsed_weather: DataFrame) -> DataFrame:
    """Per plant: readings with no, one or several weather rows, and weather rows never used.

    Both feeds are first reduced to counts per ``(ts, plant_id)`` key, then the
    two key tables are full-outer-joined: the join sees keys, not rows.
    """
    keys = _key_counts(parsed_generation, "_g").join(
        _key_counts(parsed_weather, "_w"), ["ts", "plant_id"], "full"
    )
    g = F.coalesce(F.col("_g"), F.lit(0))
    w = F.coalesce(F.col("_w"), F.lit(0))
    return keys.groupBy("plant_id").agg(
        F.sum(g).cast("bigint").alias("readings"),
        F.sum(F.when(w == 0, g).otherwise(0)).cast("bigint").alias("no_weather"),
        F.sum(F.when(w >= 2, g).otherwise(0)).cast("bigint").alias("multi_weather"),
        F.sum(w).cast("bigint").alias("weather_rows"),
        F.sum(F.when(g == 0, w).otherwise(0)).cast("bigint").alias("unused_weather"),
        F.sum(g * F.greatest(w, F.lit(1))).cast("bigint").alias("raw_rows"),
    )


def weather_key_conflicts(parsed_generation: DataFrame, parsed_weather: DataFrame) -> DataFrame:
    """Weather keys held by two or more rows, with distinct versions and the readings they multiply."""
    versions = parsed_weather.groupBy(
        "ts", "plant_id", "ambient_temperature", "module_temperature", "irradiation"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("ts", "plant_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("rows") >= 2)
    readings = _key_counts(parsed_generation, "readings")
    out = per_key.join(readings, ["ts", "plant_id"], "left")
    return out.select(
        F.col("ts").cast("string").alias("date_time"),
        "plant_id",
        F.col("rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
    )


def restated_readings(generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Interval-inverter keys delivered in two or more distinct versions (exact repeats alone do not count)."""
    parsed = parse_generation(generation.withColumn("_orig", F.col("date_time")), plants).withColumn(
        "date_time", F.col("_orig")
    )
    distinct_rows = parsed.groupBy(*GENERATION_NAMES, "ts").agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("ts", "plant_id", "source_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        F.col("ts").cast("string").alias("date_time"),
        "plant_id",
        "source_key",
        F.col("versions").cast("bigint"),
        F.col("rows").cast("bigint"),
        "first_received",
        "last_received",
    )


def dedupe_exact_repeats(generation: DataFrame) -> DataFrame:
    """One row per distinct generation row over all its columns (NULL = NULL, NaN = NaN)."""
    return generation.select(*GENERATION_NAMES).distinct()


def late_arrival_summary(
    parsed_generation: DataFrame, parsed_weather: DataFrame, threshold_seconds: int = 3600
) -> DataFrame:
    """Per feed and plant: rows, rows delivered more than ``threshold_seconds`` after their interval closed, worst delay.

    delay = received_at - (ts + 15 minutes), in whole seconds rounded down.
    """

    def summarize(parsed: DataFrame, feed: str) -> DataFrame:
        micros = epoch_micros(F.col("received_at")) - epoch_micros(F.col("ts")) - F.lit(INTERVAL_SECONDS * 1_000_000)
        delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
        return (
            parsed.select("plant_id", delay.alias("_delay"))
            .groupBy("plant_id")
            .agg(
                F.lit(feed).alias("feed"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_delay") > threshold_seconds).alias("late_rows"),
                F.max("_delay").alias("max_delay_s"),
            )
        )

    cols = ["feed", "plant_id", "rows", "late_rows", "max_delay_s"]
    return summarize(parsed_generation, "generation").select(*cols).unionByName(
        summarize(parsed_weather, "weather").select(*cols)
    )


def orphan_readings(generation: DataFrame, inverters: DataFrame, plants: DataFrame) -> DataFrame:
    """(plant_id, source_key) pairs of readings failing referential checks, with their row counts.

    ``unknown_plant`` if the plant is not registered, else ``unknown_inverter``
    if the inverter is not registered, else ``wrong_plant`` if the inverter is
    registered to another plant.  The readings are first reduced to pairs.
    """
    pairs = generation.groupBy("plant_id", "source_key").agg(F.count(F.lit(1)).alias("rows"))
    known_plants = plants.select("plant_id", F.lit(True).alias("_plant_known")).distinct()
    registry = inverters.select("source_key", F.col("plant_id").alias("_registered_plant"))
    checked = join_dimension(pairs, known_plants, "plant_id", "left")
    checked = join_dimension(checked, registry, "source_key", "left")
    problem = (
        F.when(F.col("_plant_known").isNull(), F.lit("unknown_plant"))
        .when(F.col("_registered_plant").isNull(), F.lit("unknown_inverter"))
        .when(~F.col("_registered_plant").eqNullSafe(F.col("plant_id")), F.lit("wrong_plant"))
    )
    return (
        checked.select("plant_id", "source_key", problem.alias("problem"), F.col("rows").cast("bigint"))
        .where(F.col("problem").isNotNull())
    )
