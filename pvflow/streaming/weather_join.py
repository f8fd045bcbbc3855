"""Streaming weather join: raw, clean and hourly-profile tables kept current as feeds arrive.

Both feeds are read as one stream (rows tagged by feed).  Each micro-batch:

1. parses its readings and weather rows and stores them by batch and date;
2. joins its new readings to all weather of their dates up to this batch,
   and earlier readings of the new weather's dates to the new weather;
3. stores those newly matched raw rows, their clean subset, and the clean
   subset's per-hour sums.

Every matched pair is produced exactly once: in the batch where the later of
its two rows arrives.  A reading whose weather has not arrived is not stored
as matched; the raw view adds it with NULL weather only while no weather row
for it exists, so it never stays weatherless once its weather arrives,
however late.  Clean rows and hourly sums only ever grow, so they append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.cleaning import clean_rows
from pvflow.operators.ingest import MATCH_FLAG, parse_generation, parse_weather
from pvflow.schemas import (
    CLEAN_COLUMNS,
    CLEAN_TYPES,
    GENERATION_COLUMNS,
    RAW_COLUMNS,
    TIME_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
    ddl,
)
from pvflow.sources.tables import same_partitions
from pvflow.streaming.batches import BatchTable

GEN_NAMES = [n for n, _ in GENERATION_COLUMNS]
WEA_NAMES = [n for n, _ in WEATHER_COLUMNS]
TIME_NAMES = [n for n, _ in TIME_COLUMNS]
RAW_DDL = ddl(
    GENERATION_COLUMNS + TIME_COLUMNS + [(m, "double") for m in WEATHER_MEASURES]
)


def tagged_feeds(generation: DataFrame, weather: DataFrame) -> DataFrame:
    """One stream of both feeds, each row tagged with ``feed``."""
    g = generation.withColumn("feed", F.lit("generation"))
    w = weather.withColumn("feed", F.lit("weather"))
    return g.unionByName(w, allowMissingColumns=True)


class StreamingWeatherJoin:
    """Incrementally maintained raw rows, clean rows and hourly profile under ``path``."""

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame):
        self.spark = spark
        self.plants = plants
        root = path.rstrip("/")
        self.readings = BatchTable(spark, f"{root}/readings", ddl(GENERATION_COLUMNS + TIME_COLUMNS), ("date", "date"))
        self.weather = BatchTable(spark, f"{root}/weather", ddl(WEATHER_COLUMNS + TIME_COLUMNS), ("date", "date"))
        self.matched = BatchTable(spark, f"{root}/matched", RAW_DDL, ("date", "date"))
        self.clean = BatchTable(spark, f"{root}/clean", ddl([(c, CLEAN_TYPES[c]) for c in CLEAN_COLUMNS]))
        self.profile = BatchTable(spark, f"{root}/hourly", "hour int, rows bigint, ac_sum double")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        gen = parse_generation(batch.where(F.col("feed") == "generation").select(*GEN_NAMES), self.plants)
        wea = parse_weather(batch.where(F.col("feed") == "weather").select(*WEA_NAMES), self.plants)
        self.readings.write(gen.withColumn("date", F.to_date("ts")), batch_id)
        self.weather.write(wea.withColumn("date", F.to_date("ts")), batch_id)
        this_batch = F.col("batch") == F.lit(int(batch_id))
        new_gen = self.readings.read(where=this_batch).drop("batch")
        new_wea = self.weather.read(where=this_batch).drop("batch")
        wea_so_far = same_partitions(self.weather.read(before=batch_id + 1), new_gen, "date")
        old_gen = same_partitions(self.readings.read(before=batch_id), new_wea, "date")
        matched = self._inner(new_gen, wea_so_far).unionByName(self._inner(old_gen, new_wea))
        self.matched.write(matched.withColumn("date", F.to_date("ts")), batch_id)
        stored = self.matched.read(where=this_batch).drop("batch", "date")
        new_clean = clean_rows(stored)
        self.clean.write(new_clean, batch_id)
        hourly = self.clean.read(where=this_batch).groupBy("hour").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("ac_power").alias("ac_sum")
        )
        self.profile.write(hourly, batch_id)

    @staticmethod
    def _inner(readings: DataFrame, weather: DataFrame) -> DataFrame:
        measures = weather.select("ts", "plant_id", *WEATHER_MEASURES)
        joined = readings.select(*GEN_NAMES, *TIME_NAMES).join(measures, ["ts", "plant_id"], "inner")
        return joined.select(*RAW_COLUMNS)

    def raw(self) -> DataFrame:
        """Current raw rows: matched pairs plus readings that have no weather row yet."""
        return self._raw(lambda table: table.read()).drop(MATCH_FLAG)

    def _raw(self, read) -> DataFrame:
        """The raw rows of what ``read`` takes from each table, flagged by whether weather was there."""
        matched = read(self.matched).select(*RAW_COLUMNS, F.lit(True).alias(MATCH_FLAG))
        readings = read(self.readings).select(*GEN_NAMES, *TIME_NAMES)
        keys = read(self.weather).select("ts", "plant_id").distinct()
        waiting = readings.join(keys, ["ts", "plant_id"], "left_anti")
        for m in WEATHER_MEASURES:
            waiting = waiting.withColumn(m, F.lit(None).cast("double"))
        return matched.unionByName(waiting.select(*RAW_COLUMNS, F.lit(False).alias(MATCH_FLAG)))

    def clean_table(self) -> DataFrame:
        return self.clean.read().select(*CLEAN_COLUMNS)

    def hourly_profile(self) -> DataFrame:
        parts = self.profile.read()
        return parts.groupBy("hour").agg(
            F.sum("rows").cast("bigint").alias("rows"),
            (F.sum("ac_sum") / F.sum("rows")).alias("mean_ac_power"),
        )
