"""Streaming hourly per-plant power windows, corrected whenever late readings arrive.

Each micro-batch reduces its readings to one partial per plant, hour window
and inverter (rows, rows with AC power, AC power sum) and stores it by batch
and window date.  The windows of the dates a batch touches are then rebuilt
from all partials of those dates and replace only those date partitions.
Sums and counts add up across batches, and distinct inverters are counted
over the union of the partials, so a late reading updates its own window
exactly, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.cleaning import present
from pvflow.operators.ingest import parse_generation
from pvflow.sources.tables import read_or_empty, same_partitions
from pvflow.streaming.batches import BatchTable

WINDOW_COLUMNS = ["plant_id", "window_start", "window_end", "readings", "ac_rows", "ac_sum", "inverters"]
WINDOWS_DDL = (
    "plant_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint, "
    "ac_rows bigint, ac_sum double, inverters bigint"
)


def hour_window_start(ts):
    """Start of the clock hour containing ``ts``, as a zone-less timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def window_partials(parsed: DataFrame) -> DataFrame:
    """Per plant, window and inverter: readings, readings with AC power, and their AC sum."""
    has_ac = present("ac_power")
    return (
        parsed.withColumn("window_start", hour_window_start(F.col("ts")))
        .groupBy("plant_id", "window_start", "source_key")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(has_ac).alias("ac_rows"),
            F.sum(F.when(has_ac, F.col("ac_power"))).alias("ac_sum"),
        )
    )


def windows_from_partials(partials: DataFrame) -> DataFrame:
    """Fold partials (from any number of batches) into one row per plant and window."""
    return partials.groupBy("plant_id", "window_start").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("ac_rows").cast("bigint").alias("ac_rows"),
        F.sum("ac_sum").alias("ac_sum"),
        F.count_distinct("source_key").cast("bigint").alias("inverters"),
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")).select(*WINDOW_COLUMNS)


class PlantPowerWindows:
    """Hourly per-plant window totals kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame):
        self.spark = spark
        self.plants = plants
        root = path.rstrip("/")
        self.partials = BatchTable(
            spark,
            f"{root}/partials",
            "plant_id bigint, window_start timestamp_ntz, source_key string, readings bigint, "
            "ac_rows bigint, ac_sum double",
            ("date", "date"),
        )
        self.windows_path = f"{root}/windows"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_generation(batch, self.plants)
        partials = window_partials(parsed).withColumn("date", F.to_date("window_start"))
        self.partials.write(partials, batch_id)
        written = self.partials.read(where=F.col("batch") == F.lit(int(batch_id)))
        upto = same_partitions(self.partials.read(before=batch_id + 1), written, "date")
        rebuilt = windows_from_partials(upto.drop("batch", "date")).withColumn("date", F.to_date("window_start"))
        (
            rebuilt.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.windows_path)
        )

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.windows_path, WINDOWS_DDL).select(*WINDOW_COLUMNS)
