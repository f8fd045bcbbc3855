"""A keyed readings table that holds the current version of every reading.

Deliveries of generation rows are merged into the table one at a time.  The
table keeps two layers under its folder:

``deliveries/delivery=<id>/date=<d>/``  each delivery's rows reduced to one
    partial state per key (the best version and a version count), written
    once per delivery id.  Writing the same delivery again replaces exactly
    its own folder, so replaying a delivery changes nothing.
``current/date=<d>/``  one row per key, rebuilt only for the dates a delivery
    touches by merging all partial states of those dates.

The merge is a ``max`` of the ranking struct and a sum of counts, which is
associative and commutative: the table is the same whatever the order or
batching of deliveries.  Only the touched date partitions are read and
rewritten (dynamic partition overwrite), so a merge costs in proportion to
the days a delivery covers, not to the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.ingest import parse_generation
from pvflow.operators.latest import (
    LATEST_READING_COLUMNS,
    finish_readings,
    merge_reading_versions,
    reading_version,
)
from pvflow.sources.tables import read_or_empty, same_partitions

READINGS_SCHEMA = (
    "plant_id bigint, source_key string, ts timestamp_ntz, date_time string, dc_power double, "
    "ac_power double, daily_yield double, total_yield double, received_at timestamp_ntz, versions bigint"
)


class ReadingsTable:
    """Current readings per ``(plant_id, source_key, ts)`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.plants = plants

    @property
    def deliveries_path(self) -> str:
        return f"{self.path}/deliveries"

    @property
    def current_path(self) -> str:
        return f"{self.path}/current"

    def merge(self, deliveries: DataFrame, delivery_id: int) -> None:
        """Merge raw generation rows delivered together under ``delivery_id``."""
        parsed = parse_generation(deliveries, self.plants)
        partials = merge_reading_versions(reading_version(parsed)).withColumn("date", F.to_date("ts"))
        target = f"{self.deliveries_path}/delivery={int(delivery_id)}"
        partials.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(target)
        written = self.spark.read.schema(partials.schema).parquet(target)
        stored = self.spark.read.schema(partials.schema).parquet(self.deliveries_path)
        stored = same_partitions(stored, written, "date")
        merged = merge_reading_versions(stored.drop("delivery", "date"))
        current = finish_readings(merged).withColumn("date", F.to_date("ts"))
        (
            current.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.current_path)
        )

    def read(self) -> DataFrame:
        """The current readings (empty before the first merge)."""
        return read_or_empty(self.spark, self.current_path, READINGS_SCHEMA).select(*LATEST_READING_COLUMNS)
