"""A clean table stored by day that takes in new deliveries of both feeds.

Three layers lie under the table's folder:

``readings/delivery=<id>/date=<d>/`` and ``weather/delivery=<id>/date=<d>/``
    each delivery's rows, reduced to the latest version of each key.
``clean/date=<d>/``
    the clean rows of a day, rebuilt from all deliveries' rows of that day.

A reading and its weather share their time, so no day depends on another.  A
delivery costs in proportion to the days it covers, not to the table's size.
The latest of several latest versions is the latest of all, so deliveries may
come in any order, in parts, or again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.ingest import parse_generation, parse_weather
from pvflow.operators.latest import clean_from_latest, latest_readings, latest_weather
from pvflow.schemas import CLEAN_COLUMNS, CLEAN_TYPES, ddl
from pvflow.sources.tables import read_or_empty, same_partitions, write_stage_table

ROW_KEY = ["date_time", "plant_id", "source_key"]
#: Each stored day also holds one row that is no reading, so that a day whose readings all went is replaced too.
IS_READING = "is_reading"
STORED_SCHEMA = f"{ddl([(c, CLEAN_TYPES[c]) for c in CLEAN_COLUMNS])}, {IS_READING} boolean, date date"


class CleanDays:
    """Clean rows from the current version of each reading and weather row, stored by day under ``path``."""

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame):
        self.spark, self.path, self.plants = spark, path.rstrip("/"), plants

    def fold(self, generation: DataFrame, weather: DataFrame, delivery_id: int) -> DataFrame:
        """Take in raw rows of both feeds and return what changed, one row per day that they touch.

        Folding in the same rows under the same ``delivery_id`` again, as after
        a failure, changes nothing.  Rows without a time belong to no day and
        are left out.
        """
        readings = self._store(latest_readings(parse_generation(generation, self.plants)), "readings", delivery_id)
        conditions = self._store(latest_weather(parse_weather(weather, self.plants)), "weather", delivery_id)
        days = readings.delivered.select("date").union(conditions.delivered.select("date")).distinct()
        days = write_stage_table(days, f"{self.path}/touched/delivery={int(delivery_id)}")

        rebuilt = clean_from_latest(same_partitions(readings.all, days, "date"), same_partitions(conditions.all, days, "date"))
        rebuilt = rebuilt.withColumns({IS_READING: F.lit(True), "date": F.to_date("date_time")})
        marks = days.withColumn(IS_READING, F.lit(False))
        after = rebuilt.unionByName(marks, allowMissingColumns=True)
        after = write_stage_table(after, f"{self.path}/rebuilt/delivery={int(delivery_id)}")
        changes = day_changes(same_partitions(self._stored(), days, "date"), after)
        changes = write_stage_table(changes, f"{self.path}/changes/delivery={int(delivery_id)}")
        by_day = after.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_day.partitionBy("date").parquet(f"{self.path}/clean")
        return changes

    def read(self) -> DataFrame:
        """The clean rows of all days (none before the first delivery)."""
        return self._stored().where(IS_READING).select(*CLEAN_COLUMNS)

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/clean", STORED_SCHEMA)

    def _store(self, rows: DataFrame, feed: str, delivery_id: int) -> _Layer:
        rows = rows.where("ts is not null").withColumn("date", F.to_date("ts"))
        folder = f"{self.path}/{feed}"
        target = f"{folder}/delivery={int(delivery_id)}"
        rows.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(target)
        reader = self.spark.read.schema(rows.schema)
        return _Layer(reader.parquet(target), reader.parquet(folder))


class _Layer:
    """One feed's rows: those just delivered and those of all deliveries."""

    def __init__(self, delivered: DataFrame, everything: DataFrame):
        self.delivered, self.all = delivered, everything


def day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day of ``after``: clean rows before and after, and how many were added, removed or changed.

    Both sides are stored days.  Values are the same if both are NULL or both NaN.
    """
    values = F.struct(*[c for c in CLEAN_COLUMNS if c not in ROW_KEY])
    side = lambda df, name: df.select("date", IS_READING, *ROW_KEY, values.alias("row"), F.lit(name).alias("side"))
    of_side = lambda name: F.max(F.when(F.col("side") == name, F.col("row")))
    rows = side(before, "before").union(side(after, "after")).groupBy("date", IS_READING, *ROW_KEY)
    rows = rows.agg(of_side("before").alias("before"), of_side("after").alias("after"))
    old, new = F.col("before").isNotNull() & F.col(IS_READING), F.col("after").isNotNull() & F.col(IS_READING)
    counts = {
        "rows_before": old,
        "rows_after": new,
        "added": new & ~old,
        "removed": old & ~new,
        "changed": old & new & ~F.col("before").eqNullSafe(F.col("after")),
    }
    return rows.groupBy("date").agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])
