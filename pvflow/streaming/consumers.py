"""Tables kept beside the streamed clean table: the quarantine of rejected rows, and predictions."""

from __future__ import annotations

import datetime

from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.timeparse import ntz_literal
from pvflow.operators import evaluation, models
from pvflow.operators.cleaning import rejected_rows
from pvflow.operators.splits import daylight_rows
from pvflow.schemas import CLEAN_COLUMNS, PREDICTION_COLUMNS, ddl
from pvflow.sources.tables import read_or_empty, same_partitions
from pvflow.streaming.batches import BatchTable
from pvflow.streaming.weather_join import StreamingWeatherJoin

REJECTED_DDL = "date_time string, plant_id bigint, source_key string, ac_power double, irradiation double, reason string"


class StreamingQuarantine(StreamingWeatherJoin):
    """The streamed weather join with a table of the raw rows that its clean table holds back, each with its reason.

    A reading without weather so far stands there as ``no_weather`` and goes
    when its weather arrives.  The quarantine is stored by date, and a batch
    rebuilds the dates that its readings and weather touch.
    """

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame):
        super().__init__(spark, path, plants)
        self.rejected_path = f"{path.rstrip('/')}/rejected"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        new = F.col("batch") == F.lit(int(batch_id))
        dates = self.readings.read(where=new).select("date").unionByName(self.weather.read(where=new).select("date")).distinct()
        upto = self._raw(lambda table: same_partitions(table.read(before=batch_id + 1), dates, "date"))
        rebuilt = rejected_rows(upto).withColumn("date", F.to_date("date_time"))
        # A date whose last row was withdrawn still needs to be written: it gets a row without a reason.
        rows = rebuilt.unionByName(dates, allowMissingColumns=True)
        (
            rows.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.rejected_path)
        )

    def rejected(self) -> DataFrame:
        """The raw rows rejected or waiting now."""
        return read_or_empty(self.spark, self.rejected_path, REJECTED_DDL).where("reason is not null").drop("date")


def save_models(linear: LinearRegressionModel, gbt: GBTRegressionModel, folder: str) -> None:
    """Keep both fitted models in ``folder``, replacing earlier ones."""
    linear.write().overwrite().save(f"{folder}/linear")
    gbt.write().overwrite().save(f"{folder}/gbt")


class StreamingPredictions(StreamingWeatherJoin):
    """The streamed weather join with a table of predictions by the models saved in ``models_folder``.

    Daylight rows later than ``after`` are scored once, in the batch that makes them clean.
    """

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame, models_folder: str, after: datetime.datetime):
        super().__init__(spark, path, plants)
        self.after = after
        self.models = {
            models.LINEAR_NAME: LinearRegressionModel.load(f"{models_folder}/linear"),
            models.GBT_NAME: GBTRegressionModel.load(f"{models_folder}/gbt"),
        }
        self.predictions = BatchTable(spark, f"{path.rstrip('/')}/predictions", ddl(PREDICTION_COLUMNS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        clean = self.clean.read(where=F.col("batch") == F.lit(int(batch_id))).select(*CLEAN_COLUMNS)
        examples = models.assemble_features(daylight_rows(clean).where(F.col("ts") > ntz_literal(self.after)))
        linear, gbt = (models.score(model, examples, name) for name, model in self.models.items())
        self.predictions.write(evaluation.predictions_table(linear.unionByName(gbt)), batch_id)

    def predicted(self) -> DataFrame:
        """All predictions so far."""
        return self.predictions.read().select(*[name for name, _ in PREDICTION_COLUMNS])
