"""Evaluation of scored test rows.

Every metric here is a grouped aggregate over a predictions table with
columns ``model``, ``ac_power`` (actual), ``prediction`` and ``residual``
(actual - prediction), plus identifiers.  One pass computes all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.binning import DEFAULT_BINS, bin_index, widened_hi, widened_lo
from pvflow.functions.dimensions import join_summary
from pvflow.functions.metrics import r2, rmse
from pvflow.functions.ordering import rank_within


def predictions_table(scored: DataFrame) -> DataFrame:
    """The published long table: identifiers, actual, prediction, residual and model."""
    return scored.select(
        "date_time",
        "plant_id",
        "source_key",
        F.col("label").alias("ac_power"),
        "prediction",
        "residual",
        "model",
    )


def model_comparison(predictions: DataFrame) -> DataFrame:
    """Per model: scored rows, RMSE and R^2 (about that model's own mean)."""
    return predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        rmse(F.col("residual")).alias("rmse"),
        r2(F.col("residual"), F.col("ac_power")).alias("r2"),
    )


def metrics_by_plant(predictions: DataFrame) -> DataFrame:
    """Per model and plant: rows, RMSE and R^2."""
    return predictions.groupBy("model", "plant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        rmse(F.col("residual")).alias("rmse"),
        r2(F.col("residual"), F.col("ac_power")).alias("r2"),
    )


def metrics_by_hour(predictions: DataFrame) -> DataFrame:
    """Per model and hour of day: rows, mean residual (bias) and RMSE."""
    hour = F.hour(F.to_timestamp_ntz(F.col("date_time"), F.lit("yyyy-MM-dd HH:mm:ss"))).cast("int")
    return predictions.withColumn("hour", hour).groupBy("model", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("residual").alias("mean_residual"),
        rmse(F.col("residual")).alias("rmse"),
    )


def residual_by_inverter(predictions: DataFrame) -> DataFrame:
    """Per model and inverter: rows, mean residual, RMSE and rank (1 = worst RMSE within the model).

    Ties in RMSE are broken by plant and inverter.  The ranking numbers the
    per-inverter rows range by range, so a model with millions of inverters
    is never ranked in a single task.
    """
    per = predictions.groupBy("model", "plant_id", "source_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("residual").alias("mean_residual"),
        rmse(F.col("residual")).alias("rmse"),
    )
    order = [F.col("rmse").desc_nulls_last(), F.col("plant_id").asc(), F.col("source_key").asc()]
    ranked = rank_within(per, "model", order)
    return ranked.select("model", "plant_id", "source_key", "rows", "mean_residual", "rmse", "rank")


def prediction_range(predictions: DataFrame) -> DataFrame:
    """Per model: the least and greatest of actual and predicted values (the identity-line axes)."""
    return predictions.groupBy("model").agg(
        F.least(F.min("ac_power"), F.min("prediction")).alias("lo"),
        F.greatest(F.max("ac_power"), F.max("prediction")).alias("hi"),
    )


def actual_vs_predicted_bins(predictions: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Per model: 2-D counts of actual against predicted on one shared square range."""
    ranges = prediction_range(predictions).select(
        "model",
        widened_lo(F.col("lo"), F.col("hi")).alias("_lo"),
        widened_hi(F.col("lo"), F.col("hi")).alias("_hi"),
    )
    binned = join_summary(predictions.select("model", "ac_power", "prediction"), ranges, "model", "inner")
    return binned.groupBy(
        "model",
        bin_index(F.col("ac_power"), F.col("_lo"), F.col("_hi"), bins).alias("actual_bin"),
        bin_index(F.col("prediction"), F.col("_lo"), F.col("_hi"), bins).alias("predicted_bin"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def residual_profile_bins(predictions: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Per model: 2-D counts of residual against predicted, with each cell's mean residual."""
    ranges = predictions.groupBy("model").agg(
        F.min("prediction").alias("_plo"),
        F.max("prediction").alias("_phi"),
        F.min("residual").alias("_rlo"),
        F.max("residual").alias("_rhi"),
    ).select(
        "model",
        widened_lo(F.col("_plo"), F.col("_phi")).alias("_plo"),
        widened_hi(F.col("_plo"), F.col("_phi")).alias("_phi"),
        widened_lo(F.col("_rlo"), F.col("_rhi")).alias("_rlo"),
        widened_hi(F.col("_rlo"), F.col("_rhi")).alias("_rhi"),
    )
    binned = join_summary(predictions.select("model", "prediction", "residual"), ranges, "model", "inner")
    return binned.groupBy(
        "model",
        bin_index(F.col("prediction"), F.col("_plo"), F.col("_phi"), bins).alias("predicted_bin"),
        bin_index(F.col("residual"), F.col("_rlo"), F.col("_rhi"), bins).alias("residual_bin"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual"))


def split_metrics(scored: DataFrame) -> DataFrame:
    """RMSE and R^2 of one scored test side (label / prediction / residual columns)."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        rmse(F.col("residual")).alias("rmse"),
        r2(F.col("residual"), F.col("label")).alias("r2"),
    )
