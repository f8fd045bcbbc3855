"""Cleaning of the raw table into modelling rows, and the rows cleaning rejects.

A row is usable when both ``ac_power`` (the target) and ``irradiation`` (the
strongest feature) are present: neither NULL nor NaN.  The test is written as
``IS NOT NULL AND NOT isnan`` rather than ``na.drop`` so that the weather outer
join can become an inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvflow.schemas import CLEAN_COLUMNS


def present(column: str) -> Column:
    """True when ``column`` is neither NULL nor NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c)


def missing(column: str) -> Column:
    """True when ``column`` is NULL or NaN."""
    c = F.col(column)
    return c.isNull() | F.isnan(c)


def drop_missing(df: DataFrame, subset=("ac_power", "irradiation")) -> DataFrame:
    """Keep rows whose ``subset`` columns are all neither NULL nor NaN."""
    cond = None
    for column in subset:
        cond = present(column) if cond is None else cond & present(column)
    return df.where(cond) if cond is not None else df


def select_columns(df: DataFrame, columns=tuple(CLEAN_COLUMNS)) -> DataFrame:
    return df.select(*columns)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with target and irradiation present, narrowed to the eleven modelling columns."""
    return select_columns(drop_missing(raw))


def daylight(df: DataFrame, column: str = "irradiation") -> DataFrame:
    """Rows with positive irradiation and present target/irradiation (NaN > 0 is true in Spark)."""
    return drop_missing(df).where(F.col(column) > 0)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (with ``weather_matched``) that cleaning drops, each with its reason.

    ``no_weather`` when the reading matched no weather row, else
    ``missing_irradiation``, else ``missing_target``.  Together with the clean
    rows they account for every raw row.
    """
    if "weather_matched" not in raw.columns:
        raise ValueError("rejected_rows needs raw rows joined with the weather_matched flag")
    no_weather = ~F.col("weather_matched")
    reason = (
        F.when(no_weather, F.lit("no_weather"))
        .when(missing("irradiation"), F.lit("missing_irradiation"))
        .otherwise(F.lit("missing_target"))
    )
    return raw.where(missing("ac_power") | missing("irradiation")).select(
        "date_time", "plant_id", "source_key", "ac_power", "irradiation", reason.alias("reason")
    )
