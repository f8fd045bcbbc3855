"""Column names and Spark types of the feeds and of the stage tables.

Readers select and cast every column by name, so the physical column order of
a source never matters.
"""

from __future__ import annotations

PLANT_COLUMNS = [
    ("plant_id", "bigint"),
    ("plant_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("capacity_kw", "double"),
    ("gen_time_format", "string"),
    ("weather_time_format", "string"),
    ("commissioned_on", "date"),
]

INVERTER_COLUMNS = [
    ("source_key", "string"),
    ("plant_id", "bigint"),
    ("model_name", "string"),
    ("ac_capacity_kw", "double"),
    ("dc_capacity_kw", "double"),
    ("installed_on", "date"),
    ("notes", "string"),
]

GENERATION_COLUMNS = [
    ("date_time", "string"),
    ("plant_id", "bigint"),
    ("source_key", "string"),
    ("dc_power", "double"),
    ("ac_power", "double"),
    ("daily_yield", "double"),
    ("total_yield", "double"),
    ("received_at", "timestamp_ntz"),
]

WEATHER_COLUMNS = [
    ("date_time", "string"),
    ("plant_id", "bigint"),
    ("source_key", "string"),
    ("ambient_temperature", "double"),
    ("module_temperature", "double"),
    ("irradiation", "double"),
    ("received_at", "timestamp_ntz"),
]

# Columns added by time parsing, in output order.
TIME_COLUMNS = [("ts", "timestamp_ntz"), ("hour", "int"), ("day", "int"), ("month", "int")]

WEATHER_MEASURES = ["ambient_temperature", "module_temperature", "irradiation"]

RAW_COLUMNS = (
    [name for name, _ in GENERATION_COLUMNS]
    + [name for name, _ in TIME_COLUMNS]
    + WEATHER_MEASURES
)

# The eleven modelling columns of the clean table, in order.
CLEAN_COLUMNS = [
    "date_time",
    "plant_id",
    "source_key",
    "ac_power",
    "dc_power",
    "ambient_temperature",
    "module_temperature",
    "irradiation",
    "hour",
    "day",
    "month",
]

CLEAN_TYPES = {
    "date_time": "string",
    "plant_id": "bigint",
    "source_key": "string",
    "ac_power": "double",
    "dc_power": "double",
    "ambient_temperature": "double",
    "module_temperature": "double",
    "irradiation": "double",
    "hour": "int",
    "day": "int",
    "month": "int",
}

# Model features, in the order the regressors see them, and the target.
FEATURE_COLUMNS = [
    "irradiation",
    "ambient_temperature",
    "module_temperature",
    "dc_power",
    "hour",
    "day",
    "month",
]
TARGET_COLUMN = "ac_power"

PREDICTION_COLUMNS = [
    ("date_time", "string"),
    ("plant_id", "bigint"),
    ("source_key", "string"),
    ("ac_power", "double"),
    ("prediction", "double"),
    ("residual", "double"),
    ("model", "string"),
]


def ddl(columns) -> str:
    """Render ``[(name, type), ...]`` as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)
