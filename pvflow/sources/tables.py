"""Typed readers for the four feed tables.

Every column is selected and cast by name, so extra source columns are ignored
and the physical column order never matters.  Parquet scans then read only the
columns a plan needs (column pruning) and push filters into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.dimensions import join_dimension
from pvflow.schemas import (
    GENERATION_COLUMNS,
    INVERTER_COLUMNS,
    PLANT_COLUMNS,
    WEATHER_COLUMNS,
)


def typed(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` (``[(name, type)]``) from ``df`` by name, cast to their types."""
    missing = [name for name, _ in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_plants(spark: SparkSession, folder: str) -> DataFrame:
    return typed(_read(spark, folder, "plants"), PLANT_COLUMNS)


def read_inverters(spark: SparkSession, folder: str) -> DataFrame:
    return typed(_read(spark, folder, "inverters"), INVERTER_COLUMNS)


def read_generation(spark: SparkSession, folder: str) -> DataFrame:
    return typed(_read(spark, folder, "generation"), GENERATION_COLUMNS)


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    return typed(_read(spark, folder, "weather"), WEATHER_COLUMNS)


def read_or_empty(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """The rows under ``path``, or none if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def same_partitions(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose partition ``column`` has a value (or NULL) that also occurs in ``batch``.

    The batch's least and greatest values prune the table's folders; a join
    with its distinct values then leaves out the ones in between.
    """
    least, greatest = batch.agg(F.min(column), F.max(column)).first()
    near = F.col(column).between(F.lit(least), F.lit(greatest)) | F.col(column).isNull()
    values = batch.select(F.col(column).alias("_touched")).distinct()
    return join_dimension(table.where(near), values, F.col(column).eqNullSafe(F.col("_touched")), "left_semi")


def write_stage_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the stage table at ``path`` with ``df`` and return the table as written.

    A rerun overwrites and never appends.  Reading the written files back cuts
    the lineage, so later stages start from storage rather than recomputing.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Replace the catalog table ``name`` with ``df``, whatever columns it had before, and return the table.

    With a ``folder``, the rows go to new files there and the name is pointed at
    them once all are written.  So a job that fails leaves the earlier table as
    it was, and reads that began before go on over its files, which stay in the
    folder.  Without one, the catalog keeps the files and removes the old ones first.
    """
    spark = df.sparkSession
    if folder is None:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return spark.table(name)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path, source="parquet", schema=df.schema)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stage table from the session catalog."""
    return spark.table(name)


def content_mark(df: DataFrame) -> str:
    """A short text that changes with the rows of ``df``, but not with their order or files."""
    values = [F.col(f"`{name}`") for name in sorted(df.columns)]
    of_row = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(38,0)")
    row = df.agg(F.count("*").alias("rows"), F.sum(of_row).alias("sum")).first()
    return f"{sorted(df.dtypes)} {row['rows']} {row['sum']}"
