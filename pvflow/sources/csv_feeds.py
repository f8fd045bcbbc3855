"""Incoming feed files: headered CSV whose columns may differ in order and number from file to file.

Files are grouped by header.  Spark's CSV reader scans each group record by
record, so quoted line breaks stay inside their field, and the groups are
stacked by column name.  Text comes back exactly: outer blanks and quotes are
kept, and a quoted empty field is empty text while a bare one is NULL.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.ingest import union_feeds
from pvflow.sources.csv_files import EMPTY_MARK, EXACT_TEXT, csv_parts

#: Types that text can be read as, narrowest first; text that fits none of them stays text.
INFERRED_TYPES = ["int", "bigint", "double", "date", "timestamp", "boolean"]


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path``, by the column names in their first line.

    The driver gets one line for each layout and the files' names, which Spark
    lists there in any case.
    """
    files = len(csv_parts(spark, path))
    if not files:
        raise FileNotFoundError(f"no CSV files under {path}")
    lines = spark.read.option("recursiveFileLookup", True).text(path).where(F.col("_metadata.file_block_start") == 0)
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), F.struct(F.monotonically_increasing_id(), "value").alias("line"))
    first = numbered.groupBy("file").agg(F.min("line")["value"].alias("header"))
    found = {}
    for row in first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect():
        names = tuple(next(csv.reader([row["header"].lstrip("\ufeff")]), ()))
        if len(set(names)) < len(names):
            raise ValueError(f"CSV file {row['files'][0]} names a column twice")
        found.setdefault(names, []).extend(map(unquote, row["files"]))
    if sum(map(len, found.values())) < files:
        raise ValueError(f"a CSV file under {path} is empty and has no header")
    return found


def read_feed_text(spark: SparkSession, path: str, required: list[str], multi_line: bool = True) -> DataFrame:
    """Every column of every CSV file under ``path`` as exact text, bound by its file's header.

    A file that lacks a ``required`` column fails the read; other columns are
    NULL for files without them.  A file with line breaks inside fields has to
    be read by one task.  If a feed has none, turn ``multi_line`` off, and
    large files are split.
    """
    groups = []
    for names, files in sorted(files_by_header(spark, path).items()):
        if lacking := [name for name in required if name not in names]:
            raise ValueError(f"CSV file {files[0]} lacks a required column: {', '.join(lacking)}")
        reader = spark.read.options(
            **EXACT_TEXT, header=True, multiLine=multi_line, nullValue="", emptyValue=EMPTY_MARK, mode="FAILFAST", recursiveFileLookup=True
        )
        text = reader.schema(", ".join(f"`{name}` string" for name in names)).csv(files)
        groups.append(text.select([F.when(text[f"`{x}`"] == EMPTY_MARK, "").otherwise(text[f"`{x}`"]).alias(x) for x in names]))
    return union_feeds(groups, required)


def _value(name: str, kind: str) -> Column:
    text = F.col(f"`{name}`")
    return (text if kind == "string" else F.when(text != "", text).cast(kind)).alias(name)


def read_csv_feed(spark: SparkSession, path: str, columns: list[tuple[str, str]], required: list[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Headered CSV files with ``columns`` (``[(name, type)]``) first and typed; further columns follow as text.

    All ``columns`` are required unless ``required`` names fewer.  Text that
    is no value of its column's type fails the job.
    """
    text = read_feed_text(spark, path, [name for name, _ in columns] if required is None else required, multi_line)
    known = [_value(name, kind) if name in text.columns else F.lit(None).cast(kind).alias(name) for name, kind in columns]
    wanted = {name for name, _ in columns}
    return text.select(*known, *[F.col(f"`{name}`") for name in text.columns if name not in wanted])


def _fits(text: Column) -> dict[str, Column]:
    """For each inferred type, whether ``text`` is a value of it, without outer white space."""
    whole = text.rlike(r"^[+-]?[0-9]+\z")
    number = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z") | text.rlike(r"(?i)^([+-]?inf(inity)?|nan)\z")
    day = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & text.try_cast("date").isNotNull()
    moment = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z") & text.try_cast("timestamp_ntz").isNotNull()
    return {
        "int": whole & text.try_cast("int").isNotNull(),
        "bigint": whole & text.try_cast("bigint").isNotNull(),
        "double": number,
        "date": day,
        "timestamp": day | moment,
        "boolean": text.rlike(r"(?i)^(true|false)\z"),
    }


def _first_fitting(fitting: dict[str, Column], filled: Column) -> Column:
    kind = F.when(filled == 0, "string")
    for name in INFERRED_TYPES:
        kind = kind.when(fitting[name], name)
    return kind.otherwise("string")


def infer_types(text: DataFrame, by: Column) -> DataFrame:
    """The narrowest type that every value of a column fits, per value of ``by`` and over all rows.

    One row for each ``by`` and column of ``text``: group, column_name, filled
    (values that are neither NULL nor empty), inferred_type, feed_type.  Every
    value is looked at, and only a row per group and column is kept of them.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value")) for name in text.columns])
    values = text.select(by.alias("group"), F.inline(pairs))
    value = F.when(F.col("value") != "", F.col("value"))
    # A missing value fits every type.
    tests = [F.every(value.isNull() | fits).alias(f"_{name}") for name, fits in _fits(value).items()]
    found = values.groupBy("group", "column_name").agg(F.count(value).alias("filled"), *tests)
    whole = found.groupBy("column_name").agg(F.sum("filled").alias("_all"), *[F.every(f"_{name}").alias(f"_all_{name}") for name in INFERRED_TYPES])
    return found.join(whole, "column_name").select(
        "group", "column_name", "filled",
        _first_fitting({x: F.col(f"_{x}") for x in INFERRED_TYPES}, F.col("filled")).alias("inferred_type"),
        _first_fitting({x: F.col(f"_all_{x}") for x in INFERRED_TYPES}, F.col("_all")).alias("feed_type"),
    )


def read_csv_inferred(spark: SparkSession, path: str, required: list[str] | None = None) -> DataFrame:
    """Headered CSV files with every column cast to the type that all its values fit."""
    text = read_feed_text(spark, path, required or [])
    kinds = {r["column_name"]: r["feed_type"] for r in infer_types(text, F.lit(0)).select("column_name", "feed_type").collect()}
    # Without rows nothing is known, and columns stay text.
    return text.select([_value(name, kinds.get(name, "string").replace("timestamp", "timestamp_ntz")) for name in text.columns])
