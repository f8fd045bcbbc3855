"""Per-plant time parsing of the feeds' ``date_time`` text.

Each plant names the pattern of its generation and of its weather timestamps
(``gen_time_format`` / ``weather_time_format``), e.g. ``dd-MM-yyyy HH:mm`` or
``yyyy-MM-dd HH:mm:ss``.  Times are zone-less wall-clock times and are kept as
``TIMESTAMP_NTZ`` throughout, so no value depends on the session time zone.

Parsing is built from Spark's own datetime functions.  The common patterns
each become one literal-pattern branch of a ``CASE`` (Spark then builds each
formatter once instead of once per row); any others share its last branch.  Validity is checked
with ``try_to_timestamp`` and the value comes from ``to_timestamp_ntz``, so the
result is the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvflow.functions.dimensions import join_dimension

# Time patterns that get a literal branch of their own; rows with rarer ones are parsed by the general branch.
LITERAL_PATTERNS = 64


def distinct_patterns(plants: DataFrame, pattern_column: str) -> list[str]:
    """The patterns that most plants name in ``pattern_column``, at most ``LITERAL_PATTERNS``."""
    used = plants.where(F.col(pattern_column).isNotNull()).groupBy(pattern_column).count()
    return [r[0] for r in used.orderBy(F.desc("count"), pattern_column).limit(LITERAL_PATTERNS).collect()]


def ntz_literal(value: datetime.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a naive Python datetime, independent of every time zone.

    ``F.lit(datetime)`` would build a zoned timestamp from the Python process's
    zone and compare through the session zone; text cast to ``timestamp_ntz``
    is read as wall-clock time.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _by_pattern(pattern: Column, patterns: list[str], parse_one) -> Column:
    """``CASE pattern WHEN p1 THEN parse_one(p1) ... ELSE parse_one(pattern) END`` over the common patterns."""
    result = F.when(pattern.isNull(), F.lit(None).cast("timestamp_ntz"))
    for p in patterns:
        result = result.when(pattern == p, parse_one(F.lit(p)))
    return result.otherwise(parse_one(pattern))


def try_parse(text: Column, pattern: Column, patterns: list[str]) -> Column:
    """``TIMESTAMP_NTZ`` of ``text`` under the row's ``pattern``; NULL when it does not parse.

    ``try_to_timestamp`` decides validity (it never raises) and
    ``to_timestamp_ntz`` produces the zone-less value for valid text only.
    """
    return _by_pattern(
        pattern,
        patterns,
        lambda fmt: F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt)),
    )


# Never produced: stands after the error branch only to make the parsed column
# non-nullable, so Catalyst infers no IS NOT NULL filter on the join key and
# parses each row once instead of twice.
_UNREACHABLE = datetime.datetime(1970, 1, 1)


def strict_parse(text: Column, pattern: Column, patterns: list[str], feed: str) -> Column:
    """``TIMESTAMP_NTZ`` of ``text`` under the row's ``pattern``; a row that does not parse fails the job.

    Each row is parsed once.  In ANSI mode Spark itself raises on bad text; in
    any mode a NULL result (bad text, or a plant without a pattern) raises an
    error naming the text and the pattern.  The error also names the row's
    partition, which makes the column non-deterministic: Catalyst then can't
    move a later filter below the parse, where it would hide bad rows.
    """
    parsed = _by_pattern(pattern, patterns, lambda fmt: F.to_timestamp_ntz(text, fmt))
    message = F.concat(
        F.lit(f"{feed}: cannot parse date_time '"),
        F.coalesce(text, F.lit("NULL")),
        F.lit("' with pattern '"),
        F.coalesce(pattern, F.lit("<plant has no pattern>")),
        F.lit("' in partition "),
        F.spark_partition_id().cast("string"),
    )
    checked = F.when(parsed.isNull(), F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)
    return F.coalesce(checked, ntz_literal(_UNREACHABLE))


def canonical_text(ts: Column) -> Column:
    """Render a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss`` text, independent of the session zone."""
    return ts.cast("string")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour of day (0-23), day of month (1-31) and month (1-12) of ``ts``."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "month": F.month(ts).cast("int"),
    }


def attach_pattern(readings: DataFrame, plants: DataFrame, pattern_column: str) -> DataFrame:
    """Add the reading's plant pattern as column ``_pattern`` (NULL for an unknown plant)."""
    dim = plants.select("plant_id", F.col(pattern_column).alias("_pattern"))
    return join_dimension(readings, dim, "plant_id", "left")


def parse_times(
    readings: DataFrame,
    plants: DataFrame,
    pattern_column: str,
    feed: str,
    strict: bool = True,
) -> DataFrame:
    """Add ``ts``, ``hour``, ``day``, ``month`` and rewrite ``date_time`` canonically.

    ``strict`` (the default) fails the job on text that does not match its
    plant's pattern, or on a plant without a pattern; otherwise ``ts`` is NULL.
    """
    patterns = distinct_patterns(plants, pattern_column)
    with_pattern = attach_pattern(readings, plants, pattern_column)
    parse = strict_parse if strict else (lambda t, p, ps, _feed: try_parse(t, p, ps))
    ts = parse(F.col("date_time"), F.col("_pattern"), patterns, feed)
    out = with_pattern.withColumn("ts", ts).drop("_pattern")
    cal = calendar_columns(F.col("ts"))
    out = out.withColumn("date_time", canonical_text(F.col("ts")))
    for name, expr in cal.items():
        out = out.withColumn(name, expr)
    return out.select(*readings.columns, "ts", "hour", "day", "month")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less ``ts``.

    Built from the wall-clock fields (days since the epoch, hour, minute,
    seconds with fraction), which do not depend on the session zone; Spark's
    own timestamp differences go through the session zone and lose or gain an
    hour across a daylight-saving change.
    """
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(_MICROS_PER_HOUR)
        + F.minute(ts).cast("bigint") * F.lit(_MICROS_PER_MINUTE)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds (rounded down) from 1970-01-01 00:00:00 to a zone-less ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")
