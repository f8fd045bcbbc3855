"""Chronological train/test splits of the daylight rows.

The split is by time, not at random, so a model is always tested on readings
later than any it was trained on.  One cutoff serves all plants.  The cutoff
for a train share ``s`` over ``n`` rows is the smallest observed time ``t``
such that at least ``ceil(s * n)`` rows have ``ts <= t``; every row at the
cutoff goes to train, so no time straddles the split.  Shares are taken as
exact decimals (``ceil(100 * 0.55)`` is 55, not the 56 of binary floating point).

Exact cutoffs need only per-time row counts: the rows collapse to one count
per distinct time before any ordering, and the running total over times is
computed range by range (:func:`pvflow.functions.ordering.running_total`).
"""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.ordering import running_total
from pvflow.functions.timeparse import ntz_literal
from pvflow.operators.cleaning import daylight

CANONICAL_PATTERN = "yyyy-MM-dd HH:mm:ss"
MAIN_SHARE = 0.8
SWEEP_SHARES = (0.5, 0.6, 0.4, 0.3, 0.7)
DEFAULT_SHARES = (MAIN_SHARE, *SWEEP_SHARES)


def clamp_share(share: float) -> Decimal:
    """The share as an exact decimal, clamped to [0.01, 0.99]."""
    d = Decimal(str(share))
    return min(max(d, Decimal("0.01")), Decimal("0.99"))


def rank_target(share: Decimal, n: int) -> int:
    """``ceil(share * n)`` in exact decimal arithmetic."""
    return int((share * n).to_integral_value(rounding=ROUND_CEILING))


def with_ts(clean: DataFrame) -> DataFrame:
    """Add ``ts`` parsed from the canonical ``date_time`` text."""
    return clean.withColumn("ts", F.to_timestamp_ntz(F.col("date_time"), F.lit(CANONICAL_PATTERN)))


def daylight_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with irradiation > 0, with ``ts``."""
    return with_ts(daylight(clean))


def exact_cutoffs(daylight_df: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """Per train share: the exact cutoff, rows on each side and whether both sides are non-empty."""
    return cutoffs_from_counts(daylight_df.groupBy("ts").agg(F.count(F.lit(1)).alias("_n")), shares)


def cutoffs_from_counts(per_time: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """``exact_cutoffs`` of rows that are already counted per time: columns ``ts`` and ``_n``."""
    cumulative = running_total(per_time, ["ts"], "_n", "_cum")
    n = cumulative.agg(F.sum("_n").alias("n")).first()["n"] or 0
    if n == 0:
        raise ValueError("no daylight rows: cannot place a chronological cutoff")
    clamped = [clamp_share(s) for s in shares]
    targets = [rank_target(s, n) for s in clamped]
    aggs = []
    for i, r in enumerate(targets):
        reached = F.col("_cum") >= F.lit(r)
        aggs.append(F.min(F.when(reached, F.col("ts"))).alias(f"c{i}"))
        aggs.append(F.min(F.when(reached, F.col("_cum"))).alias(f"t{i}"))
    found = cumulative.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(s)).alias("train_share"),
            F.col(f"c{i}").alias("cutoff"),
            F.col(f"t{i}").cast("bigint").alias("train_rows"),
            (F.lit(n) - F.col(f"t{i}")).cast("bigint").alias("test_rows"),
        )
        for i, s in enumerate(clamped)
    ]
    out = found.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("usable", (F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def approx_cutoffs(daylight_df: DataFrame, shares=DEFAULT_SHARES, relative_error: float = 0.001) -> DataFrame:
    """Per train share: a cutoff from a quantile sketch whose rank error is within ``relative_error * n``.

    The sketch runs with half the allowed error so that the bound holds with
    margin however rows are partitioned; the side counts are then exact.
    """
    clamped = [clamp_share(s) for s in shares]
    accuracy = int(math.ceil(2.0 / relative_error))
    probs = F.array(*[F.lit(float(s)) for s in clamped])
    sketch = daylight_df.agg(
        F.percentile_approx("ts", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n")
    )
    row = sketch.first()
    if row is None or row["_n"] == 0:
        raise ValueError("no daylight rows: cannot place a chronological cutoff")
    cutoffs = row["_q"]
    n = row["_n"]
    counts = daylight_df.agg(
        *[F.count_if(F.col("ts") <= ntz_literal(c)).alias(f"t{i}") for i, c in enumerate(cutoffs)]
    )
    rows = [
        F.struct(
            F.lit(float(s)).alias("train_share"),
            ntz_literal(cutoffs[i]).alias("cutoff"),
            F.col(f"t{i}").cast("bigint").alias("train_rows"),
            (F.lit(n) - F.col(f"t{i}")).cast("bigint").alias("test_rows"),
        )
        for i, s in enumerate(clamped)
    ]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("usable", (F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def cutoff_for(daylight_df: DataFrame, share: float = MAIN_SHARE):
    """The exact cutoff for one share, with the two side counts, as Python values."""
    row = exact_cutoffs(daylight_df, [share]).first()
    return row["cutoff"], row["train_rows"], row["test_rows"]


def label_sides(daylight_df: DataFrame, cutoff) -> DataFrame:
    """Add ``side``: ``train`` for ts at or before ``cutoff``, else ``test``."""
    return daylight_df.withColumn(
        "side", F.when(F.col("ts") <= ntz_literal(cutoff), F.lit("train")).otherwise(F.lit("test"))
    )


def chronological_split(daylight_df: DataFrame, share: float = MAIN_SHARE) -> DataFrame:
    """Every daylight row labelled ``train`` or ``test`` by the exact cutoff for ``share``.

    Fails with a clear error when either side would be empty.
    """
    cutoff, train_rows, test_rows = cutoff_for(daylight_df, share)
    if train_rows == 0 or test_rows == 0:
        raise ValueError(
            f"chronological split at share {share} leaves an empty side "
            f"(train={train_rows}, test={test_rows})"
        )
    return label_sides(daylight_df, cutoff)


def train_test_plant_mix(split: DataFrame) -> DataFrame:
    """Per plant: rows on each side of the split and each side's time range."""
    is_train = F.col("side") == "train"
    return split.groupBy("plant_id").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.min(F.when(is_train, F.col("ts"))).alias("first_train"),
        F.max(F.when(is_train, F.col("ts"))).alias("last_train"),
        F.min(F.when(~is_train, F.col("ts"))).alias("first_test"),
        F.max(F.when(~is_train, F.col("ts"))).alias("last_test"),
    )
