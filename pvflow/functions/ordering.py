"""Running totals over a global order without a single-partition window.

A window ``ORDER BY`` with no ``PARTITION BY`` moves every row to one task.
Instead the rows are range-partitioned on the order keys, each range computes
its own running total, and the per-range totals (one row per range) give each
range's starting offset.  Work and memory stay spread over all tasks whatever
the data size; only the handful of range totals is ever combined.

The ranged table is checkpointed to reliable storage before its totals are
taken, so both uses see the same assignment of rows to ranges even if a task
is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvflow.workspace import checkpoint_root


def running_total(
    df: DataFrame,
    order_cols: list[str | Column],
    weight_col: str,
    out_col: str = "running_total",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over all rows up to and including this one.

    ``order_cols`` must identify rows uniquely (aggregate duplicates into a
    weight first), and weights must be non-negative.  Names sort ascending with
    NULLs first, as in Spark's default sort; pass ``F.col(c).desc()`` and the
    like for other orders.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(weight_col).over(within)).checkpoint(eager=True)
    totals = local.groupBy("_range").agg(F.sum(weight_col).alias("_range_total"))
    # One row per range: the window below sees only ``n`` rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset")
    )
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(out_col, F.col("_offset") + F.col("_local")).drop(
        "_range", "_local", "_offset"
    )


def rank_within(df: DataFrame, group_col: str, order_cols: list[str | Column], out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: 1, 2, ... within each ``group_col`` value in the order of ``order_cols``.

    ``(group_col, *order_cols)`` must identify rows uniquely.  Unlike a window
    partitioned by the group, a group with millions of rows is never sorted in
    one task: the rows are numbered by a range-wise running count, and each
    group's first number (one row per group) is subtracted.
    """
    numbered = running_total(df.withColumn("_one", F.lit(1)), [F.col(group_col), *order_cols], "_one", "_pos")
    firsts = numbered.groupBy(group_col).agg(F.min("_pos").alias("_first"))
    ranked = numbered.join(firsts, group_col)
    return ranked.withColumn(out_col, (F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")).drop(
        "_one", "_pos", "_first"
    )
