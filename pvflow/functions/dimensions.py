"""Joins against small dimension tables, broadcast only with a proven size.

Two kinds of small side occur:

* Registry tables read from storage (plants, inverters).  Their rows are
  counted against a bound before a broadcast hint is given
  (:func:`join_dimension`); beyond the bound the join stays a shuffle join.
  Counting a registry is a cheap scan.
* Per-group summaries computed from the data (per-plant ranges, box-plot
  fences, per-model ranges).  :func:`join_summary` computes such a summary once,
  keeps it in the checkpoint folder and counts it there against the same bound,
  so that the rows are never shuffled on a key with only a few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.workspace import checkpoint_root

# Rows up to which a narrow dimension side is broadcast.  At a few dozen bytes
# per row this keeps the broadcast well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counted with a bounded scan)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size is proven small."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)


def computed_once(summary: DataFrame) -> DataFrame:
    """``summary`` computed now and kept in the checkpoint folder, for plans that use it more than once."""
    checkpoint_root(summary.sparkSession)
    return summary.checkpoint()


def join_summary(fact: DataFrame, summary: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``fact`` to an aggregated per-group ``summary``, broadcast only when its counted size is small."""
    return join_dimension(fact, computed_once(summary), on, how)
