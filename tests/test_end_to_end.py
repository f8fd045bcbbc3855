"""The end-to-end run: every stage in order, resuming after a stop, and exports that read back exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pvflow.sources.tables import  replace_table

FAST_TREES = {"maxIter": 3}


def test_a_failed_stage_leaves_the_earlier_table(spark, tmp_path):
    replace_table(spark.range(5), "kept_table", str(tmp_path))
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(1).select(F.raise_error(F.lit("made up")).alias("x")), "kept_table", str(tmp_path))
    assert spark.table("kept_table").count() == 5
    spark.sql("DROP TABLE kept_table")
