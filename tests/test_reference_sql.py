"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from pvflow import jobs
from pvflow.sql import reference_sql
from tests.conftest import assert_same_rows, duck_for, sample_dir

SCALES = ["sf0.001", "sf0.01"]


ODD_SAFE = ["validate_feeds", "dedupe_exact_repeats", "orphan_readings"]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_checks_that_never_fail_match_sql_on_odd_tables(spark, name):
    """Nulls, repeated rows and repeated keys: the profiling checks still match SQL exactly."""
    folder = sample_dir("odd")
    expected_rel = duck_for(folder).sql(reference_sql(name))
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result.collect(), expected_rel.fetchall())


def test_ingest_fails_on_time_text_in_another_pattern(spark):
    with pytest.raises(Exception, match="parse"):
        jobs.build_dataset(spark, sample_dir("odd")).collect()
