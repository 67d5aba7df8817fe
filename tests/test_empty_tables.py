"""Tests for empty input tables: scheduled jobs must not fail on a day without data."""

import pytest

from roadloom.catalog import TABLE_JOBS
from tests.together import run_jobs_concurrently

# These jobs output a fixed calendar or candidate set regardless of the input.
FIXED_ROW_COUNTS = {
    "segment_calendar": 210_336,
    "weather_gaps": 1,
    "jam_limit_scores": 16,
    "feature_correlations": 21,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_jobs_concurrently(
        request, "name", lambda name: TABLE_JOBS[name](spark, empty_dir)
    )


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_every_job_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
