"""Check that each job with a SQL definition returns exactly the same rows as that SQL."""

from functools import partial

import pytest

from dugout.definitions import definition, definition_names
from dugout.jobs import JOBS
from dugout.session import run_concurrently
from tests.support import assert_same_rows, run_sql

DEFINED_JOBS = [name for name in JOBS if name in definition_names()]


def assert_matches_definition(spark, job, data_dir):
    assert_same_rows(JOBS[job](spark, data_dir), run_sql(definition(job), data_dir))


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_sql_definition_on_generated_tables(
    spark, job, messy_dir, empty_dir
):
    run_concurrently(
        spark, partial(assert_matches_definition, spark, job), [messy_dir, empty_dir]
    )


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_sql_definition_on_sample_tables(spark, job, sample_dir):
    assert_matches_definition(spark, job, sample_dir)
