"""Test that every job with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from scentlake import statements
from scentlake.cli import discover_jobs
from tests.awkward import write_edge_case_inputs
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_statement,
    submit_selected_jobs,
    settings,
)

JOBS = discover_jobs()

# Maps each job that assigns surrogate keys to the SQL statement for its remaining columns.
SURROGATE_KEY_JOB_STATEMENTS = {
    "brand_dimension_load": "known_brands",
    "product_dimension_load": "known_products",
    "community_fact_load": "community_facts",
    "price_fact_load": "price_facts",
}
JOB_STATEMENTS = {
    name: name for name in JOBS if name in statements.available()
} | SURROGATE_KEY_JOB_STATEMENTS


def submit_jobs(request, spark, data_dir):
    return submit_selected_jobs(
        request,
        lambda name: JOBS[name](spark, data_dir)
        .drop("brand_id", "product_id")
        .toArrow(),
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return submit_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with settings(spark, LARGE_INPUT_SETTINGS):
        return submit_jobs(request, spark, awkward_dir)


@pytest.mark.parametrize("name", JOB_STATEMENTS)
def test_job_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    assert_matches_statement(
        sample_results[name].result(), JOB_STATEMENTS[name], sample_dir
    )


@pytest.mark.parametrize("name", JOB_STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_large_input_settings(
    awkward_results, awkward_dir, name
):
    assert_matches_statement(
        awkward_results[name].result(), JOB_STATEMENTS[name], awkward_dir
    )
