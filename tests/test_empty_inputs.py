"""Test that jobs run successfully on empty input tables."""

import inspect

import pytest

from scentlake.cli import discover_jobs
from tests.support import collect_rows, submit_selected_jobs, write_inputs


def requires_only_data_dir(job):
    required = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"]


JOBS = {
    name: job for name, job in discover_jobs().items() if requires_only_data_dir(job)
}

# Expected row counts for jobs that report on a fixed list of tables, analyses or feature pairs.
FIXED_ROW_COUNTS = {
    "daily_run": 15,
    "daily_run_community_only": 4,
    "run_analyses": 4,
    "warehouse_load": 4,
    "warehouse_reset": 4,
    "correlation_filter": 36,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return submit_selected_jobs(
        request, lambda name: collect_rows(JOBS[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_inputs(empty_results, name):
    rows = empty_results[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(row.get("n_rows") or row.get("status") == "failed" for row in rows)
