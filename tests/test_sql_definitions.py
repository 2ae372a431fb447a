"""Test each job against its SQL definition on typical, edge-case and empty tables."""

import inspect

import pytest

from tests.support.comparison import assert_matches_definition
from wardbook import scratch_scope
from wardbook.catalog import JOBS
from wardbook.definitions import has_sql_definition


def run_job_and_check_cleanup(job_name, spark, data_dir):
    """Return a job's result as an Arrow table.

    Assert that a job that writes its output leaves no intermediate results in the caller's scope.
    """
    with scratch_scope() as intermediate_results:
        result = JOBS[job_name](spark, data_dir).toArrow()
    assert (
        not intermediate_results
        or "output_dir" not in inspect.signature(JOBS[job_name]).parameters
    )
    return result


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(spark, folders, name, tables):
    result = run_job_and_check_cleanup(name, spark, folders[tables])
    assert_matches_definition(result, name, folders[tables])
    assert result.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_sql_definition(name)]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, folders, name
):
    assert run_job_and_check_cleanup(name, spark, folders["empty"]).num_rows == 0
