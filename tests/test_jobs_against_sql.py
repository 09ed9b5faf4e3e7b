"""Every job expressible in SQL returns the same result as its reference query."""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from offblock.plans import sql
from offblock.plans.catalog import JOBS
from tests.comparison import assert_same_table, run_in_duckdb

STATEMENTS = {
    name: sql.statement(name)
    for name in JOBS
    if files(sql).joinpath(f"{name}.sql").is_file()
} | {
    "sql_over_tables": sql.statement("station_traffic"),
    "merge_weather_deliveries": sql.statement(
        "merge_weather_deliveries", "offblock.streaming"
    ),
}


def run_concurrently(
    run_job: Callable[[str], object], job_names: Collection[str]
) -> dict[str, Future]:
    """Run jobs concurrently, including those that overwrite a stage table while others read it."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def results(spark, request):
    """Map each job name to a future holding its Spark result and its DuckDB reference result."""
    data_dir = request.getfixturevalue(request.param)

    def run_job_and_sql(name):
        return JOBS[name](spark, data_dir).toArrow(), run_in_duckdb(
            STATEMENTS[name], data_dir
        )

    return run_concurrently(run_job_and_sql, STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(results, name):
    assert_same_table(*results[name].result())
