"""Compare each job that has an accompanying .sql file with the result of that query in DuckDB."""

import pytest

from foldspar.plans import find_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    JobResults,
    assert_same_table,
    run_reference_sql,
    settings,
    get_sql_path,
)

JOBS_WITH_SQL = {
    name: job for name, job in find_jobs().items() if get_sql_path(job).exists()
}


@pytest.fixture(scope="module")
def on_sample_tables(spark, tiny_dir):
    return JobResults(spark, JOBS_WITH_SQL.values(), tiny_dir)


@pytest.fixture(scope="module")
def on_odd_tables_as_if_large(spark, odd_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return JobResults(spark, JOBS_WITH_SQL.values(), odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, tiny_dir, name):
    assert_same_table(
        on_sample_tables.table(JOBS_WITH_SQL[name]),
        run_reference_sql(JOBS_WITH_SQL[name], tiny_dir),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_nulls_duplicates_and_hot_keys_without_broadcast(
    on_odd_tables_as_if_large, odd_dir, name
):
    assert_same_table(
        on_odd_tables_as_if_large.table(JOBS_WITH_SQL[name]),
        run_reference_sql(JOBS_WITH_SQL[name], odd_dir),
    )
