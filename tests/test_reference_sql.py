"""Every job that has a plain-SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from tagtide.queries import reference_sql, reference_sql_names
from tagtide.queries.catalog import JOBS
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duckdb_views, tables_dir

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request):
    folder = tables_dir(request.param)
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, table_set, name):
    folder, con = table_set
    expected = duck_rows(con, reference_sql(name))
    actual = spark_rows(JOBS[name](spark, folder))
    assert_same_rows(actual, expected)
