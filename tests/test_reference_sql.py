"""Every table job that DuckDB SQL can state exactly returns the SQL's rows."""

import os

import pytest

from songsift.plans import table_jobs
from songsift.plans.reference_sql import reference_sql
from tests.rows import diff, duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_sql(spark, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    names, expected = duckdb_rows(data_dir, SQL[name])
    df = getattr(table_jobs, name)(spark, data_dir)
    got_names, actual = spark_rows(df)
    assert got_names == names
    assert sum(actual.values()) == sum(expected.values())
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_tables(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names, expected = duckdb_rows(data_dir, SQL[name])
    df = getattr(table_jobs, name)(spark, data_dir)
    got_names, actual = spark_rows(df)
    assert got_names == names
    assert actual == expected, diff(expected, actual)
