"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from compare import compare, duckdb_connection
from conftest import data_dir
from ledgerlens import jobs
from ledgerlens.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, tables):
    d = data_dir(tables)
    problems = compare(getattr(jobs, name)(spark, d), duckdb_connection(d), SQL[name])
    assert not problems, "\n".join(problems)
