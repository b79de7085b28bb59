"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os
from importlib import resources

import pytest

from oracle import assert_same_rows, duckdb_rows, reference_sql
from unitledger import jobs

SQL_NAMES = sorted(
    item.name[:-4] for item in resources.files("unitledger.sql").iterdir() if item.name.endswith(".sql")
)


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duckdb_rows(folder, reference_sql(name))
    assert_same_rows(got, want)
