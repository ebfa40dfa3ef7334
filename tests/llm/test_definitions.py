"""Test that each corpus job with a SQL definition returns the same rows as that definition."""

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import SCHEMAS
from tillhouse.definitions import has_definition, load_sql_definition
from tillhouse.llm.jobs import JOBS


@pytest.mark.parametrize("job", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(spark, medium_source, job):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_source}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_sql_definition(job)))
    assert_same_rows(JOBS[job](spark, medium_source), expected)
