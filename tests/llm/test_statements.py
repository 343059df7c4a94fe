"""Compare jobs that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from stallbook.llm import jobs
from stallbook.llm.sql import load_statement
from tests.llm.corpora import assert_rows_equal


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.nearest_embeddings])
def test_job_matches_reference_sql(spark, sample_shop, job):
    result_df = job(spark, sample_shop)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_shop}/{table}.parquet'"
            )
        expected = connection.sql(load_statement(job.__name__))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
