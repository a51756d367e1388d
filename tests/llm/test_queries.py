import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from tickfolio.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.common_lines, queries_sql.COMMON_LINES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["exact_duplicates", "common_lines", "benchmark_contamination"],
)
def test_sample_data_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, sample_dir), expected)
