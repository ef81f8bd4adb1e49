"""Check that the corpus queries match their reference SQL statements run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from dwellmark.llm import queries
from dwellmark.plans.sql import SqlRegistry
from tests.support import assert_matches_sql

STATEMENTS = SqlRegistry(Path(queries.__file__).with_name("sql"))


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.embedding_codes, "embeddings"),
        (queries.deduplicated_substrings, "documents"),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
    assert_matches_sql(query(spark, small_data), connection, query.__name__, STATEMENTS)
