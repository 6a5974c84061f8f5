"""Tests for the predefined queries on full generated tables against their brute-force reference SQL."""

import duckdb
import pytest

from deedlake.llm import queries, statements
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def tables(medium_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    return connection


SQL_BY_QUERY = {
    queries.secret_scan: statements.BASE_SECRET_COUNTS_SQL,
    queries.substring_dedup: statements.KEPT_WORDS_SQL,
    queries.suffix_array_dedup: statements.KEPT_WORDS_SQL,
    queries.embedding_near_dedup: statements.VECTOR_GROUPS_SQL,
    queries.nearest_embeddings: statements.NEAREST_VECTORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, tables, query):
    result_df = query(spark, medium_dir).select(
        *tables.sql(SQL_BY_QUERY[query]).columns
    )
    assert assert_matches_sql(result_df, tables, SQL_BY_QUERY[query]) > 0
