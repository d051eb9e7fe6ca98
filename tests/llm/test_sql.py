import duckdb
import pytest

from postsieve.llm import queries, queries_sql
from tests.compare import assert_same_rows

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_links: queries_sql.NEAR_DUPLICATE_LINKS_SQL,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    queries.conversation_trie: queries_sql.CONVERSATION_TRIE_SQL,
    queries.benchmark_matches: queries_sql.BENCHMARK_MATCHES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(spark, sample_tables, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "conversations", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
        )
    expected = connection.sql(SQL_BY_QUERY[query])
    result = query(spark, sample_tables)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
