"""Compare Spark query results with the equivalent SQL run in DuckDB."""

import duckdb
import pytest

from docketry.llm import queries
from tests.llm.corpora import sample_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_codes, queries.EMBEDDING_CODES_SQL),
        (queries.top_phrases, queries.TOP_PHRASES_SQL),
    ],
    ids=["embedding_codes", "top_phrases"],
)
def test_query_matches_reference_sql(spark, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir()}/{table}.parquet").create_view(table)
    expected = connection.execute(statement)
    actual_df = query(spark, sample_dir()).select(
        [column[0] for column in expected.description]
    )
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())
