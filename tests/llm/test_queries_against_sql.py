"""Tests that text queries expressible in SQL return the same rows as their DuckDB reference."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reachwise.llm import queries, queries_sql
from tests.llm.support import generate_text, replace_random_words
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.license_matches: queries_sql.LICENSE_MATCHES,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


def write_edge_case_tables(output_dir):
    """Write synthetic documents and embeddings with nulls, duplicates and ties to Parquet."""
    base_text = generate_text("base", 200, line_words=10)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "a\n" * 7,
        "É é 字 😀",
        base_text,
        base_text,
    ]
    texts += [base_text.replace("\n", " \r\n\n"), replace_random_words(base_text, 0, 3)]
    texts += [
        f"{base_text}\nALL RIGHTS\nreserved. Under the MIT license",
        "Apache License, Version 3",
    ]
    vectors = [[n % 3 / 7, -(n % 5) / 9] for n in range(250)]
    vectors[99:103] = [None, [math.nan, 1.0], [None, 1.0], [math.inf, 0.0]]
    tables = {
        "documents": {"doc_id": range(len(texts), 0, -1), "text": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["sample", "odd"])
def folder(request, tmp_path):
    if request.param == "odd":
        return write_edge_case_tables(tmp_path)
    return request.getfixturevalue("sample").folder


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(REFERENCE_SQL[query])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert expected
    assert_same_rows(query(spark, folder), expected)
