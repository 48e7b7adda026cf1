"""Compare the exact queries with their reference SQL in DuckDB. The edge-case texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapewright.llm import queries
from tapewright.llm.plain_sql import JACCARD_GROUPS_SQL, SUBSTRING_DEDUP_SQL
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_table, data_dir


@pytest.fixture(params=["sf0.01", "awkward"])
def snapshot(request, tmp_path):
    if request.param != "awkward":
        return data_dir(request.param)
    words = generate_prose(random.Random(1), 300).split()
    overlapping_texts = [
        " ".join(words[start : start + 200]) for start in (30, 0, 15, 45, 100)
    ]
    window_boundary_texts = ["\t".join(words[:length]) for length in (49, 50, 51)]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *window_boundary_texts,
        "ONE",
        "Ünï",
        "ünï",
        *EDGE_CASE_TEXTS,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, SUBSTRING_DEDUP_SQL),
        (queries.jaccard_join, JACCARD_GROUPS_SQL),
    ],
    ids=["substring_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, snapshot, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{snapshot}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            query(spark, snapshot).toArrow(), pa.table(connection.sql(sql))
        )
