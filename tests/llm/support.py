"""Helpers for building small synthetic corpora and collecting results."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewright.runtime import metadata_table
from tests.support import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id n key size start end count score rank kept group block slot row at spans words shard"
    " n_words digest _salt _range _sought"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ünï cödé 😀 \x00\x1f 字",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ba ke lo mi nu ra se ti vo"
) -> str:
    """Generate synthetic text with sentences and line breaks."""
    parts, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def make_corpus(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a corpus, padding short rows with nulls and adding columns with conflicting names."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    docs_df = metadata_table(
        spark, [(*row, None, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )
    return docs_df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def snapshot_texts(scale: str = "sf0.01") -> dict[int, str]:
    table = pq.read_table(f"{data_dir(scale)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def snapshot_labels(column: str, scale: str = "sf0.01") -> dict[int, int]:
    table = pq.read_table(f"{data_dir(scale)}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in records(df)}
