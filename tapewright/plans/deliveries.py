"""Pre-load validation of delivered files: malformed content, header layouts and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tapewright.functions.names import sql_string
from tapewright.operators.joins import lookup
from tapewright.operators.profiling import infer_types
from tapewright.sources.bucket import route_to_table
from tapewright.sources.csv_files import CsvFiles


def infer_expected_headers(inspected: DataFrame) -> DataFrame:
    """Infer the `expected` header per `table_name` from its first well-formed file by key."""
    first_header = expr("min_by(header, object_key) AS expected")
    return inspected.filter("defect IS NULL").groupBy("table_name").agg(first_header)


def validate_files(
    inspected: DataFrame, expected_columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Add each file's `expected` header and validation `verdict`.

    The verdict is `ok`, `reordered`, `other_columns` or `malformed`. `expected_columns` maps each
    table to its column names and defaults to the header of the table's first well-formed file.
    """
    if expected_columns is None:
        files = lookup(inspected, infer_expected_headers(inspected), "table_name")
    else:
        entries = ", ".join(
            f"{sql_string(table)}, array({', '.join(map(sql_string, names))})"
            for table, names in expected_columns.items()
        )
        headers_by_table = f"CAST(map({entries}) AS MAP<STRING, ARRAY<STRING>>)"
        files = inspected.selectExpr("*", f"{headers_by_table}[table_name] AS expected")
    verdict = """
        CASE
            WHEN defect IS NOT NULL THEN 'malformed'
            WHEN header = expected THEN 'ok'
            WHEN sort_array(header) = sort_array(expected) THEN 'reordered'
            ELSE 'other_columns'
        END
    """
    return files.withColumn("verdict", expr(verdict))


def summarize_header_layouts(inspected: DataFrame) -> DataFrame:
    """Summarize well-formed files by table and header, listing `added` and `missing` columns."""
    layouts = (
        inspected.filter("defect IS NULL")
        .groupBy("table_name", "header")
        .agg(
            F.min("object_key").alias("first_key"),
            count("*").alias("n_files"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
        )
    )
    return lookup(layouts, infer_expected_headers(inspected), "table_name").selectExpr(
        *layouts.columns,
        "sort_array(array_except(header, expected)) AS added",
        "sort_array(array_except(expected, header)) AS missing",
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find archived files that duplicate an earlier file (`original_key`) for the same table.

    Files are compared by the SHA-256 digest of their full contents to avoid shuffling the contents.
    """
    files = archive.filter("csv_text != ''").withColumn(
        "table_name", route_to_table(col("object_key"))
    )
    files = files.selectExpr(
        "object_key",
        "table_name",
        "last_modified",
        "CAST(octet_length(csv_text) AS BIGINT) AS n_bytes",
        "concat(sha2(csv_text, 256), table_name) AS content_id",
    )
    original_key = expr(
        "min(struct(last_modified, object_key)).object_key AS original_key"
    )
    originals = files.groupBy("content_id").agg(
        original_key, count("*").alias("n_files")
    )
    return (
        lookup(files, originals.filter("n_files > 1"), "content_id", "inner")
        .filter("object_key != original_key")
        .select("object_key", "original_key", "table_name", "n_bytes")
    )


def read_file_values(delivery: CsvFiles) -> DataFrame:
    """Return each `value` in well-formed files with file metadata, `column_no`, `column_name`."""
    files = delivery.sound()
    values = delivery.records(files).selectExpr(
        "*", "posexplode(fields) AS (place, value)"
    )
    return values.selectExpr(
        *files.columns,
        "place + 1 AS column_no",
        "header[place] AS column_name",
        "value",
    )


def feed_types(delivery: CsvFiles) -> DataFrame:
    """Infer a safe type and a likely type for each table column from all of its values."""
    keys = ["table_name", "column_name"]
    # Add an empty value per header column so that columns without data still appear in the result.
    placeholders = delivery.sound().selectExpr("table_name", "explode(header)", "''")
    return infer_types(
        read_file_values(delivery).select(*keys, "value").union(placeholders), keys
    )
