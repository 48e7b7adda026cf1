"""Helpers for building small test inputs and comparing results as multisets of rows."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tapewright.runtime import metadata_table
from tapewright.schemas import LOAD_TIME, RAW_TABLES, raw_schema
from tapewright.sources.bucket import Bucket
from tapewright.sources.csv_files import CsvFiles
from tapewright.sources.snapshot import SCHEMAS

# Low thresholds make a few thousand rows behave like a large table on a cluster.
SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}
# Also disable AQE skew join handling, so only the library's salting can distribute a hot key.
SALTING_ONLY = SMALL_CLUSTER | {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def data_dir(scale: str) -> str:
    """Return the directory of the shared snapshot for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc_datetime(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def raw_tables(spark: SparkSession, **rows: Sequence[Mapping]) -> dict[str, DataFrame]:
    """Build all seven raw tables from row dicts, which need only include the relevant columns."""
    return {
        table: metadata_table(
            spark,
            [
                [*map(row.get, columns), row.get(LOAD_TIME, utc_datetime(2023))]
                for row in rows.get(table, ())
            ],
            raw_schema(table),
        )
        for table, columns in RAW_TABLES.items()
    }


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files to a directory using their keys as relative paths, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        path = directory / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(directory)


def deliver_files(
    spark: SparkSession, base_dir: Path, files: Mapping[str, str]
) -> CsvFiles:
    """Add files to the bucket under `base_dir` and return a reader over the whole bucket."""
    return CsvFiles(Bucket(spark, write_files(base_dir / "bucket", files)))


def make_registry(
    spark: SparkSession, *mappings: tuple[str | None, str | None]
) -> DataFrame:
    """Build a field mapping registry from (source, target) column pairs."""
    rows = [(f"id-{i}", *mapping) for i, mapping in enumerate(mappings)]
    return metadata_table(spark, rows, SCHEMAS["field_mappings"])


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Append a partition whose task raises an error, simulating a job that fails mid-write."""
    error_exprs = [
        f"CAST(raise_error('stop ' || id) AS {dtype})" for _, dtype in df.dtypes
    ]
    return df.union(df.sparkSession.range(0, 1, 1, 1).selectExpr(*error_exprs))


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a Counter of normalized tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = to_multiset(
        df.selectExpr("spark_partition_id() AS task", "*").toArrow().select(["task"])
    )
    return max(partition_sizes.values(), default=0) / (partition_sizes.total() or 1)


def run_in_duckdb(sql: str, snapshot_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a snapshot's tables and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{snapshot_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
