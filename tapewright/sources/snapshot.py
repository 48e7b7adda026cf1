"""A snapshot of the warehouse's inputs, stored as a folder with one Parquet table per input."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewright.runtime import run_concurrently
from tapewright.schemas import RAW_TABLES, SERVICER_TABLES, raw_schema

_TARGET_COLUMNS_SCHEMA = (
    "target_table STRING, column_no INT, target_column STRING, target_type STRING"
)

SCHEMAS = {
    **{table: raw_schema(table) for table in RAW_TABLES | SERVICER_TABLES},
    "bucket_objects": "object_key STRING, last_modified TIMESTAMP, csv_text STRING",
    "mapping_requests": "request_id BIGINT, received_at TIMESTAMP, payload STRING",
    "field_mappings": "id STRING, source_column STRING, target_column STRING",
    "schema_mappings": "raw_table STRING, internal_table STRING, mappings STRING",
    "target_columns": _TARGET_COLUMNS_SCHEMA,
    "servicer_targets": _TARGET_COLUMNS_SCHEMA,
}


class Snapshot(Mapping[str, DataFrame]):
    """The tables at `<folder>/<name>.parquet`, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{self._folder}/{table}.parquet"

    def raw_tables(
        self, tables: Sequence[str] = tuple(RAW_TABLES)
    ) -> dict[str, DataFrame]:
        """Read raw tables (the seven loan tables by default), merging the schemas of their files."""

        def read_table(table: str) -> DataFrame:
            return self._spark.read.parquet(self.path(table), mergeSchema=True)

        return dict(zip(tables, run_concurrently(self._spark, read_table, tables)))
