"""Metadata-only inventory of a database's tables, columns and types. No rows are read."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tapewright.functions.names import given_name
from tapewright.plans.registry import FIELD_MAPPINGS
from tapewright.runtime import metadata_table
from tapewright.sources.database import Database


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table or view: its `name` and ordered `columns` as `(name, type)`."""
    tables = [
        (
            table,
            [(given_name(field), field.dataType.simpleString()) for field in df.schema],
        )
        for table, df in Database.existing(spark, database).items()
    ]
    schema = "name STRING, columns ARRAY<STRUCT<name: STRING, type: STRING>>"
    return metadata_table(spark, tables, schema)


def describe_columns(spark: SparkSession, database: str) -> DataFrame:
    """Return each column's `table_name`, 1-based `column_no`, `column_name` and `column_type`."""
    columns = describe_tables(spark, database).selectExpr("name", "posexplode(columns)")
    return columns.selectExpr(
        "name AS table_name",
        "pos + 1 AS column_no",
        "col.name AS column_name",
        "col.type AS column_type",
    )


def list_source_columns(
    spark: SparkSession, database: str, excluded: Collection[str] = (FIELD_MAPPINGS,)
) -> DataFrame:
    """Return the distinct column names available as field mapping sources."""
    columns = describe_columns(spark, database)
    return (
        columns.filter(~columns.table_name.isin(*excluded))
        .select("column_name")
        .distinct()
    )
