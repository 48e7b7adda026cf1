"""Load files with lender-specific headers directly into a typed target table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, struct, transform

from tapewright.functions.names import quoted
from tapewright.operators.conform import TargetSchema, conform
from tapewright.operators.joins import lookup
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.operators.skew import estimate_hot_keys
from tapewright.plans.renaming import Renames
from tapewright.runtime import materialize
from tapewright.sources.csv_files import (
    CsvFiles,
    build_field_exprs,
    log_rejected_files,
    get_header_indices,
)

logger = logging.getLogger(__name__)

# Columns that identify a record's source file, in the sort order used to pick the latest file.
_SOURCE_FILE_COLUMNS = ("last_modified", "object_key")


@dataclass(frozen=True)
class OnboardingReport:
    """Skipped input: rejected files with their `reason`, and headers with no target column."""

    refused: DataFrame
    unmapped_headers: list[str]


def onboard_loan_tapes(
    csv_files: CsvFiles,
    registry: DataFrame,
    schema: TargetSchema,
    table: RangePartitionedTable,
) -> OnboardingReport:
    """Rename and cast each valid file's columns using its header, then replace table rows by key.

    A tape restates the loans it contains, so each key keeps all of its records from the latest file
    it appears in. That file's `object_key` is stored after the schema columns. The key can have any
    type in the schema; records with an empty or invalid key are dropped.
    """
    headers = csv_files.header_names()
    renames = Renames.for_names(registry, headers)
    column_mapping = {header: renames.mapped(header) for header in headers}

    records_df = _typed_records(csv_files, column_mapping, schema)
    records_df = materialize(records_df, "tape").filter(
        col(quoted(table.key)).cast("string") != ""
    )
    latest_files_df = records_df.groupBy(quoted(table.key)).agg(
        F.max(struct(*_SOURCE_FILE_COLUMNS)).alias("_latest")
    )
    joined_df = lookup(
        records_df,
        latest_files_df,
        table.key,
        "inner",
        estimate_hot_keys(records_df, table.key),
    )
    latest_records_df = joined_df.filter("object_key = _latest.object_key").drop(
        "last_modified", "_latest"
    )
    table.replace_keys(latest_records_df)

    invalid_files_df = csv_files.inspected.filter("defect IS NOT NULL")
    rejected_df = invalid_files_df.selectExpr("object_key", "defect AS reason")
    log_rejected_files(rejected_df)
    if unmapped := [
        header for header in headers if column_mapping[header] not in schema
    ]:
        logger.warning("These headers fill no column of %s: %s", table.name, unmapped)
    return OnboardingReport(rejected_df, unmapped)


def _typed_records(
    csv_files: CsvFiles, column_mapping: Mapping[str, str], schema: TargetSchema
) -> DataFrame:
    """Conform records from valid files to the schema and append the source file columns."""
    rename_map = map_from_arrays(
        lit(list(column_mapping)), lit(list(column_mapping.values()))
    )
    mapped_header = transform(
        "header", lambda name: rename_map.cast("MAP<STRING, STRING>")[name]
    )
    header_indices = get_header_indices(lit(list(schema)), header="mapped")
    valid_files_df = (
        csv_files.sound()
        .withColumn("mapped", mapped_header)
        .withColumn("places", header_indices)
    )
    raw_df = csv_files.records(valid_files_df).selectExpr(
        *build_field_exprs(len(schema)), *_SOURCE_FILE_COLUMNS
    )
    return conform(
        raw_df.toDF(*schema, *_SOURCE_FILE_COLUMNS), schema, keep=_SOURCE_FILE_COLUMNS
    )
