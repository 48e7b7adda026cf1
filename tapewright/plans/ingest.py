"""Ingestion of delivered CSV files into string-typed raw tables."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.types import StringType, StructType, TimestampType

from tapewright.functions.names import quoted, build_schema, get_string_columns
from tapewright.functions.times import current_load_time
from tapewright.operators.joins import semi_join, anti_join
from tapewright.plans.deliveries import infer_expected_headers, validate_files
from tapewright.runtime import (
    CODEGEN_SETTINGS,
    run_concurrently,
    materialize,
    metadata_table,
    session_defaults,
    union_all,
)
from tapewright.schemas import LOAD_TIME
from tapewright.sources.bucket import Volume
from tapewright.sources.csv_files import (
    CsvFiles,
    build_field_exprs,
    log_rejected_files,
    get_header_indices,
)
from tapewright.sources.database import Database

logger = logging.getLogger(__name__)

UNIFIED_TABLE = "all_deliveries"
LEDGER_TABLE = "loaded_files"

# Lineage column appended to tables created by `ingest_once`: each row's source file and run.
_ORIGIN_COLUMN = "origin"
_ORIGIN_TYPE = StructType().add("object_key", "string").add("run_no", "integer")
_LEDGER_SCHEMA = "object_key STRING, run_no INT, table_name STRING, n_rows BIGINT"


@dataclass(frozen=True)
class IngestReport:
    """The result of an ingestion run.

    `files` holds the validation results, with a `loaded` flag and any rejection `reason`.
    `stopped_at` is the object key of the bad file that stopped the run early, if any.
    """

    files: DataFrame
    stopped_at: str | None = None

    @property
    def refused(self) -> DataFrame:
        """The rejected files and their rejection reasons."""
        return self.files.filter("reason IS NOT NULL").select(
            "object_key", "table_name", "reason"
        )


def ingest(
    delivery: CsvFiles,
    database: Database,
    *,
    by_position: bool = False,
    load_time: datetime | None = None,
) -> IngestReport:
    """Append well-formed files that match their table's schema and reject other files entirely.

    A new table takes the columns of its first well-formed file; an existing one keeps its schema.
    A file matches if it has the same column names in any order or, with `by_position`, the same
    column count. This is not idempotent: a rerun appends everything again.
    """
    columns = _resolve_table_columns(delivery, database)
    files = _with_rejection_reason(
        validate_files(delivery.inspected, columns), by_position
    )
    report = IngestReport(files.selectExpr("*", "reason IS NULL AS loaded"))
    positional_indices = expr("sequence(0, size(header) - 1)")
    field_indices = (
        positional_indices if by_position else get_header_indices(col("expected"))
    )
    accepted = report.files.filter("loaded").withColumn("places", field_indices)
    _append_files(
        delivery, accepted, database, columns, load_time or current_load_time()
    )
    log_rejected_files(report.refused)
    return report


def ingest_once(
    delivery: CsvFiles,
    database: Database,
    audit_db: Database,
    *,
    stop_at_bad_file: bool = False,
    load_time: datetime | None = None,
) -> IngestReport:
    """Load files like `ingest`, but skip those already loaded, making reruns idempotent.

    `LEDGER_TABLE` in the audit database records each loaded file with its run number.
    A run writes to each table atomically, so an interruption never leaves a file partially loaded.
    With `stop_at_bad_file`, only files whose keys sort before the first rejected file are loaded.
    """
    run_no = _reconcile_ledger(delivery, database, audit_db) + 1
    pending = anti_join(delivery.files, audit_db[LEDGER_TABLE], "object_key")
    delivery = delivery.narrowed_to(materialize(pending, "pending-files"))
    columns = _resolve_table_columns(delivery, database)
    for table in columns:
        if table in database and not _find_origin_column(database[table]):
            raise ValueError(f"{table} doesn't record where its rows came from")

    files = _with_rejection_reason(validate_files(delivery.inspected, columns))
    should_load = col("reason").isNull()
    stopped_at = None
    if stop_at_bad_file:
        stopped_at = files.filter(~should_load).agg(F.min("object_key")).collect()[0][0]
    if stopped_at is not None:
        should_load &= col("object_key") < stopped_at
        logger.warning("Stopping at the bad file %r", stopped_at)
    report = IngestReport(files.withColumn("loaded", should_load), stopped_at)

    accepted = report.files.filter("loaded").withColumn(
        "places", get_header_indices(col("expected"))
    )
    _append_files(
        delivery, accepted, database, columns, load_time or current_load_time(), run_no
    )
    ledger_exprs = [
        "object_key",
        f"{run_no} AS run_no",
        "table_name",
        "n_records AS n_rows",
    ]
    audit_db.append_run(LEDGER_TABLE, accepted.selectExpr(*ledger_exprs), run_no)
    if stopped_at is None:
        log_rejected_files(report.refused)
    return report


def ingest_unified(
    delivery: CsvFiles,
    database: Database,
    table: str = UNIFIED_TABLE,
    *,
    load_time: datetime | None = None,
) -> IngestReport:
    """Append every well-formed file to a single wide table, regardless of file name.

    The table is created from the sorted union of all headers, and columns missing from a file are
    null. Once the table exists, files with unknown columns are rejected. Each load's output files
    contain a single load time, so the table is clustered by load time.
    """
    if table in database:
        column_names = get_string_columns(database[table])
    else:
        column_names = delivery.header_names()
        database.create_if_absent(table, build_landing_schema(column_names))
    field_indices = get_header_indices(lit(column_names).cast("ARRAY<STRING>"))
    reason = (
        "coalesce(defect, IF(n_placed < size(header), 'other_columns', NULL)) AS reason"
    )
    files = delivery.inspected.withColumn("places", field_indices).selectExpr(
        "*",
        "size(array_remove(places, -1)) AS n_placed",
        reason,
        "reason IS NULL AS loaded",
    )
    records = delivery.records(files.filter("loaded"))
    landing_df = _to_landing_rows(
        records, database[table].schema, load_time or current_load_time()
    )
    with session_defaults(database.spark, CODEGEN_SETTINGS):
        database.append(table, landing_df.sortWithinPartitions(LOAD_TIME))
    report = IngestReport(files)
    log_rejected_files(report.refused)
    return report


def create_missing_tables(delivery: CsvFiles, database: Database) -> None:
    """Create an empty table for each missing destination that has a well-formed file."""
    new_feeds = delivery.narrowed_to(
        delivery.files.filter(~col("table_name").isin(list(database)))
    )
    for table, column_names in _resolve_table_columns(new_feeds, database).items():
        database.create_if_absent(table, build_landing_schema(column_names))


def build_landing_schema(names: Iterable[str], with_origin: bool = False) -> StructType:
    """Build a raw table schema: string columns, load time and, for `ingest_once`, the origin."""
    origin = [(_ORIGIN_COLUMN, _ORIGIN_TYPE.simpleString())] if with_origin else []
    return build_schema(
        [*((name, "STRING") for name in names), (LOAD_TIME, "TIMESTAMP"), *origin]
    )


def count_rows_by_origin(database: Database) -> DataFrame:
    """Count stored rows per source file, in the ledger's schema, without reading the ledger."""
    counts = [metadata_table(database.spark, [], _LEDGER_SCHEMA)]
    for table, df in database.items():
        if origin_col := _find_origin_column(df):
            origins = df.select(
                f"{quoted(origin_col)}.*", lit(table).alias("table_name")
            )
            counts.append(
                origins.groupBy(origins.columns).agg(count("*").alias("n_rows"))
            )
    return union_all(counts)


def _resolve_table_columns(
    delivery: CsvFiles, database: Database
) -> dict[str, list[str]]:
    """Map each table with a well-formed file to its string columns. Collects one row per table."""
    return {
        table: get_string_columns(database[table]) if table in database else header
        for table, header in infer_expected_headers(delivery.inspected).collect()
    }


def _with_rejection_reason(files: DataFrame, by_position: bool = False) -> DataFrame:
    is_compatible = (
        "size(header) = size(expected)" if by_position else "verdict != 'other_columns'"
    )
    return files.selectExpr(
        "*", f"coalesce(defect, IF({is_compatible}, NULL, verdict)) AS reason"
    )


def _append_files(
    delivery: CsvFiles,
    files: DataFrame,
    database: Database,
    columns: Mapping[str, list[str]],
    load_time: datetime,
    run_no: int | None = None,
) -> None:
    """Run one write per table, reading only that table's files and shuffling no records."""
    volumes = dict(files.groupBy("table_name").agg(Volume.aggregate()).collect())

    def append_to_table(table: str) -> None:
        if table in database:
            schema = database[table].schema
        else:
            schema = build_landing_schema(
                columns[table], with_origin=run_no is not None
            )
        table_files = files.filter(col("table_name") == table)
        records = delivery.records(table_files, Volume(*volumes[table]))
        landing_df = _to_landing_rows(records, schema, load_time, run_no)
        if run_no is None:
            database.append(table, landing_df)
        else:
            database.append_run(table, landing_df, run_no)

    with session_defaults(database.spark, CODEGEN_SETTINGS):
        run_concurrently(database.spark, append_to_table, volumes)


def _to_landing_rows(
    records: DataFrame,
    schema: StructType,
    load_time: datetime,
    run_no: int | None = None,
) -> DataFrame:
    """Project records onto the table schema: fields indexed by `places`, load time and origin."""
    field_exprs = iter(build_field_exprs(len(schema)))
    columns = []
    for field in schema:
        if field.dataType == StringType():
            value = expr(next(field_exprs))
        elif field.dataType == TimestampType():
            value = lit(load_time)
        elif field.dataType == _ORIGIN_TYPE:
            value = struct("object_key", lit(run_no).cast("int").alias("run_no"))
        else:
            raise ValueError(
                f"A raw table holds text, but {field.name} is {field.dataType}"
            )
        columns.append(value.alias(field.name, metadata=field.metadata))
    return records.select(columns)


def _find_origin_column(df: DataFrame) -> str | None:
    return next(
        (field.name for field in df.schema if field.dataType == _ORIGIN_TYPE), None
    )


def _reconcile_ledger(
    delivery: CsvFiles, database: Database, audit_db: Database
) -> int:
    """Backfill ledger entries missed by a failed run and return the last run number.

    The ledger is written last, so a failed run may have written to only some tables. Its rows have
    a higher run number than any in the ledger, and file statistics let Spark skip all other rows.
    """
    audit_db.create_if_absent(LEDGER_TABLE, StructType.fromDDL(_LEDGER_SCHEMA))
    recorded_run = _get_last_run_number(audit_db[LEDGER_TABLE])
    unrecorded = count_rows_by_origin(database).filter(col("run_no") > recorded_run)
    failed_run = _get_last_run_number(unrecorded)
    if failed_run:
        unrecorded = materialize(unrecorded, "unrecorded-files")
        partial_files = _roll_back_partial_files(unrecorded, delivery, database)
        audit_db.append_run(
            LEDGER_TABLE, anti_join(unrecorded, partial_files, "object_key"), failed_run
        )
    return max(recorded_run, failed_run)


def _roll_back_partial_files(
    counts: DataFrame, delivery: CsvFiles, database: Database
) -> DataFrame:
    """Delete the rows of any partially loaded files in `counts` and return those files."""
    files = delivery.narrowed_to(
        semi_join(delivery.files, counts, "object_key")
    ).inspected
    joined = counts.join(files.select("object_key", "n_records"), "object_key")
    partial_files = joined.filter("n_rows < n_records")
    for (table,) in partial_files.select("table_name").distinct().collect():
        df = database[table]
        keys = partial_files.select("object_key")
        is_same_file = df[quoted(_find_origin_column(df))].object_key == keys.object_key
        database.replace(table, df.join(keys, is_same_file, "left_anti"))
    return partial_files


def _get_last_run_number(entries: DataFrame) -> int:
    return entries.agg(F.max("run_no")).collect()[0][0] or 0
