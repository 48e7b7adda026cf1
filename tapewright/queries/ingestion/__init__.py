"""Queries that inspect the bucket's files and ingest them into raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr

from tapewright.operators.cells import Cells
from tapewright.operators.profiling import column_profile, count_table_rows
from tapewright.plans import deliveries, ingest
from tapewright.queries.workspace import Workspace
from tapewright.runtime import metadata_table
from tapewright.schemas import BORROWERS, RAW_TABLES
from tapewright.sources.snapshot import Snapshot


def file_manifest_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-empty files with their size and the raw table each is routed to by file name."""
    files_df = Workspace(spark, data_dir).bucket().list_files()
    return files_df.select("object_key", "n_bytes", "table_name")


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's column names in order, as delivered, even if its body is malformed."""
    headers_df = Workspace(spark, data_dir).delivery().headers()
    columns_df = headers_df.selectExpr(
        "object_key", "posexplode(header) AS (place, column_name)"
    )
    return columns_df.selectExpr("object_key", "place + 1 AS column_no", "column_name")


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result and record count to catch problems before loading."""
    validated_df = deliveries.validate_files(
        Workspace(spark, data_dir).delivery().inspected
    )
    return validated_df.select("object_key", "table_name", "verdict", "n_records")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's header layouts, when each was used, and how it differs from the first."""
    layouts_df = deliveries.summarize_header_layouts(
        Workspace(spark, data_dir).dated_delivery().inspected
    )
    diff_columns = {column: array_join(column, "|") for column in ("added", "missing")}
    return layouts_df.withColumns(diff_columns).drop("header")


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, which would load duplicate rows."""
    return deliveries.find_duplicate_files(Snapshot(spark, data_dir)["bucket_objects"])


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed column, infer the type that fits all values and the type that fits most."""
    return deliveries.feed_types(Workspace(spark, data_dir).delivery())


def scan_borrower_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all borrower files that match the declared columns, keeping values as raw strings."""
    delivery = Workspace(spark, data_dir).delivery()
    return delivery.routed_to(BORROWERS).scan(list(RAW_TABLES[BORROWERS]))


def ingest_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket into an empty database, matching fields by name, and profile the result."""
    return _ingest_and_profile(Workspace(spark, data_dir), by_position=False)


def ingest_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `ingest_bucket`, but match fields by position so files with renamed headers load too."""
    return _ingest_and_profile(Workspace(spark, data_dir), by_position=True)


def ingest_rerun_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket twice into existing raw tables, counting rows before and after each run."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.database_with("raw", RAW_TABLES)
    delivery = workspace.delivery()

    initial_counts = count_table_rows(raw)
    report = ingest.ingest(delivery, raw)
    first_run_counts = count_table_rows(raw)
    ingest.ingest(delivery, raw)
    row_counts_df = metadata_table(
        spark,
        [
            (name, initial_counts.get(name, 0), first_run_counts[name], n)
            for name, n in count_table_rows(raw).items()
        ],
        "table_name STRING, rows_before BIGINT, rows_after_first BIGINT, rows_after_second BIGINT",
    )
    file_counts_df = report.files.groupBy("table_name").agg(
        expr("count_if(loaded) AS files_loaded"),
        expr("count_if(NOT loaded) AS files_refused"),
    )
    return file_counts_df.join(row_counts_df, "table_name", "right").fillna(0)


def ingest_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion at the first invalid file, resume, and report which run loaded each file."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.database("raw")
    audit = workspace.database("audit")
    delivery = workspace.delivery()
    ingest.ingest_once(delivery, raw, audit, stop_at_bad_file=True)
    ingest.ingest_once(delivery, raw, audit)

    runs_df = audit[ingest.LEDGER_TABLE].selectExpr("object_key", "run_no AS loaded_in")
    row_counts_df = (
        ingest.count_rows_by_origin(raw)
        .groupBy("object_key")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return (
        delivery.files.select("object_key", "table_name")
        .join(runs_df, "object_key", "left")
        .join(row_counts_df, "object_key", "left")
        .fillna({"n_rows": 0})
    )


def unified_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid files into one table with the union of their columns, and profile it."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.database("raw")
    ingest.ingest_unified(workspace.delivery(), raw)
    profile_df = column_profile(Cells(spark, raw))
    return profile_df.select(
        "column_name", "column_no", "n_rows", "n_null", "n_empty", "n_distinct"
    )


def _ingest_and_profile(workspace: Workspace, by_position: bool) -> DataFrame:
    raw = workspace.database("raw")
    ingest.ingest(workspace.delivery(), raw, by_position=by_position)
    return column_profile(Cells(workspace.spark, raw)).select(
        "table_name",
        "column_name",
        "column_no",
        "n_rows",
        "n_empty",
        "n_distinct",
        "n_chars",
    )
