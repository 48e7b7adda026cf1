"""Streaming jobs run against a snapshot replay, with a restart for each replayed batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.queries.workspace import Workspace, utc_date
from tapewright.schemas import (
    DELINQUENCY,
    DOCUMENTS,
    LOAD_TIME,
    LOAN_ID,
    PAYMENTS,
    RAW_TABLES,
)
from tapewright.streaming import delinquency, documents, files, payments
from tapewright.streaming.feeds import BATCH_ID, read_feed

FIRST_TRIGGER = utc_date(2025, 4)
# Loads between these cutoffs are replayed first, so that earlier loads arrive as late data.
REPLAY_CUTOFFS = (utc_date(2023), utc_date(2024))


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw payments after three triggers: initial files, remaining files and no new files."""
    workspace = Workspace(spark, data_dir)
    raw_db = workspace.database("raw")
    objects = workspace.snapshot["bucket_objects"]
    is_initial_file = col("last_modified") < lit(FIRST_TRIGGER)
    for batch_filter in (is_initial_file, ~is_initial_file):
        bucket = workspace.bucket(objects.filter(batch_filter))
        files.ingest_new_files(bucket, PAYMENTS, raw_db, _checkpoint_path(workspace))
    files.ingest_new_files(bucket, PAYMENTS, raw_db, _checkpoint_path(workspace))
    return raw_db[PAYMENTS].select("object_key", *RAW_TABLES[PAYMENTS])


def stream_cleanse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed payments accepted by the stream: those with a known loan and borrower."""
    workspace = Workspace(spark, data_dir)
    cleansed_db = workspace.database("cleansed")

    def run_job(feed: DataFrame, checkpoint: str) -> None:
        payments.cleanse_payments(feed, workspace.raw, cleansed_db, checkpoint)

    _replay(workspace, PAYMENTS, run_job)
    return cleansed_db[payments.ACCEPTED_PAYMENTS].drop(BATCH_ID)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment feed metrics per load day: volume, invalid rows, late rows and total."""
    workspace = Workspace(spark, data_dir)
    audit_db = workspace.database("audit")
    _replay(
        workspace,
        PAYMENTS,
        lambda feed, checkpoint: payments.monitor_loads(feed, audit_db, checkpoint),
    )
    return audit_db[payments.DAILY_PAYMENT_LOADS]


def stream_upsert_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of delinquency reports and return the latest status for each loan."""
    workspace = Workspace(spark, data_dir)
    table = RangePartitionedTable(
        workspace.database("cleansed"), delinquency.LATEST_DELINQUENCY, LOAN_ID
    )

    def run_job(feed: DataFrame, checkpoint: str) -> None:
        delinquency.upsert_statuses(feed, table, checkpoint)

    _replay(workspace, DELINQUENCY, run_job)
    return table.read()


def stream_drop_repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the document stream and return the stored documents."""
    workspace = Workspace(spark, data_dir)
    cleansed_db = workspace.database("cleansed")

    def run_job(feed: DataFrame, checkpoint: str) -> None:
        documents.ingest_distinct_documents(feed, cleansed_db, checkpoint)

    _replay(workspace, DOCUMENTS, run_job)
    return cleansed_db[documents.DISTINCT_DOCUMENTS].drop(BATCH_ID)


def _replay(
    workspace: Workspace, table: str, run_job: Callable[[DataFrame, str], None]
) -> None:
    """Append a whole table to a feed directory in three batches, running the job after each."""
    feed_dir = f"{workspace.folder}/feed"
    is_before_window = col(LOAD_TIME) < lit(REPLAY_CUTOFFS[0])
    is_after_window = col(LOAD_TIME) >= lit(REPLAY_CUTOFFS[1])
    for batch_filter in (
        ~is_before_window & ~is_after_window,
        is_before_window,
        is_after_window,
    ):
        workspace.snapshot[table].filter(batch_filter).write.mode("append").parquet(
            feed_dir
        )
        run_job(
            read_feed(workspace.spark, feed_dir, table), _checkpoint_path(workspace)
        )


def _checkpoint_path(workspace: Workspace) -> str:
    return f"{workspace.folder}/progress"
