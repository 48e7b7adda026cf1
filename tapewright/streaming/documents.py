"""Ingest loan documents, deduplicating repeated deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from tapewright.operators.conform import conform
from tapewright.schemas import DOCUMENTS, LOAN_ID, RAW_TABLES
from tapewright.sources.database import Database
from tapewright.streaming.feeds import ROCKSDB_STATE_SETTINGS, append_idempotent, drain

DISTINCT_DOCUMENTS = "distinct_documents"


def ingest_distinct_documents(
    stream_df: DataFrame, database: Database, checkpoint: str
) -> None:
    """Append new documents, deduplicating against all previous batches with no watermark.

    `dropDuplicates` would shuffle every copy of a document to one task, whereas an aggregation
    combines duplicates before the shuffle. The state holds the timestamps of the first and last
    batch containing each document, and a document is new when the two are equal.
    """
    documents_df = conform(stream_df, RAW_TABLES[DOCUMENTS]).dropna(subset=[LOAN_ID])
    flagged_df = (
        documents_df.withColumn("batch_time", current_timestamp())
        .groupBy(documents_df.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            database,
            DISTINCT_DOCUMENTS,
            batch_df.filter("is_new").drop("is_new"),
            batch_id,
        )

    drain(
        flagged_df,
        checkpoint,
        write_batch,
        output_mode="update",
        defaults=ROCKSDB_STATE_SETTINGS,
    )
