"""The source, trigger and exactly-once sink shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewright.runtime import session_defaults, task_count
from tapewright.schemas import raw_schema
from tapewright.sources.database import Database

BATCH_ID = "batch_id"

# For state that grows with the data and must therefore stay off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark skips files more than a week older than the newest one it has seen.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}

_MAX_BYTES_PER_BATCH = 2**40


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the raw table's string schema."""
    reader = spark.readStream.schema(raw_schema(table))
    return reader.options(
        **NO_AGE_LIMIT, maxBytesPerTrigger=_MAX_BYTES_PER_BATCH
    ).parquet(folder)


def drain(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    defaults: dict[str, str] | None = None,
) -> None:
    """Resume from `checkpoint`, process all available data, and stop.

    Spark replays the unfinished batch after a failure, so `write_batch` must be idempotent.
    `defaults` are settings applied while the stream runs, unless the session already sets them.
    """
    spark = stream_df.sparkSession
    partition_settings = {"spark.sql.shuffle.partitions": str(task_count(spark))}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    with session_defaults(spark, partition_settings | (defaults or {})):
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()


def append_idempotent(
    database: Database, table: str, df: DataFrame, batch_id: int
) -> None:
    """Write a batch to its `batch_id` partition, so that a replay overwrites the same partition."""
    if any(
        stored_batch_id > batch_id
        for stored_batch_id in database.partition_values(table)
    ):
        raise RuntimeError(
            f"{table} holds later batches than its stream's checkpoint knows of"
        )
    database.replace_partitions(
        table, df.withColumn(BATCH_ID, lit(batch_id)), BATCH_ID, [batch_id]
    )
