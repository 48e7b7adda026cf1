"""Incrementally ingest each file in a bucket exactly once.

Spark's file stream source skips names that start with `_` or `.` and tracks all others on the
driver. Instead, each trigger appends the bucket's new files to a manifest table, which is streamed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapewright.functions.times import current_load_time
from tapewright.operators.joins import anti_join
from tapewright.runtime import materialize, metadata_table
from tapewright.schemas import LOAD_TIME, RAW_TABLES, raw_schema
from tapewright.sources.bucket import LISTING_SCHEMA, Bucket
from tapewright.sources.csv_files import CsvFiles
from tapewright.sources.database import Database
from tapewright.sources.folders import Folder
from tapewright.streaming.feeds import NO_AGE_LIMIT, append_idempotent, drain


def ingest_new_files(
    bucket: Bucket,
    table: str,
    database: Database,
    checkpoint: str,
    files: DataFrame | None = None,
) -> None:
    """Append the rows of a raw table's unprocessed files, with their `object_key`, and stop.

    A file of any name is loaded if it is valid and has exactly the table's declared columns. `files`
    overrides the bucket listing. The manifest is stored in the `checkpoint` folder.
    """
    spark = bucket.spark
    manifest = Folder(bucket.spark, f"{checkpoint}/manifest")
    manifest.create()
    listing_df = (bucket.list_files() if files is None else files).filter(
        col("table_name") == table
    )
    manifest_df = spark.read.schema(LISTING_SCHEMA).parquet(manifest.location)
    new_files_df = materialize(
        anti_join(listing_df, manifest_df, "object_key"), "arrivals"
    )
    if not new_files_df.isEmpty():
        new_files_df.hint("rebalance").write.mode("append").parquet(manifest.location)

    def write_batch(batch_files_df: DataFrame, batch_id: int) -> None:
        records_df = CsvFiles(bucket, materialize(batch_files_df, "arrivals")).scan(
            list(RAW_TABLES[table])
        )
        timestamped_df = records_df.withColumn(LOAD_TIME, lit(current_load_time()))
        append_idempotent(database, table, timestamped_df, batch_id)

    reader = spark.readStream.schema(LISTING_SCHEMA).options(**NO_AGE_LIMIT)
    drain(reader.parquet(manifest.location), checkpoint, write_batch)
    if table not in database:
        empty_df = metadata_table(spark, [], f"object_key STRING, {raw_schema(table)}")
        append_idempotent(database, table, empty_df, batch_id=0)
