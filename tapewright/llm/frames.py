"""DataFrame helpers to read documents, process them with NumPy and materialize reused results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewright.runtime import materialize, session_defaults

CHUNK_BYTES = 1 << 21

# A materialized table is never recomputed, so its upstream shuffle files can be deleted right away.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids and filling null text with ""."""
    return docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def join_on_doc_id(
    docs: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow `metadata` on `doc_id`, using a shuffle hash join to avoid sorting the text."""
    return docs.join(metadata.hint("shuffle_hash"), "doc_id", how)


def filter_by_doc_ids(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `selected`, preserving all columns."""
    return join_on_doc_id(docs, selected.select("doc_id"), "left_semi").select(
        docs["*"]
    )


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in the shared directory and clean up its shuffle files."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `CHUNK_BYTES` of column `sized_by`."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[sized_by]).to_numpy()) // CHUNK_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func`, which returns the output columns, one chunk at a time to bound memory usage."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, sized_by):
            yield pa.record_batch(list(func(chunk)), schema=output_schema)

    return df.mapInArrow(map_partition, schema)


def sum_over_chunks(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], n_counters: int
) -> np.ndarray:
    """Sum the counter arrays that `count_fn` returns for each chunk of texts.

    Counts are summed within and then across partitions, so at most `n_counters` rows are collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(
            map(count_fn, chunks(batches)), np.zeros(n_counters, np.int64)
        )
        nonzero = np.flatnonzero(partial_sums)
        yield pa.record_batch({"counter": nonzero, "n": partial_sums[nonzero]})

    partition_counts = df.mapInArrow(sum_partition, "counter long, n long")
    summed = partition_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_counters, np.int64)
    totals[summed["counter"].to_numpy()] = summed["n"].to_numpy()
    return totals


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))
