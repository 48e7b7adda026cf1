"""Hot key detection and salting for skewed joins.

Spark detects skewed partitions by compressed size, and duplicate rows compress to almost nothing.
Hot keys are therefore detected up front for inputs that may contain duplicates. They only affect
which task processes a row: the join result is the same regardless of which keys are salted.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tapewright.functions.names import quoted
from tapewright.runtime import task_count

SALT_COLUMN = "_salt"

_MAX_HOT_KEYS = 100
_MIN_HOT_KEY_ROWS = 5000
_MIN_COUNTED_ROWS = 500
_SAMPLE_FRACTION = 0.01


def estimate_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the hot keys, including null, from a sample of the rows.

    `df` should be a direct file scan, since this reads the key column an extra time.
    """
    keys = df.select(col(quoted(key)).alias("key"))
    if keys.rdd.getNumPartitions() < 2:
        return []
    counts = keys.sample(_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    hot_df = counts.filter(col("count") >= _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION)
    return [row.key for row in hot_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def get_hot_keys_from_counts(df: DataFrame, key: str, count_col: str) -> list:
    """Return hot keys like `estimate_hot_keys`, using a stored table of row counts per key."""
    hot_df = df.filter(col(count_col) >= _MIN_HOT_KEY_ROWS).orderBy(desc(count_col))
    return [row[0] for row in hot_df.select(quoted(key)).take(_MAX_HOT_KEYS)]


def get_largest_keys(df: DataFrame, key: str, count_col: str) -> list:
    """Return the most frequent keys, using a stored table of exact row counts per key.

    Returns at most one key per task, since any further key has fewer rows than the average task.
    """
    top_df = df.filter(col(count_col) >= _MIN_COUNTED_ROWS).orderBy(
        desc(count_col), quoted(key)
    )
    return [
        row[0] for row in top_df.select(quoted(key)).take(task_count(df.sparkSession))
    ]


def distribution_hash(df: DataFrame) -> Column:
    """Build a hash for distributing rows. Duplicates are only sure to match within an input split.

    The hash is independent of row order, so it is deterministic across task retries.
    """
    hashable = [
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return F.hash(*hashable).cast("long") + spark_partition_id()


def salt_join_inputs(
    left: DataFrame, right: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides of a join. Callers must include it in the join keys.

    For hot keys, left rows are spread over one salt per task and right rows are replicated to each.
    """
    if not hot_keys:
        return left.withColumn(SALT_COLUMN, lit(0)), right.withColumn(
            SALT_COLUMN, lit(0)
        )
    is_hot = col(quoted(key)).isin(*hot_keys) | col(quoted(key)).isNull()
    n_salts = when(is_hot, task_count(left.sparkSession)).otherwise(1)
    return (
        left.withColumn(
            SALT_COLUMN, pmod(distribution_hash(left), n_salts).cast("int")
        ),
        right.withColumn(SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))),
    )
