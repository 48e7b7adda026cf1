"""Distributed running totals and ranks that avoid moving a table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from tapewright.runtime import materialize


def with_exclusive_running_total(
    df: DataFrame,
    output_column: str,
    amount: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`, the sum of `amount` over the preceding rows in the same `within` group.

    An amount of 1 gives zero-based ranks. Ties in `order_by` are broken arbitrarily, and nulls form
    their own group. The table is range-partitioned by the sort order and each partition is summed
    independently; only the subtotals, one row per group and partition, are combined.
    """
    ranges_df = df.withColumns({"_amount": amount, "_group": struct(lit(0), *within)})
    ranges_df = ranges_df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges_df = materialize(ranges_df, "ranges")

    def sum_preceding(
        partition_columns: Sequence[str], order_columns: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*order_columns)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_amount").over(window) - col("_amount")

    partition_keys = ["_group", "_range"]
    subtotals_df = ranges_df.groupBy(*partition_keys).agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = subtotals_df.select(
        *partition_keys, sum_preceding(["_group"], ["_range"]).alias("_carried")
    )
    running_total = col("_carried") + sum_preceding(partition_keys, order_by)
    return ranges_df.join(offsets_df, partition_keys).select(
        *df.columns, running_total.alias(output_column)
    )
