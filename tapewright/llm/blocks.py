"""Skew-resistant block join that pairs each key's left and right rows in bounded-size blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, size, struct, when

from tapewright.llm.frames import store
from tapewright.operators.joins import counted_lookup


def build_block_pairs(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Return rows of `left` and `right` arrays that cover each key's left-right pairs exactly once.

    `entries` has `key`, `is_left`, `id` and `load`, the fraction of a block the entry occupies. Each
    side of a key is hash-partitioned into blocks by `id`, and each block pair becomes one row, so a
    hot key is spread across many tasks. The arrays hold rows of `items`, which is joined last (on
    `id`, plus `is_left` if present) to minimize shuffling of its large columns.
    """
    entries = store(entries, "entries")
    is_left = col("is_left")
    grid_sizes = entries.groupBy("key").agg(
        count("*").alias("n"),
        ceil(F.sum(when(is_left, col("load")))).alias("height"),
        ceil(F.sum(when(~is_left, col("load")))).alias("width"),
    )
    grid_row_expr = (
        "transform(sequence(0, width - 1), j -> pmod(xxhash64(id), height) * width + j)"
    )
    grid_col_expr = "sequence(pmod(xxhash64(id), width), height * width - 1, width)"
    cell_assignments = counted_lookup(
        entries, store(grid_sizes.dropna(), "grids"), "key", "n"
    ).selectExpr(
        "key",
        "is_left",
        "id",
        f"explode(IF(is_left, {grid_row_expr}, {grid_col_expr})) AS cell",
    )
    item_struct = struct(*items.drop("is_left").columns)
    return (
        cell_assignments.join(
            items, [column for column in ("id", "is_left") if column in items.columns]
        )
        .repartition("key", "cell")
        .groupBy("key", "cell")
        .agg(
            collect_list(when(is_left, item_struct)).alias("left"),
            collect_list(when(~is_left, item_struct)).alias("right"),
        )
        .filter((size("left") > 0) & (size("right") > 0))
        .select("left", "right")
    )
