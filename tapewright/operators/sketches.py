"""Approximate column profiling using mergeable sketches.

Each profile scans the data once and shuffles only fixed-size sketches, never raw values.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, theta_sketch_agg

from tapewright.operators.cells import Cells
from tapewright.runtime import materialize, metadata_table

# Sketches with 2^14 registers or entries have a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14
# These sizes bound the count error at 0.1% of the rows and keep the rank error below that.
_MAX_TRACKED_VALUES = 4096
_QUANTILE_SKETCH_SIZE = 4096


def cardinalities(cells: Cells) -> DataFrame:
    """Return exact `n_filled` and `approx_distinct` per column, ignoring null and empty values."""
    return (
        cells.measure(
            "count(*) AS n_filled",
            f"hll_sketch_estimate(hll_sketch_agg(value, {_LOG_SKETCH_SIZE})) AS approx_distinct",
            of=cells.rows.filter("value != ''"),
        )
        .select("table_name", "column_name", "n_filled", "approx_distinct")
        .fillna(0)
    )


def overlaps(cells: Cells) -> DataFrame:
    """Estimate the Jaccard similarity (`approx_jaccard`) of every cross-table column pair.

    Pairs are generated from the schemas, so their number is independent of the row count.
    """
    sketch = theta_sketch_agg("value", _LOG_SKETCH_SIZE).alias("sketch")
    sketches = materialize(
        cells.rows.filter("value != ''").groupBy("column_id").agg(sketch), "sets"
    )
    columns = sorted(
        (table, name, i) for i, (table, name, _) in enumerate(cells.columns)
    )
    pairs = metadata_table(
        cells.spark,
        [
            (*left, *right)
            for left, right in combinations(columns, 2)
            if left[0] != right[0]
        ],
        "left_table STRING, left_column STRING, left_id INT, "
        "right_table STRING, right_column STRING, right_id INT",
    )
    n_common = "theta_sketch_estimate(theta_intersection(left_set, right_set))"
    n_union = (
        f"theta_sketch_estimate(theta_union(left_set, right_set, {_LOG_SKETCH_SIZE}))"
    )
    return (
        pairs.join(sketches.toDF("left_id", "left_set"), "left_id", "left")
        .join(sketches.toDF("right_id", "right_set"), "right_id", "left")
        .selectExpr(
            "left_table",
            "left_column",
            "right_table",
            "right_column",
            f"least(coalesce(try_divide({n_common}, {n_union}), 0D), 1D) AS approx_jaccard",
        )
    )


def frequent_values(cells: Cells, min_support: float = 0.015) -> DataFrame:
    """Return each `raw_value` estimated to occur in at least `min_support` of its table's rows."""
    k = int(1 / min_support) + 1
    top_k = cells.measure(
        "count(*) AS n_rows",
        f"approx_top_k(value, {k}, {max(k, _MAX_TRACKED_VALUES)}) AS top",
    )
    return (
        top_k.selectExpr("*", "inline(top) AS (raw_value, approx_rows)")
        .filter(f"raw_value IS NOT NULL AND approx_rows >= {min_support} * n_rows")
        .select("table_name", "column_name", "raw_value", "approx_rows")
    )


def amount_quantiles(
    df: DataFrame, group_col: Column, amount_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `n_amounts` and the `approx_amount` for each group and percentile `pct`.

    DECIMAL(18,2) amounts are sketched as integer cents, so each result is an actual input value.
    """
    cents = f"CAST({amount_col} * 100 AS BIGINT)"
    sketches = df.groupBy(group_col).agg(
        expr(f"count({amount_col}) AS n_amounts"),
        expr(f"kll_sketch_agg_bigint({cents}, {_QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    exprs = [
        f"{pct}, kll_sketch_get_quantile_bigint(sketch, {pct / 100}D)"
        for pct in percentiles
    ]
    return (
        sketches.filter("n_amounts > 0")
        .selectExpr("*", f"stack({len(exprs)}, {', '.join(exprs)}) AS (pct, cents)")
        .selectExpr(
            sketches.columns[0],
            "pct",
            "n_amounts",
            "CAST(cents * 0.01 AS DECIMAL(18,2)) AS approx_amount",
        )
    )
