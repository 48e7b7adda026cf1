"""Exact column profiling: completeness, type validity and candidate join keys."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from tapewright.functions import casts
from tapewright.functions.names import sql_string, get_string_columns
from tapewright.operators.cells import Cells, TableColumn
from tapewright.runtime import metadata_table, union_all

# Candidate types for inference, narrowest first, each mapped to the types whose values it accepts.
CANDIDATE_TYPES = {
    "INT": ("INT",),
    "DECIMAL(18,2)": ("INT", "DECIMAL(18,2)"),
    "DOUBLE": ("INT", "DECIMAL(18,2)", "DOUBLE"),
    "DATE": ("DATE",),
    "UUID": ("UUID",),
}
LIKELY_TYPE_MIN_PERCENT = 95


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return each table's row count, using a single query that reads no columns.

    Tables are counted before the union, as grouping by table name would need a lookup per row.
    """
    counts = dict.fromkeys(tables, 0)
    if counts:
        n_rows = count("*").alias("n_rows")
        counts_df = union_all(
            tables[table].agg(lit(table).alias("name"), n_rows) for table in counts
        )
        counts.update(counts_df.collect())
    return counts


def column_profile(cells: Cells) -> DataFrame:
    """Compute `n_rows`, `n_null`, `n_empty`, `n_distinct` (non-null) and `n_chars` per column."""
    # Each table's first column gives its row count. Skip other nulls, which dominate wide tables.
    first_column_ids = [
        i for i, column in enumerate(cells.columns) if column.column_no == 1
    ]
    values_df = cells.rows.filter(
        col("value").isNotNull() | col("column_id").isin(first_column_ids)
    )
    stats_df = cells.measure(
        "sum(count) AS n_counted",
        "sum(count) FILTER (WHERE value IS NOT NULL) AS n_filled",
        "sum(count) FILTER (WHERE value = '') AS n_empty",
        "count(value) AS n_distinct",
        "sum(count * length(value)) AS n_chars",
        of=values_df.groupBy("column_id", "value").count(),
    )
    return stats_df.fillna(0).selectExpr(
        *TableColumn._fields,
        "max(n_counted) OVER (PARTITION BY table_name) AS n_rows",
        "max(n_counted) OVER (PARTITION BY table_name) - n_filled AS n_null",
        "n_empty",
        "n_distinct",
        "n_chars",
    )


def castability(cells: Cells) -> DataFrame:
    """Compute `n_valid`, `n_invalid` and `n_null` for each column and candidate `type_name`."""
    map_entries = ", ".join(
        f"'{name}', {_valid_count_expr(name)}" for name in CANDIDATE_TYPES
    )
    stats_df = cells.measure(
        "sum(count) AS n_rows",
        "sum(count) FILTER (WHERE kind IS NOT NULL) AS n_filled",
        f"map({map_entries}) AS valid",
        of=_count_by_narrowest_type(cells.rows, ["column_id"]),
    )
    return _summarize_validity(
        stats_df.withColumn("type_name", explode(lit(list(CANDIDATE_TYPES))))
    )


def profile_type_validity(cells: Cells, types: Sequence[Collection[str]]) -> DataFrame:
    """Like `castability`, for arbitrary types. `types` lists the types to check for each column."""
    column_ids_by_type = defaultdict(list)
    for column_id, names in enumerate(types):
        for name in names:
            column_ids_by_type[name].append(str(column_id))
    map_entries = [
        f"{sql_string(name)}, "
        f"count_if(IF(column_id IN ({', '.join(ids)}), {casts.is_valid('value', name)}, false))"
        for name, ids in column_ids_by_type.items()
    ]
    stats_df = cells.measure(
        "count(*) AS n_rows",
        "count(value) AS n_filled",
        f"CAST(map({', '.join(map_entries)}) AS MAP<STRING, BIGINT>) AS valid",
    )
    candidates = [
        (column_id, name) for column_id, names in enumerate(types) for name in names
    ]
    candidates_df = metadata_table(
        cells.spark, candidates, "column_id INT, type_name STRING"
    )
    return _summarize_validity(stats_df.join(candidates_df, "column_id"))


def infer_types(values_df: DataFrame, column: Sequence[str]) -> DataFrame:
    """Infer types for each group of string `value`s; `column` lists the grouping columns.

    Blank values are ignored. `safe_type` is the first candidate valid for all `n_values` remaining
    values, and `likely_type` the first valid for at least `LIKELY_TYPE_MIN_PERCENT` percent of
    them. Both fall back to STRING.
    """
    n_values = "sum(IF(kind != 'BLANK', count, 0))"

    def build_type_expr(min_percent: int) -> str:
        cases = " ".join(
            f"WHEN {_valid_count_expr(name)} * 100 >= {n_values} * {min_percent} THEN '{name}'"
            for name in CANDIDATE_TYPES
        )
        return f"CASE WHEN {n_values} = 0 THEN 'STRING' {cases} ELSE 'STRING' END"

    return (
        _count_by_narrowest_type(values_df, column)
        .groupBy(*column)
        .agg(
            F.expr(f"{n_values} AS n_values"),
            F.expr(f"{build_type_expr(100)} AS safe_type"),
            F.expr(f"{build_type_expr(LIKELY_TYPE_MIN_PERCENT)} AS likely_type"),
        )
    )


def find_shared_columns(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """Map each table, in name order, to the string column names it shares with another table."""
    columns = {table: get_string_columns(tables[table]) for table in sorted(tables)}
    all_names = [name for names in columns.values() for name in names]
    return {
        table: [name for name in names if all_names.count(name) > 1]
        for table, names in columns.items()
    }


def find_join_candidates(
    spark: SparkSession, tables: Mapping[str, DataFrame], with_totals: bool = False
) -> DataFrame:
    """Profile each string column shared by a pair of tables as a candidate join key.

    `overlap` is the fraction of the smaller side's distinct values found on both sides. Each
    `max_matches` is the highest row count of any shared value on that side. Null and empty values
    are ignored. Values are shuffled once, with a count per table, regardless of the number of
    pairs. `with_totals` adds `left_values` and `right_values`, which include duplicates.
    """
    cells = Cells(spark, tables, find_shared_columns(tables))
    count_columns = {table: f"n{i}" for i, table in enumerate(sorted(tables))}
    tables_by_column = defaultdict(list)
    for table, name, _ in cells.columns:
        tables_by_column[name].append(table)
    candidates = [
        (*pair, name)
        for name in tables_by_column
        for pair in combinations(tables_by_column[name], 2)
    ]
    pairs = sorted({(left, right) for left, right, _ in candidates})

    def lookup_by_column_id(indices: Iterable[int], alias: str) -> str:
        return f"CAST(array({', '.join(map(str, indices))}) AS ARRAY<INT>)[column_id] AS {alias}"

    # Every value is grouped by column name and counted by table, so encode both as integers.
    column_names = list(tables_by_column)
    table_names = list(count_columns)
    name_no = lookup_by_column_id(
        (column_names.index(column.column_name) for column in cells.columns), "name_no"
    )
    table_no = lookup_by_column_id(
        (table_names.index(column.table_name) for column in cells.columns), "table_no"
    )
    count_exprs = [
        f"count_if(table_no = {i}) AS {alias}"
        for i, alias in enumerate(count_columns.values())
    ]
    stats_exprs = [
        _pair_stats_expr(count_columns[left], count_columns[right])
        for left, right in pairs
    ]
    stats_df = (
        cells.rows.filter("value != ''")
        .selectExpr(name_no, table_no, "value")
        .groupBy("name_no", "value")
        .agg(count("*"), *map(F.expr, count_exprs))
        # Values with equal counts contribute equally to every pair, so use one weighted row.
        .groupBy("name_no", *count_columns.values())
        .agg(count("*").alias("weight"))
        .groupBy("name_no")
        .agg(
            F.expr(
                f"CAST(array({', '.join(stats_exprs)}) AS ARRAY<ARRAY<BIGINT>>) AS pairs"
            )
        )
    )
    candidates_df = metadata_table(
        spark,
        [
            (*pair, name, column_names.index(name), pairs.index(tuple(pair)))
            for *pair, name in candidates
        ],
        "left_table STRING, right_table STRING, column_name STRING, name_no INT, pair INT",
    )
    total_exprs = [
        "coalesce(pairs[pair][5], 0) AS left_values",
        "coalesce(pairs[pair][6], 0) AS right_values",
    ]
    # The broadcast side has one row per column name.
    return candidates_df.join(broadcast(stats_df), "name_no", "left").selectExpr(
        "left_table",
        "right_table",
        "column_name",
        "coalesce(pairs[pair][0], 0) AS left_distinct",
        "coalesce(pairs[pair][1], 0) AS right_distinct",
        "coalesce(pairs[pair][2], 0) AS n_shared",
        "try_divide(n_shared, least(left_distinct, right_distinct)) AS overlap",
        "coalesce(pairs[pair][3], 0) AS left_max_matches",
        "coalesce(pairs[pair][4], 0) AS right_max_matches",
        *(total_exprs if with_totals else ()),
    )


def profile_key_alignment(
    spark: SparkSession, tables: Mapping[str, DataFrame], key_types: Mapping[str, str]
) -> DataFrame:
    """Profile the effect of casting each key to its target type in every table that has it.

    `n_invalid` rows fail the cast, and `n_spellings` distinct valid strings map to `n_keys` values.
    `safe_type` is the target type if no table has an invalid value, otherwise STRING.
    """
    keys_by_table = {
        name: [key for key in key_types if key in tables[name].columns]
        for name in tables
    }
    cells = Cells(spark, tables, keys_by_table)

    def build_case_expr(exprs_by_key: Mapping[str, str]) -> str:
        cases = [
            f"WHEN {sql_string(key)} THEN {expr}" for key, expr in exprs_by_key.items()
        ]
        return f"CASE column_name {' '.join(cases)} END"

    cast_exprs = {
        key: f"string({casts.typed('value', dtype)})"
        for key, dtype in key_types.items()
    }
    value_counts = (
        cells.rows.filter("value IS NOT NULL").groupBy("column_id", "value").count()
    )
    key_counts = (
        value_counts.join(cells.names(), "column_id")
        .groupBy("column_id", F.expr(f"{build_case_expr(cast_exprs)} AS key"))
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_spellings"))
    )
    stats_df = cells.measure(
        "sum(n_rows) FILTER (WHERE key IS NULL) AS n_invalid",
        "sum(n_spellings) FILTER (WHERE key IS NOT NULL) AS n_spellings",
        "count(key) AS n_keys",
        of=key_counts,
    ).fillna(0)
    all_valid = F.max("n_invalid").over(Window.partitionBy("column_name")) == 0
    target_type = F.expr(
        build_case_expr({key: sql_string(dtype) for key, dtype in key_types.items()})
    )
    return stats_df.select(
        col("column_name").alias("key_name"),
        "table_name",
        "n_invalid",
        "n_spellings",
        "n_keys",
        when(all_valid, target_type).otherwise("STRING").alias("safe_type"),
    )


def _count_by_narrowest_type(values_df: DataFrame, column: Sequence[str]) -> DataFrame:
    """Count values by `kind`: their narrowest type, BLANK, or null. Raw values are not shuffled."""
    is_valid = {name: casts.is_valid("value", name) for name in CANDIDATE_TYPES}
    # Cheap first-character and separator checks let most values skip all but one pattern match.
    type_expr = rf"""
        CASE
            WHEN {is_valid["UUID"]} THEN 'UUID'
            WHEN value >= 'A' THEN IF({is_valid["DOUBLE"]}, 'DOUBLE', 'STRING')
            WHEN contains(value, '-') AND {is_valid["DATE"]} THEN 'DATE'
            WHEN NOT contains(value, '.') AND {is_valid["INT"]} THEN 'INT'
            WHEN {is_valid["DECIMAL(18,2)"]} THEN 'DECIMAL(18,2)'
            WHEN {is_valid["DOUBLE"]} THEN 'DOUBLE'
            WHEN value RLIKE r'[^ \t\r\n]' THEN 'STRING'
            WHEN value IS NOT NULL THEN 'BLANK'
        END AS kind
    """
    return values_df.groupBy(*column, F.expr(type_expr)).count()


def _valid_count_expr(type_name: str) -> str:
    return f"sum(IF(kind IN ({', '.join(map(sql_string, CANDIDATE_TYPES[type_name]))}), count, 0))"


def _summarize_validity(stats_df: DataFrame) -> DataFrame:
    return stats_df.selectExpr(
        "table_name",
        "column_name",
        "type_name",
        "coalesce(valid[type_name], 0) AS n_valid",
        "coalesce(n_filled, 0) - n_valid AS n_invalid",
        "coalesce(n_rows - n_filled, 0) AS n_null",
    )


def _pair_stats_expr(left: str, right: str) -> str:
    is_shared = f"{left} > 0 AND {right} > 0"
    distinct_counts = [
        f"sum(IF({condition}, weight, 0))"
        for condition in (f"{left} > 0", f"{right} > 0", is_shared)
    ]
    max_matches = [f"max(IF({is_shared}, {side}, 0))" for side in (left, right)]
    totals = [f"sum({side} * weight)" for side in (left, right)]
    return f"array({', '.join([*distinct_counts, *max_matches, *totals])})"
