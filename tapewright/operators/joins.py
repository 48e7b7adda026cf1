"""Equi-joins that keep partitions balanced when join keys are skewed.

Joins on non-unique keys fan out. These joins multiply a count instead of duplicating rows: the
result is a *counted* table, whose `COPIES_COLUMN` holds each row's multiplicity. `expand_rows`
generates the copies as the last step, evenly across the cluster. Null keys never match.

Each join salts the `hot` keys of its left table, from `skew.estimate_hot_keys`. Spark splits other
skewed partitions at runtime, which is sufficient for a table of distinct rows.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, when
from pyspark.sql.types import AtomicType, IntegerType, LongType

from tapewright.functions.names import quoted
from tapewright.operators.skew import (
    SALT_COLUMN,
    get_largest_keys,
    distribution_hash,
    salt_join_inputs,
)
from tapewright.runtime import materialize, task_count, union_all

COPIES_COLUMN = "_copies"
COPIES_PER_RUN = 65_536

_MATCHES_PER_SHARD = 1024
_MAX_COPIES_IN_PLACE = 16
_MAX_COPIES_PER_TASK = 1024 * COPIES_PER_RUN


@dataclass(frozen=True)
class StoredCounts:
    """A table's precomputed key counts: a `column` of a stored `count_rows_by_key` result."""

    counts: DataFrame
    column: str


# A join that adds no columns only needs the other table's row count per key.
MatchSource = DataFrame | StoredCounts


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left", hot: Sequence = ()
) -> DataFrame:
    """Join to a lookup table that has at most one row per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions
    of `df` at runtime. It only splits them if neither shuffle is shared with an aggregation or
    another join on the key. Joining on a converted copy of the key gives every lookup its own
    shuffles.
    """
    if df.schema[key].dataType != lookup_df.schema[key].dataType:
        raise ValueError(f"{key} must have the same type on both sides of a join")
    if df.schema[key].dataType == IntegerType():
        key_expr = f"CAST({quoted(key)} AS BIGINT)"
    elif df.schema[key].dataType == LongType():
        key_expr = f"~{quoted(key)}"
    else:
        key_expr = f"CAST(CAST({quoted(key)} AS STRING) AS BINARY)"

    condition = "_sought = _found"
    if hot:
        df, lookup_df = salt_join_inputs(df, lookup_df, key, hot)
        lookup_df = lookup_df.withColumnRenamed(SALT_COLUMN, "_found_salt")
        condition += f" AND {SALT_COLUMN} = _found_salt"
    lookup_columns = [quoted(column) for column in lookup_df.columns if column != key]
    left_df = df.selectExpr("*", f"{key_expr} AS _sought")
    right_df = lookup_df.selectExpr(*lookup_columns, f"{key_expr} AS _found")
    joined_df = left_df.join(
        right_df, expr(condition), "left" if how == "inner" else how
    )
    if how == "inner":
        # With a native inner join, Spark would broadcast `df` itself if its files compress well.
        joined_df = joined_df.filter("coalesce(_sought = _found, false)")
    return joined_df.drop("_sought", "_found", SALT_COLUMN, "_found_salt")


def counted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, count_column: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup` against a stored table whose `count_column` holds each key's row count in `df`.

    The most frequent keys are salted. The count column is excluded from the result.
    """
    return lookup(
        df,
        lookup_df.drop(count_column),
        key,
        how,
        get_largest_keys(lookup_df, key, count_column),
    )


def semi_join(
    df: DataFrame, other: DataFrame, key: str, hot: Sequence = ()
) -> DataFrame:
    """Return the rows whose key occurs at least once in `other`."""
    return lookup(df, other.select(quoted(key)).distinct(), key, "left_semi", hot)


def anti_join(
    df: DataFrame, other: DataFrame, key: str, hot: Sequence = ()
) -> DataFrame:
    """Return the rows whose key is not in `other`. Unlike NOT IN, nulls in `other` are ignored."""
    return lookup(df, other.select(quoted(key)).distinct(), key, "left_anti", hot)


def count_rows_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key in any table, with a row count column named after each table.

    Null keys are included. All tables are partially aggregated before a single shared shuffle.
    """
    keys_df = union_all(
        df.selectExpr(quoted(key), f"{i} AS _table")
        for i, df in enumerate(tables.values())
    )
    count_exprs = [
        f"count_if(_table = {i}) AS {quoted(name)}" for i, name in enumerate(tables)
    ]
    return keys_df.groupBy(quoted(key)).agg(*map(expr, count_exprs))


def count_matches_by_key(tables: Mapping[str, MatchSource], key: str) -> DataFrame:
    """Like `count_rows_by_key`, but exclude null keys. Counts stored together are scanned once."""
    uncounted, stored = {}, {}
    for name, table in tables.items():
        if isinstance(table, StoredCounts):
            stored.setdefault(table.counts, []).append(
                f"{quoted(table.column)} AS {quoted(name)}"
            )
        else:
            uncounted[name] = table
    if not stored:
        return count_rows_by_key(uncounted, key).dropna(subset=[quoted(key)])
    key, names = quoted(key), list(map(quoted, tables))
    dfs = [counts.selectExpr(key, *columns) for counts, columns in stored.items()]
    dfs += [
        df.selectExpr(key, f"1L AS {quoted(name)}") for name, df in uncounted.items()
    ]
    counts = union_all(dfs)
    if len(dfs) > 1:
        counts = counts.groupBy(key).agg(
            *(expr(f"coalesce(sum({n}), 0) AS {n}") for n in names)
        )
    return counts.filter(f"{key} IS NOT NULL AND {' + '.join(names)} > 0").select(
        key, *names
    )


def intersect_keys(tables: Sequence[MatchSource], key: str) -> DataFrame:
    """Return the distinct keys present in every table."""
    aliased_tables = {f"n{i}": table for i, table in enumerate(tables)}
    in_all_tables = " AND ".join(
        f"{count_column} > 0" for count_column in aliased_tables
    )
    return (
        count_matches_by_key(aliased_tables, key)
        .filter(in_all_tables)
        .select(quoted(key))
    )


def star_join(
    base: DataFrame,
    key: str,
    inner: Sequence[MatchSource] = (),
    left: Sequence[MatchSource] = (),
    hot: Sequence = (),
) -> DataFrame:
    """Apply inner and left joins on the base's key and return its columns as a counted table."""
    inner_tables = {f"inner{i}": table for i, table in enumerate(inner)}
    left_tables = {f"left{i}": table for i, table in enumerate(left)}
    fanout_expr = " * ".join(
        [
            *inner_tables,
            *(f"greatest({count_column}, 1)" for count_column in left_tables),
        ]
    )
    return _multiply_copies(
        base,
        count_matches_by_key(inner_tables | left_tables, key),
        key,
        fanout_expr,
        hot,
        not inner,
    )


def chain_join(
    base: DataFrame, key: str, chain: Sequence[MatchSource], hot: Sequence = ()
) -> DataFrame:
    """Left join each table on the previous one's key; return the base's columns as a counted table.

    Once a key is unmatched, later tables in the chain don't match either, even if they contain it.
    """
    aliased_tables = {f"link{i}": table for i, table in enumerate(chain)}
    fanout_expr = "1"
    for count_column in reversed(aliased_tables):
        fanout_expr = f"greatest({count_column} * {fanout_expr}, 1)"
    return _multiply_copies(
        base,
        count_matches_by_key(aliased_tables, key),
        key,
        fanout_expr,
        hot,
        keep_unmatched=True,
    )


def left_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    hot: Sequence = (),
    crowded: Sequence | None = None,
) -> DataFrame:
    """Left join `other`, adding its columns, and return a counted table. `df` may already be one.

    Either side may have duplicate keys, and Spark never splits the right side of a left join. So
    duplicate right rows are collapsed into counts, and keys with many matches are sharded. Left
    rows with such a key are replicated to each of its shards; all others are shuffled only once.
    If the hot keys of `other` are known, pass them as `crowded` to save a scan.
    """
    if crowded is None:
        shard_counts = broadcast(_find_keys_to_shard(other, key))

    def with_shard_count(input_df: DataFrame) -> DataFrame:
        if crowded is None:
            return input_df.join(shard_counts, key, "left")
        n_shards = when(
            col(quoted(key)).isin(*crowded), task_count(input_df.sparkSession)
        )
        return input_df.withColumn("_n_shards", n_shards)

    columns = [quoted(column) for column in other.columns]
    output_columns = [
        column
        for column in dict.fromkeys([*df.columns, *other.columns])
        if column != COPIES_COLUMN
    ]
    left_copies = COPIES_COLUMN if COPIES_COLUMN in df.columns else "1"

    matches_df = (
        other.groupBy(*columns)
        .agg(count("*").alias("_matches"))
        .transform(with_shard_count)
        .withColumn(
            "_shard", expr(f"pmod(hash({', '.join(columns)}), coalesce(_n_shards, 1))")
        )
        .drop("_n_shards")
    )
    shard_ids = expr("explode(sequence(0, coalesce(_n_shards, 1) - 1))")
    df = with_shard_count(df).withColumn("_shard", shard_ids)
    df, matches_df = salt_join_inputs(df, matches_df, key, hot)
    return (
        df.join(matches_df, [key, "_shard", SALT_COLUMN], "left")
        # A sharded key always has matches, so an empty shard must not produce an unmatched row.
        .filter("_matches IS NOT NULL OR _n_shards IS NULL").selectExpr(
            *map(quoted, output_columns),
            f"{left_copies} * coalesce(_matches, 1) AS {COPIES_COLUMN}",
        )
    )


def as_counted(df: DataFrame) -> DataFrame:
    """Add a copy count of 1 to each row, unless the table is already counted."""
    return (
        df
        if COPIES_COLUMN in df.columns
        else df.withColumn(COPIES_COLUMN, lit(1).cast("long"))
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows into a counted table that `expand_rows` can restore losslessly.

    Rows are not collapsed if grouping could merge distinct values of any column.
    """
    is_nested = not all(isinstance(field.dataType, AtomicType) for field in df.schema)
    if is_nested or any(re.search("variant|collate", dtype) for _, dtype in df.dtypes):
        return as_counted(df)
    group_keys, output_columns = [], []
    for i, (name, dtype) in enumerate(df.dtypes):
        column = value_expr = quoted(name)
        group_keys.append(column)
        if dtype in ("float", "double"):
            # Grouping normalizes -0.0 to 0.0, so also group zeros by their string form.
            group_keys.append(f"IF({column} = 0, string({column}), NULL) AS _zero{i}")
            value_expr = f"coalesce({dtype}(_zero{i}), {column})"
        output_columns.append(
            expr(value_expr).alias(name, metadata=df.schema[name].metadata)
        )
    return (
        df.groupBy(*map(expr, group_keys))
        .agg(count("*").alias(COPIES_COLUMN))
        .select(*output_columns, COPIES_COLUMN)
    )


def expand_rows(
    counted_df: DataFrame,
    n_tasks: int | None = None,
    partitioner: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Repeat each row of a counted table by its copy count. Other tables are returned unchanged.

    Copies are split into bounded batches and repartitioned before being exploded, so tasks stay
    balanced even if one row represents billions. Batches are distributed round-robin, unless
    `partitioner` computes each batch's partition ID from its columns and an arbitrary integer.
    """
    if COPIES_COLUMN not in counted_df.columns:
        return counted_df
    columns = [
        quoted(column) for column in counted_df.columns if column != COPIES_COLUMN
    ]
    n_tasks = n_tasks or task_count(counted_df.sparkSession)
    remaining_copies = (
        f"explode(sequence({COPIES_COLUMN}, 1L, -{COPIES_PER_RUN}L)) AS _left"
    )
    batches = counted_df.selectExpr(*columns, remaining_copies)
    if partitioner:
        batches = batches.withColumn(
            "_task", partitioner(distribution_hash(batches)).cast("int")
        )
    repartitioned_df = (
        batches.repartitionById(n_tasks, "_task")
        if partitioner
        else batches.repartition(n_tasks)
    )
    return _explode_copies(repartitioned_df, columns, f"least(_left, {COPIES_PER_RUN})")


def expand_stored_rows(counted_df: DataFrame) -> DataFrame:
    """Like `expand_rows`, for a materialized table, which is cheap to scan more than once.

    Rows with few copies are expanded in place. Only the rest are shuffled, to as many tasks as
    their copies need. A result that fits in one batch uses one task, and so produces one file.
    """
    if COPIES_COLUMN not in counted_df.columns:
        return counted_df
    columns = [
        quoted(column) for column in counted_df.columns if column != COPIES_COLUMN
    ]
    needs_shuffle = col(COPIES_COLUMN) > _MAX_COPIES_IN_PLACE
    totals = counted_df.agg(
        F.sum(COPIES_COLUMN), F.sum(when(needs_shuffle, col(COPIES_COLUMN)))
    ).collect()[0]
    n_rows, n_shuffled = (total or 0 for total in totals)
    if n_rows <= COPIES_PER_RUN:
        return _explode_copies(counted_df, columns, COPIES_COLUMN).coalesce(1)
    in_place_df = _explode_copies(
        counted_df.filter(~needs_shuffle), columns, COPIES_COLUMN
    )
    if not n_shuffled:
        return in_place_df
    min_tasks = min(
        math.ceil(n_shuffled / COPIES_PER_RUN), task_count(counted_df.sparkSession)
    )
    n_tasks = max(min_tasks, math.ceil(n_shuffled / _MAX_COPIES_PER_TASK))
    return in_place_df.union(expand_rows(counted_df.filter(needs_shuffle), n_tasks))


def measure_and_expand_rows(counted_df: DataFrame) -> DataFrame:
    """Materialize a counted table, then expand it with `expand_stored_rows`."""
    if COPIES_COLUMN not in counted_df.columns:
        return counted_df
    return expand_stored_rows(materialize(counted_df, "counted-rows"))


def _explode_copies(
    df: DataFrame, columns: Sequence[str], count_expr: str
) -> DataFrame:
    explode_expr = f"explode(array_repeat(true, CAST({count_expr} AS INT))) AS _copy"
    return df.selectExpr(*columns, explode_expr).drop("_copy")


def _find_keys_to_shard(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that have too many rows for one shard, each with its `_n_shards`.

    The result is limited to one key per task, so it is safe to broadcast. That is sufficient: any
    key outside the top `n_tasks` has fewer rows than the average task.
    """
    n_tasks = task_count(df.sparkSession)
    n_shards = f"CAST(least(ceil(_n_rows / {_MATCHES_PER_SHARD}), {n_tasks}) AS INT) AS _n_shards"
    return (
        df.groupBy(quoted(key))
        .agg(count(quoted(key)).alias("_n_rows"))
        .filter(f"_n_rows > {_MATCHES_PER_SHARD}")
        .orderBy(desc("_n_rows"), quoted(key))
        .limit(n_tasks)
        .selectExpr(quoted(key), n_shards)
    )


def _multiply_copies(
    base: DataFrame,
    counts: DataFrame,
    key: str,
    fanout_expr: str,
    hot: Sequence,
    keep_unmatched: bool,
) -> DataFrame:
    fanout_df = counts.selectExpr(quoted(key), f"{fanout_expr} AS {COPIES_COLUMN}")
    if keep_unmatched:
        return lookup(
            base, fanout_df.filter(f"{COPIES_COLUMN} > 1"), key, "left", hot
        ).fillna({COPIES_COLUMN: 1})
    return lookup(base, fanout_df.filter(f"{COPIES_COLUMN} > 0"), key, "inner", hot)
