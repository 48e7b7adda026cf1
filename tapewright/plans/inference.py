"""Target inference for raw tables with no declared keys, joins or load rules.

Column names alone are unreliable: two tables may share `first_name`, which is not a key. Inference
therefore relies on value statistics computed in Spark; the driver sees one row per column pair.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tapewright.functions.names import by_position, with_column_names
from tapewright.operators.cells import Cells
from tapewright.operators.conform import TargetSchema
from tapewright.operators.incremental import LoadRule
from tapewright.operators.joins import semi_join
from tapewright.operators.profiling import (
    infer_types,
    find_join_candidates,
    find_shared_columns,
)
from tapewright.plans.recipes import (
    KeyColumn,
    JoinSpec,
    BuildSpec,
    SourceColumn,
    select_base_table,
    resolve_column_sources,
    key_value,
)
from tapewright.plans.renaming import MappedTables
from tapewright.plans.targets import Target
from tapewright.runtime import run_concurrently, union_all
from tapewright.schemas import LOAD_TIME

# Amounts and dates can match by coincidence, so only these types are key candidates.
KEY_TYPES = ("INT", "UUID", "STRING")
# A key must be mostly distinct in at least one table. Two tables are joinable on it if most of
# their key values overlap, and this relation is applied transitively.
MIN_DISTINCT_RATIO = 0.5
MIN_OVERLAP = 0.5

Path = tuple[JoinSpec, ...]


def infer_targets(
    spark: SparkSession, mapped: MappedTables, schemas: Mapping[str, TargetSchema]
) -> dict[str, Target]:
    """Infer each target's base tables, key, joins and load rule.

    A key uses the type declared by the target, or else one that fits its values in all tables.
    Joins keep only the latest match, so they never fan out the base rows. If the target includes
    the base key, rows with a missing or invalid key are dropped.
    """
    safe_types = infer_key_types(spark, mapped)

    def resolve_keys(schema: TargetSchema) -> set[KeyColumn]:
        declared = {name: dtype for name, dtype in schema.items() if dtype in KEY_TYPES}
        return {
            KeyColumn(name, declared.get(name, dtype))
            for name, dtype in safe_types.items()
        }

    key_joins = discover_joins(
        spark, mapped, set().union(*map(resolve_keys, schemas.values()))
    )

    def infer_target(schema: TargetSchema) -> Target:
        joins = dict(
            sorted(
                item for key in resolve_keys(schema) for item in key_joins[key].items()
            )
        )
        primary = _infer_recipe(
            mapped,
            joins,
            schema,
            select_base_table(mapped, schema, among=mapped.tables),
        )
        others = [
            _infer_recipe(mapped, joins, schema, table)
            for table in _find_similar_feeds(mapped, primary)
        ]
        specs = (
            primary,
            *(spec for spec in others if spec.key_column == primary.key_column),
        )
        return Target(specs, infer_load_rule(mapped.tables, specs))

    return dict(zip(schemas, run_concurrently(spark, infer_target, schemas.values())))


def infer_key_types(spark: SparkSession, mapped: MappedTables) -> dict[str, str]:
    """Infer a lossless type for each shared column that is a key candidate."""
    renamed = {table: mapped.renamed(table) for table in mapped.tables}
    cells = Cells(spark, renamed, find_shared_columns(renamed))
    profiles = defaultdict(list)
    for row in infer_types(cells.rows, ["column_id"]).filter("n_values > 0").collect():
        profiles[cells.columns[row.column_id].column_name].append(row)

    key_types = {}
    for name, rows in profiles.items():
        if (
            sum(
                row.n_values * (1 if row.likely_type in KEY_TYPES else -1)
                for row in rows
            )
            > 0
        ):
            safe_types = {row.safe_type for row in rows}
            key_types[name] = next(
                (t for t in KEY_TYPES if safe_types == {t}), "STRING"
            )
    return key_types


def discover_joins(
    spark: SparkSession, mapped: MappedTables, keys: Collection[KeyColumn]
) -> dict[KeyColumn, dict[JoinSpec, int]]:
    """Find the joins supported by each candidate key's values, with their shared value counts."""
    keys = sorted(keys)
    key_dfs = {
        table: _normalize_keys(mapped.renamed(table), keys) for table in mapped.tables
    }
    n_values, edges_by_key = {}, defaultdict(list)
    for row in (
        find_join_candidates(spark, key_dfs, with_totals=True)
        .filter("n_shared > 0")
        .collect()
    ):
        n_values[row.left_table, row.column_name] = row.left_values
        n_values[row.right_table, row.column_name] = row.right_values
        edges_by_key[row.column_name].append(
            (row.left_table, row.right_table, row.left_distinct, row)
        )
        edges_by_key[row.column_name].append(
            (row.right_table, row.left_table, row.right_distinct, row)
        )

    joins = {key: {} for key in keys}
    for key_index, edges in edges_by_key.items():
        if all(
            n < MIN_DISTINCT_RATIO * n_values[table, key_index]
            for table, _, n, _ in edges
        ):
            continue
        components = {table: {table} for table in mapped.tables}
        for left, right, _, row in edges:
            if row.overlap >= MIN_OVERLAP:
                components |= dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
        name, dtype = key = keys[int(key_index)]
        for left, right, _, row in edges:
            if right in components[left]:
                join_cols = (
                    SourceColumn(table, mapped.suppliers[table][name])
                    for table in (left, right)
                )
                joins[key][JoinSpec(*join_cols, dtype)] = row.n_shared
    return joins


def find_shortest_paths(
    joins: Collection[JoinSpec], base: str
) -> dict[str, list[Path]]:
    """Return all shortest join paths from the base table to each reachable table.

    Tables sharing a key all join directly, so no path enters and leaves a table on the same key.
    """
    paths, frontier = {base: [()]}, [
        (join,) for join in joins if join.left.table == base
    ]
    while frontier:
        for path in frontier:
            paths.setdefault(path[-1].right.table, []).append(path)
        frontier = [
            (*path, join)
            for path in frontier
            for join in joins
            if join.left.table == path[-1].right.table
            and join.left != path[-1].right
            and join.right.table not in paths
        ]
    return paths


def count_reachable_keys(raw: Mapping[str, DataFrame], path: Path) -> int:
    """Count the distinct keys in a path's first table that join through to its last table."""

    def select_keys(table: str, **key_cols: tuple[SourceColumn, str]) -> DataFrame:
        df, aliases = by_position(raw[table])
        exprs = [
            key_value(aliases[source.column], dtype)
            for source, dtype in key_cols.values()
        ]
        return df.selectExpr(*exprs).toDF(*key_cols).distinct()

    reachable = select_keys(
        path[-1].right.table, out=(path[-1].right, path[-1].type_name)
    )
    for prev, join in reversed(list(zip(path, path[1:]))):
        key_cols = {
            "into": (prev.right, prev.type_name),
            "out": (join.left, join.type_name),
        }
        reachable = semi_join(
            select_keys(join.left.table, **key_cols), reachable, "out"
        )
        reachable = reachable.select(col("into").alias("out"))
    first_join = path[0]
    base_keys = select_keys(
        first_join.left.table, out=(first_join.left, first_join.type_name)
    )
    return semi_join(base_keys, reachable, "out").count()


def infer_load_rule(
    raw: Mapping[str, DataFrame], specs: Sequence[BuildSpec]
) -> LoadRule | None:
    """Return the cheapest load rule that captures all past changes, or None if there is no key.

    Append-only loading is safe only if no key appears in multiple loads and no joined table can
    change a stored row. If keys also increase monotonically, a high-water mark is sufficient.
    """
    if specs[0].key_column is None:
        return None
    if any(spec.links or LOAD_TIME not in raw[spec.base].columns for spec in specs):
        return LoadRule.REPLACE_BY_KEY

    key_loads = union_all(
        _select_key_load_times(raw[spec.base], spec.key) for spec in specs
    )
    keys = key_loads.groupBy("key").agg(
        F.min("load").alias("load"), F.max("load").alias("last")
    )
    loads = (
        keys.filter("key IS NOT NULL")
        .groupBy("load")
        .agg(
            *map(
                expr,
                [
                    "min(key) AS low",
                    "max(key) AS high",
                    "bool_or(last > load) AS again",
                ],
            )
        )
    )
    # This unpartitioned window holds only one row per load.
    prior_loads = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    history = loads.withColumn("late", col("low") < F.max("high").over(prior_loads))
    n_loads, has_reloaded_keys, has_late_keys = history.selectExpr(
        "count(*)", "bool_or(again)", "bool_or(late)"
    ).first()
    if n_loads < 2 or has_reloaded_keys:
        return LoadRule.REPLACE_BY_KEY
    if has_late_keys or specs[0].key.type_name != "INT":
        return LoadRule.NEW_KEYS_ONLY
    return LoadRule.ABOVE_HIGHEST_KEY


def _infer_recipe(
    mapped: MappedTables, joins: Mapping[JoinSpec, int], schema: TargetSchema, base: str
) -> BuildSpec:
    """Infer a build spec, sourcing columns the base lacks via the path matching the most keys."""
    missing_columns = schema.keys() - mapped.suppliers[base].keys()
    match_counts = {
        path: (
            joins[path[0]]
            if len(path) == 1
            else count_reachable_keys(mapped.tables, path)
        )
        for table, paths in find_shortest_paths(joins, base).items()
        if missing_columns & mapped.suppliers[table].keys()
        for path in paths
    }
    best_paths: dict[str, Path] = {base: ()}
    for path in sorted(match_counts, key=match_counts.get, reverse=True):
        best_paths.setdefault(path[-1].right.table, path)
    sources = resolve_column_sources(mapped, schema, best_paths)
    used_joins: dict[str, JoinSpec] = {}
    for source in sources.values():
        for join in best_paths[source.table]:
            used_joins.setdefault(join.right.table, join)
    spec = BuildSpec(
        schema, base, None, sources, tuple(used_joins.values()), latest_match_only=True
    )

    # Among the target's columns, use the base table's most common join key as the key.
    keys = [
        KeyColumn(join.left.column, join.type_name)
        for join in joins
        if join.left.table == base
    ]
    keys = [key for key in keys if replace(spec, key=key).key_column]
    return replace(spec, key=max(keys, key=keys.count, default=None))


def _find_similar_feeds(mapped: MappedTables, spec: BuildSpec) -> list[str]:
    """Find other tables that have most of the base table's non-key target columns."""
    columns = (mapped.suppliers[spec.base].keys() & spec.schema) - {spec.key_column}
    return [
        table
        for table in sorted(mapped.tables)
        if table != spec.base
        and 2 * len(columns & mapped.suppliers[table].keys()) > len(columns)
    ]


def _normalize_keys(df: DataFrame, keys: Sequence[KeyColumn]) -> DataFrame:
    """Select a table's candidate keys as canonical strings, named by their index in `keys`."""
    df, aliases = by_position(df)
    key_exprs = {
        str(key_index): f"string({key_value(aliases[name], dtype)})"
        for key_index, (name, dtype) in enumerate(keys)
        if name in aliases
    }
    return with_column_names(df.selectExpr(*key_exprs.values()), list(key_exprs))


def _select_key_load_times(df: DataFrame, key: KeyColumn) -> DataFrame:
    df, aliases = by_position(df)
    key_expr = key_value(aliases[key.column], key.type_name)
    return df.selectExpr(f"{key_expr} AS key", f"{aliases[LOAD_TIME]} AS load")
