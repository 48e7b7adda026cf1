"""Specifications for building target tables from raw tables."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from tapewright.functions import casts
from tapewright.functions.names import by_position, sql_string, with_column_names
from tapewright.operators.conform import TargetSchema
from tapewright.operators.joins import (
    COPIES_COLUMN,
    left_join,
    lookup,
    expand_rows,
    semi_join,
)
from tapewright.operators.skew import estimate_hot_keys
from tapewright.plans.renaming import MappedTables
from tapewright.runtime import thread_safe_cache, union_all
from tapewright.schemas import LOAD_TIME, LOAN_ID


class SourceColumn(NamedTuple):
    """A string column in a raw table, identified by its raw name."""

    table: str
    column: str


class KeyColumn(NamedTuple):
    """A key column and the type it is cast to in every table.

    If omitted, the type defaults to the column's type in the target schema.
    """

    column: str
    type_name: str | None = None


class JoinSpec(NamedTuple):
    """A left join from an already joined table to an additional table."""

    left: SourceColumn
    right: SourceColumn
    type_name: str

    def __str__(self) -> str:
        return f"{'.'.join(self.left)} = {'.'.join(self.right)}"


LOAN_KEY = KeyColumn(LOAN_ID, "INT")

HotKeyDetector = Callable[[SourceColumn, str], list]


def key_value(text: str, type_name: str) -> str:
    """Build SQL that casts a key like `casts.typed`, but always maps an empty string to null."""
    return (
        f"nullif({text}, '')" if type_name == "STRING" else casts.typed(text, type_name)
    )


def make_hot_key_detector(raw_tables: Mapping[str, DataFrame]) -> HotKeyDetector:
    """Return a function that estimates a raw column's hot keys, cached by column and type."""

    def detect_hot_keys(source: SourceColumn, type_name: str) -> list:
        df, aliases = by_position(raw_tables[source.table])
        return estimate_hot_keys(
            df.selectExpr(f"{key_value(aliases[source.column], type_name)} AS k"), "k"
        )

    return thread_safe_cache(detect_hot_keys)


@dataclass(frozen=True)
class BuildSpec:
    """Specification for building a target table.

    Each `base` row with a valid `key` goes through the joins in `links`. `sources` maps `schema`
    columns to their source columns; unmapped columns are null. `defaults` maps columns to string
    values that fill their nulls. Multiple matches fan out rows unless `latest_match_only` is set,
    which keeps only the most recently loaded match.
    """

    schema: TargetSchema
    base: str
    key: KeyColumn | None
    sources: dict[str, SourceColumn]
    links: tuple[JoinSpec, ...] = ()
    latest_match_only: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def key_column(self) -> str | None:
        """The target column that holds the key, if there is one."""
        for column, source in self.sources.items():
            if (
                source.table == self.base
                and (source.column, self.schema[column]) == self.key
            ):
                return column
        return None

    def path_to(self, table: str) -> list[JoinSpec]:
        """Return the join path from the base table to a joined table."""
        join = next((join for join in self.links if join.right.table == table), None)
        return [*self.path_to(join.left.table), join] if join else []

    def rows(self, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the target rows, exactly matching the schema's columns, column order and types."""
        return expand_rows(
            self.counted_rows(raw_tables, make_hot_key_detector(raw_tables))
        )

    def counted_rows(
        self,
        raw_tables: Mapping[str, DataFrame],
        detect_hot_keys: HotKeyDetector,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like `rows`, but represent any join fan-out with a copy count column.

        If given, `keys_df` must contain distinct keys and limits the result to those keys.
        """
        df = self._typed_part(raw_tables[self.base], self.base)
        if keys_df is not None:
            base_hot_keys = detect_hot_keys(
                SourceColumn(self.base, self.key.column), self.key.type_name
            )
            df = lookup(
                df, keys_df.toDF("base_key"), "base_key", "left_semi", base_hot_keys
            )
        elif self.key:
            df = df.filter("base_key IS NOT NULL")
        for index, (left, right, type_name) in enumerate(self.links):
            right_df = self._typed_part(raw_tables[right.table], right.table)
            join_key = f"key{index}"
            if self.latest_match_only:
                df = lookup(
                    df,
                    _latest_per_key(right_df, join_key),
                    join_key,
                    hot=detect_hot_keys(left, type_name),
                )
            else:
                df = left_join(
                    df,
                    right_df,
                    join_key,
                    detect_hot_keys(left, type_name),
                    crowded=detect_hot_keys(right, type_name),
                )

        value_exprs = [
            self._value(index, column) for index, column in enumerate(self.schema)
        ]
        count_columns = [COPIES_COLUMN] if COPIES_COLUMN in df.columns else []
        output_columns = [*self.schema, *count_columns]
        return with_column_names(
            df.selectExpr(*value_exprs, *count_columns),
            output_columns,
            self.schema.values(),
        )

    def rows_set_aside(self, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return base rows with a null, empty or invalid key as JSON, along with the raw key."""
        df = raw_tables[self.base]
        df, aliases = by_position(df.select("*", to_json(struct("*"))))
        raw_key_expr = aliases[self.key.column] if self.key else "string(NULL)"
        has_invalid_key = (
            f"{key_value(raw_key_expr, self.key.type_name)} IS NULL"
            if self.key
            else "false"
        )
        return df.filter(has_invalid_key).selectExpr(
            f"{sql_string(self.base)} AS base_table",
            f"{raw_key_expr} AS key_text",
            f"{df.columns[-1]} AS raw_row",
        )

    def touched_keys(
        self,
        raw_tables: Mapping[str, DataFrame],
        detect_hot_keys: HotKeyDetector,
        since: datetime,
    ) -> DataFrame:
        """Return the keys of base rows loaded at or after `since`, or joined to a row that was."""

        def get_affected_rows(table: str) -> DataFrame:
            new_df = raw_tables[table].filter(col(LOAD_TIME) >= lit(since))
            affected_dfs = [self._typed_part(new_df, table)]
            full_df = self._typed_part(raw_tables[table], table)
            for index, (left, right, type_name) in enumerate(self.links):
                if left.table == table:
                    join_key = f"key{index}"
                    affected_dfs.append(
                        semi_join(
                            full_df,
                            get_affected_rows(right.table),
                            join_key,
                            detect_hot_keys(left, type_name),
                        )
                    )
            return union_all(affected_dfs)

        return (
            get_affected_rows(self.base)
            .select("base_key")
            .filter("base_key IS NOT NULL")
        )

    def _value(self, index: int, column: str) -> str:
        type_name = self.schema[column]
        value_expr = f"value{index}"
        if column not in self.sources:
            value_expr = f"CAST(NULL AS {casts.storage_type(type_name)})"
        if column in self.defaults:
            value_expr = f"coalesce({value_expr}, {casts.typed(sql_string(self.defaults[column]), type_name)})"
        return value_expr

    def _typed_part(self, df: DataFrame, table: str) -> DataFrame:
        """Select and cast a raw table's value columns and join keys, using numbered aliases."""
        projections = [
            (f"value{index}", self.sources[column], type_name, casts.typed)
            for index, (column, type_name) in enumerate(self.schema.items())
            if column in self.sources
        ]
        for index, (*join_columns, type_name) in enumerate(self.links):
            projections += [
                (f"key{index}", join_column, type_name, key_value)
                for join_column in join_columns
            ]
        if self.key:
            column, type_name = self.key
            projections.append(
                ("base_key", SourceColumn(self.base, column), type_name, key_value)
            )

        df, aliases = by_position(df)
        select_exprs = [
            f"{cast_fn(aliases[source.column], type_name)} AS {name}"
            for name, source, type_name, cast_fn in projections
            if source.table == table
        ]
        if self.latest_match_only and table != self.base and LOAD_TIME in aliases:
            select_exprs.insert(0, f"{aliases[LOAD_TIME]} AS {LOAD_TIME}")
        return df.selectExpr(*select_exprs)


def select_base_table(
    mapped: MappedTables, schema: TargetSchema, among: Collection[str]
) -> str:
    """Return the table that provides the most target columns, breaking ties alphabetically."""
    if not among:
        raise ValueError("There are no raw tables to build from")
    return max(
        sorted(among), key=lambda table: len(mapped.suppliers[table].keys() & schema)
    )


def resolve_column_sources(
    mapped: MappedTables, schema: TargetSchema, tables: Collection[str]
) -> dict[str, SourceColumn]:
    """Map each target column to its source in the first table that provides it, if any."""
    sources: dict[str, SourceColumn] = {}
    for column in schema:
        for table in tables:
            if column in mapped.suppliers[table]:
                sources.setdefault(
                    column, SourceColumn(table, mapped.suppliers[table][column])
                )
    return sources


def create_build_spec(
    mapped: MappedTables,
    schema: TargetSchema,
    *,
    base: str | None = None,
    key: KeyColumn = KeyColumn(LOAN_ID),
    pinned: Mapping[str, SourceColumn | str] | None = None,
    join_keys: Mapping[str, KeyColumn] | None = None,
    defaults: Mapping[str, str] | None = None,
) -> BuildSpec:
    """Create a spec that sources columns from the base table, then other tables alphabetically.

    `pinned` overrides a column's source or restricts it to one table. Tables are joined to the base
    on `key` unless overridden in `join_keys`; tables that lack their join key under both its raw
    and mapped names are skipped. If neither the caller nor the target schema specifies a key's
    type, it is compared as a string, except for the loan id, which is an integer.
    """

    def resolve_key(table: str, requested_key: KeyColumn) -> KeyColumn | None:
        name, type_name = requested_key
        column = (
            name if name in mapped.columns[table] else mapped.suppliers[table].get(name)
        )
        type_name = (
            type_name
            or schema.get(name)
            or (LOAN_KEY.type_name if name == LOAN_ID else "STRING")
        )
        return column and KeyColumn(column, casts.canonical_type(type_name))

    def require_key(table: str, requested_key: KeyColumn) -> KeyColumn:
        if table not in mapped.tables or not resolve_key(table, requested_key):
            raise ValueError(
                f"There is no raw table {table} with the key {requested_key.column}"
            )
        return resolve_key(table, requested_key)

    keys_by_table = {
        table: (join_keys or {}).get(table, key) for table in sorted(mapped.tables)
    }
    joinable_tables = [
        table for table in keys_by_table if resolve_key(table, keys_by_table[table])
    ]
    base = base or select_base_table(
        mapped, schema, among=[t for t in keys_by_table if resolve_key(t, key)]
    )
    base_key, sources = require_key(base, key), resolve_column_sources(
        mapped, schema, [base, *joinable_tables]
    )
    for column in schema.keys() & (pinned or {}):
        sources.pop(column, None)
        if isinstance(override := pinned[column], SourceColumn):
            sources[column] = override
        elif require_key(override, keys_by_table.get(override, key)):
            sources |= resolve_column_sources(
                mapped, {column: schema[column]}, [override]
            )

    join_specs = []
    for table in sorted({source.table for source in sources.values()} - {base}):
        (left_column, type_name), (right_column, _) = require_key(
            base, keys_by_table[table]
        ), require_key(table, keys_by_table[table])
        join_specs.append(
            JoinSpec(
                SourceColumn(base, left_column),
                SourceColumn(table, right_column),
                type_name,
            )
        )
    return BuildSpec(
        schema, base, base_key, sources, tuple(join_specs), defaults=defaults or {}
    )


def _latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the max row per key in column order. The load time, if present, must come first."""
    struct_fields = ", ".join(column for column in df.columns if column != key)
    latest_df = df.groupBy(key).agg(expr(f"max(struct({struct_fields})) AS latest"))
    return latest_df.select(key, "latest.*").drop(LOAD_TIME)
