"""Build typed target tables using only their schema definitions and the registry's renames."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapewright.functions import casts
from tapewright.functions.names import given_name, get_declared_type, build_schema
from tapewright.operators.conform import TargetSchema
from tapewright.operators.incremental import LoadRule, load_incrementally
from tapewright.operators.joins import COPIES_COLUMN, as_counted, expand_rows
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.plans.ingest import UNIFIED_TABLE
from tapewright.plans.models import MODELS
from tapewright.plans.recipes import (
    HotKeyDetector,
    BuildSpec,
    make_hot_key_detector,
    create_build_spec,
)
from tapewright.plans.registry import FIELD_MAPPINGS, SCHEMA_MAPPINGS, open_registry
from tapewright.plans.renaming import MappedTables
from tapewright.runtime import run_concurrently, materialize, metadata_table, union_all
from tapewright.sources.database import Database

logger = logging.getLogger(__name__)


class Target(NamedTuple):
    """A target table, defined by the union of one or more build specs and a load rule."""

    recipes: tuple[BuildSpec, ...]
    rule: LoadRule | None = LoadRule.REPLACE_BY_KEY

    @property
    def stored_key(self) -> str | None:
        """The key column's name in the stored table, or None if the schema has no key column."""
        schema = self.recipes[0].schema
        key = self.recipes[0].key_column
        return key and build_schema(list(schema.items())).names[list(schema).index(key)]

    def counted_rows(
        self,
        raw: Mapping[str, DataFrame],
        detector: HotKeyDetector,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the union of `BuildSpec.counted_rows` across all build specs."""
        dfs = [spec.counted_rows(raw, detector, keys) for spec in self.recipes]
        has_copy_counts = any(COPIES_COLUMN in df.columns for df in dfs)
        return union_all(map(as_counted, dfs) if has_copy_counts else dfs)


def read_definitions(target_columns: DataFrame) -> dict[str, dict[str, str]]:
    """Build each target's schema from rows of table name, column position, column name and type."""
    columns = target_columns.select(
        "target_table", "column_no", "target_column", "target_type"
    )
    definitions: dict[str, dict[str, str]] = {}
    for table, _, column, type_name in sorted(columns.collect()):
        definitions.setdefault(table, {})[column] = casts.canonical_type(type_name)
    return definitions


def stored_definitions(
    database: Database, excluded: Collection[str] = tuple(MODELS)
) -> dict[str, dict[str, str]]:
    """Return the stored tables' schemas, preserving UUID types. Excludes the models by default."""
    return {
        table: {
            given_name(field): casts.canonical_type(get_declared_type(field))
            for field in database[table].schema
        }
        for table in database
        if table not in excluded and database.stores(table)
    }


def create_targets(database: Database, definitions: Mapping[str, TargetSchema]) -> None:
    """Create an empty table for each target that does not exist."""
    for table, schema in definitions.items():
        columns = [
            (column, casts.canonical_type(dtype)) for column, dtype in schema.items()
        ]
        database.create_if_absent(table, build_schema(columns))


def get_feed_tables(raw: Database) -> dict[str, DataFrame]:
    """Return the raw tables that input files were routed to."""
    excluded = (FIELD_MAPPINGS, SCHEMA_MAPPINGS, UNIFIED_TABLE)
    return {name: raw[name] for name in raw if name not in excluded}


def plan_targets(
    mapped: MappedTables, definitions: Mapping[str, TargetSchema], **choices
) -> dict[str, Target]:
    """Plan each defined target with `create_build_spec`.

    The same options apply to every target: `base`, `key`, `pinned`, `join_keys` and `defaults`.
    """
    if not definitions:
        raise ValueError("There are no target definitions to build")
    return {
        table: Target((create_build_spec(mapped, schema, **choices),))
        for table, schema in definitions.items()
    }


def load_targets(
    targets: Mapping[str, Target], raw: Mapping[str, DataFrame], database: Database
) -> None:
    """Load each target using its load rule, or overwrite it if it has no key column or rule."""
    detector = make_hot_key_detector(raw)

    def load_target(table: str) -> None:
        target = targets[table]
        _log_unmapped_columns(table, target)
        df = target.counted_rows(raw, detector)
        key = target.stored_key
        if key is None or target.rule is None:
            database.replace(table, expand_rows(df))
        else:
            load_incrementally(database, table, df, key, target.rule)

    run_concurrently(database.spark, load_target, targets)


def refresh_targets(
    targets: Mapping[str, Target],
    raw: Mapping[str, DataFrame],
    database: Database,
    since: datetime | None = None,
) -> dict[str, DataFrame | None]:
    """Refresh each target to match a full build, rebuilding only keys changed at or after `since`.

    Returns the changed keys for each target. If `since` is None or the table does not exist, the
    target is fully rebuilt, range-partitioned by key, and its result is None.
    """
    if keyless := [table for table, target in targets.items() if not target.stored_key]:
        raise ValueError(f"These targets don't hold their key: {keyless}")
    detector = make_hot_key_detector(raw)

    def refresh_target(table: str) -> DataFrame | None:
        target = targets[table]
        _log_unmapped_columns(table, target)
        target_table = RangePartitionedTable(database, table, target.stored_key)
        if since is None or not target_table.exists():
            target_table.rebuild(target.counted_rows(raw, detector))
            return None
        keys = union_all(
            spec.touched_keys(raw, detector, since) for spec in target.recipes
        )
        keys = materialize(keys.distinct().toDF(target_table.key), "touched-keys")
        target_table.replace_keys(target.counted_rows(raw, detector, keys), keys)
        return keys

    return dict(zip(targets, run_concurrently(database.spark, refresh_target, targets)))


def load_existing_targets(
    spark: SparkSession, raw_name: str, cleansed_name: str
) -> dict[str, Target]:
    """Load a cleansed database's tables from a raw database, using their existing schemas.

    Column renames come from the raw database's registry. Returns the plan for each table.
    """
    raw, cleansed = (
        Database.existing(spark, name) for name in (raw_name, cleansed_name)
    )
    if raw.location == cleansed.location:
        raise ValueError(
            "Results must not be written to the database of their raw inputs"
        )
    mapped = MappedTables(get_feed_tables(raw), open_registry(raw))
    targets = plan_targets(mapped, stored_definitions(cleansed))
    load_targets(targets, mapped.tables, cleansed)
    return targets


def quarantine_invalid_key_rows(
    targets: Mapping[str, Target], raw: Mapping[str, DataFrame], audit: Database
) -> dict[str, int]:
    """Write rows with invalid keys to `<target>_set_aside` and return the row count per target."""

    def quarantine(table: str) -> int:
        invalid_df = union_all(
            spec.rows_set_aside(raw) for spec in targets[table].recipes
        )
        if n_rows := audit.replace(f"{table}_set_aside", invalid_df).count():
            logger.warning(
                "Set aside %d row(s) of %s, which have no valid key", n_rows, table
            )
        return n_rows

    return dict(zip(targets, run_concurrently(audit.spark, quarantine, targets)))


def build_column_lineage(
    spark: SparkSession, targets: Mapping[str, Target]
) -> DataFrame:
    """Return the source, join path, key and load rule for each target column and base table."""
    rows = []
    for table, (specs, rule) in targets.items():
        for spec in specs:
            load_rule = rule.value if rule and spec.key_column else "full_rebuild"
            for column in spec.schema:
                source = spec.sources.get(column, (None, None))
                path = ", ".join(map(str, spec.path_to(source[0]))) or None
                rows.append(
                    (
                        table,
                        column,
                        spec.base,
                        *source,
                        path,
                        spec.key_column,
                        load_rule,
                    )
                )
    return metadata_table(
        spark,
        rows,
        "target_table STRING, target_column STRING, base_table STRING, source_table STRING, "
        "source_column STRING, join_path STRING, key_column STRING, load_rule STRING",
    )


def _log_unmapped_columns(table: str, target: Target) -> None:
    mapped = {column for spec in target.recipes for column in spec.sources}
    if unmapped := [
        column for column in target.recipes[0].schema if column not in mapped
    ]:
        logger.warning("No raw table supplies these columns of %s: %s", table, unmapped)
