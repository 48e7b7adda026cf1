"""Incremental load rules and the loader that applies them to a target table."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tapewright.functions.names import quoted
from tapewright.operators.joins import (
    COPIES_COLUMN,
    measure_and_expand_rows,
    expand_stored_rows,
    semi_join,
    anti_join,
)
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.runtime import materialize
from tapewright.sources.database import Database


class LoadRule(Enum):
    """How an incremental run updates the target. Under every rule, a key may have multiple rows."""

    REPLACE_BY_KEY = "replace_by_key"
    """Upsert: source rows replace all target rows with the same key; other keys are unchanged."""

    KNOWN_KEYS_ONLY = "known_keys_only"
    """Update only: existing keys are replaced; new keys are ignored."""

    NEW_KEYS_ONLY = "new_keys_only"
    """Insert only: new keys are appended; existing rows never change."""

    ABOVE_HIGHEST_KEY = "above_highest_key"
    """High-water mark: keys above the maximum are appended; late-arriving lower keys are missed."""

    @property
    def only_appends(self) -> bool:
        """Whether the rule leaves all existing rows unchanged."""
        return self in (LoadRule.NEW_KEYS_ONLY, LoadRule.ABOVE_HIGHEST_KEY)


def select_rows_to_load(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    rule: LoadRule,
    hot: Sequence = (),
) -> DataFrame:
    """Return the source rows to load into the target under the given rule."""
    if rule is LoadRule.KNOWN_KEYS_ONLY:
        return semi_join(source_df, target_df, key, hot)
    if rule is LoadRule.NEW_KEYS_ONLY:
        return anti_join(source_df, target_df, key, hot)
    if rule is LoadRule.ABOVE_HIGHEST_KEY:
        max_key = target_df.agg(F.max(quoted(key))).scalar()
        # An empty target has no maximum key, so load every row.
        return source_df.filter(coalesce(col(quoted(key)) > max_key, lit(True)))
    return source_df


def load_incrementally(
    database: Database,
    table: str,
    source_df: DataFrame,
    key: str,
    rule: LoadRule,
    *,
    full_refresh: bool = False,
    hot: Sequence = (),
) -> DataFrame | None:
    """Load the source using `rule`, or rebuild the table if it is missing or `full_refresh` is set.

    Rows with a null key are dropped because later runs could not match them, which keeps the load
    idempotent. The source is computed once and may be a counted table, in which case only the rows
    to load are expanded. Any `hot` keys are salted. `RangePartitionedTable` handles replacements.

    A full build returns the table's rows, counted if the source is; any other load returns None.
    """
    source_df = source_df.dropna(subset=[quoted(key)])
    if full_refresh or not database.stores(table):
        return _rebuild_table(database, table, source_df)
    changes_df = select_rows_to_load(source_df, database[table], key, rule, hot)
    if rule.only_appends and not database.layout(table):
        database.append(table, measure_and_expand_rows(changes_df))
    else:
        RangePartitionedTable(database, table, key).replace_keys(changes_df)
    return None


def _rebuild_table(database: Database, table: str, source_df: DataFrame) -> DataFrame:
    """Overwrite the table, shuffling only rows with many copies to keep key locality for reads."""
    if COPIES_COLUMN not in source_df.columns:
        return database.replace(table, source_df)
    counted_df = materialize(source_df, "counted-rows")
    database.replace(table, expand_stored_rows(counted_df))
    return counted_df
