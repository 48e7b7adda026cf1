"""Apply the registry's column renames to raw tables."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapewright.functions.names import (
    by_position,
    get_string_columns,
    with_column_names,
)
from tapewright.plans.registry import classify_renames

logger = logging.getLogger(__name__)


class MappingError(ValueError):
    """Raised when one or more of the registry's renames cannot be applied."""


@dataclass(frozen=True)
class Renames:
    """The registry's renames for a set of column names.

    `targets` maps source names to target names for usable renames. `unusable` holds the verdict
    for each source name whose renames conflict or form a chain.
    """

    targets: dict[str, str]
    unusable: dict[str, str]

    @classmethod
    def for_names(cls, registry: DataFrame, names: Collection[str]) -> "Renames":
        """Classify the full registry in Spark and collect at most one row per given name."""
        pairs = classify_renames(registry).filter(
            "verdict IN ('usable', 'conflict', 'chain')"
        )
        rows = (
            pairs.filter(col("source_column").isin(*names))
            .groupBy("source_column", "verdict")
            .agg(F.min("target_column"))
            .collect()
        )
        return cls(
            targets={
                source: target
                for source, verdict, target in rows
                if verdict == "usable"
            },
            unusable={
                source: verdict for source, verdict, _ in rows if verdict != "usable"
            },
        )

    def mapped(self, name: str) -> str:
        """Return the column's mapped name, or its original name if it has no usable rename."""
        return self.targets.get(name, name)


class MappedTables:
    """Raw tables together with their column mappings from the registry.

    `suppliers[table]` gives the raw string column for each mapped name. If several columns of a
    table map to the same name, the leftmost takes precedence. `problems` lists these collisions
    and any unusable renames; they are logged, or raised as a `MappingError` if `strict` is set.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], registry: DataFrame, strict: bool = False
    ):
        self.tables = dict(tables)
        self.columns = {
            table: get_string_columns(df) for table, df in self.tables.items()
        }
        self.renames = Renames.for_names(registry, set().union(*self.columns.values()))
        self.suppliers: dict[str, dict[str, str]] = {table: {} for table in self.tables}
        self.problems = [
            f"the rename of {name!r} is part of a {verdict}"
            for name, verdict in sorted(self.renames.unusable.items())
        ]
        for table, columns in self.columns.items():
            for column in columns:
                name = self.renames.mapped(column)
                first = self.suppliers[table].setdefault(name, column)
                if first != column:
                    self.problems.append(
                        f"in {table}, {column!r} loses {name!r} to {first!r}"
                    )

        if self.problems and strict:
            raise MappingError("; ".join(self.problems))
        if self.problems:
            logger.warning("Not all renames apply: %s", "; ".join(self.problems))

    def renamed(self, table: str) -> DataFrame:
        """Return the table with mapped column names. Non-string columns are not renamed."""
        df, aliases = by_position(self.tables[table])
        renames = {column: name for name, column in self.suppliers[table].items()}
        selected = [
            name
            for name in aliases
            if name in renames or name not in self.columns[table]
        ]
        df = df.select([aliases[name] for name in selected])
        return with_column_names(df, [renames.get(name, name) for name in selected])
