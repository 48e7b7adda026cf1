"""A range-partitioned table whose upsert cost scales with the size of the change."""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod
from pyspark.sql.types import IntegralType

from tapewright.functions.names import quoted
from tapewright.operators.joins import (
    COPIES_COLUMN,
    as_counted,
    collapse_duplicates,
    counted_lookup,
    expand_rows,
    expand_stored_rows,
)
from tapewright.runtime import materialize, task_count
from tapewright.sources.database import Database

KEY_RANGE_COLUMN = "key_range"

_FEWEST_RANGES, _MOST_RANGES = 16, 4096
# Spark sorts each task's output when writing a partitioned table, so this bounds writer memory.
_FEWEST_ROWS_PER_WRITER = 20_000
_MOST_ROWS_PER_WRITER = 1_000_000
_N_QUANTILES = 20


@dataclass(frozen=True)
class _Layout:
    """Maps keys to `n_ranges` ranges: integers round-robin in blocks of `width`, others by hash."""

    key: str
    n_ranges: int
    width: int | None

    @classmethod
    def fitted_to(cls, counted_df: DataFrame, key: str) -> "_Layout":
        """Build a layout whose range count and size scale with the square root of the row count."""
        is_integer = isinstance(counted_df.schema[key].dataType, IntegralType)
        probabilities = ", ".join(
            f"{i / _N_QUANTILES}D" for i in range(_N_QUANTILES + 1)
        )
        quantiles_expr = f"percentile_approx({quoted(key) if is_integer else 0}, array({probabilities}), 200)"
        n_rows, quantiles = counted_df.selectExpr(
            f"coalesce(sum({COPIES_COLUMN}), 0)", quantiles_expr
        ).first()
        target_ranges = math.sqrt(n_rows / _MOST_RANGES) or 1
        n_ranges = min(max(round(2 * target_ranges), _FEWEST_RANGES), _MOST_RANGES)
        # Estimate the key span from the median quantile gap, which is robust to skew and outliers.
        key_span = _N_QUANTILES * median(
            high - low for low, high in pairwise(quantiles or [0, 0])
        )
        return cls(
            key,
            n_ranges,
            math.ceil((key_span + 1) / target_ranges) if is_integer else None,
        )

    @property
    def range(self) -> Column:
        key = quoted(self.key)
        bucket_expr = f"{key} DIV {self.width}" if self.width else f"xxhash64({key})"
        return expr(f"CAST(coalesce(pmod({bucket_expr}, {self.n_ranges}), 0) AS INT)")


class RangePartitionedTable:
    """A table partitioned by ranges of a key of any type. The partitioning is hidden from readers.

    Each change atomically rewrites only the affected ranges. Loan IDs increase over time, so
    ranges of settled loans stop being rewritten. The layout is derived from the data on each full
    build, unless `keys_per_range` fixes the range width, and is stored with the table.

    An unpartitioned table is partitioned by the first change that leaves some of its keys
    unchanged. Any input may be a counted table, which is expanded on write.
    """

    def __init__(
        self, database: Database, name: str, key: str, keys_per_range: int | None = None
    ):
        self.database = database
        self.name = name
        self.key = key
        self._fixed = keys_per_range and _Layout(key, _MOST_RANGES, keys_per_range)

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return self.name in self.database

    def read(self, ranges: list[int] | None = None) -> DataFrame:
        """Read the given ranges, or all by default. Files in other partitions are not opened."""
        if ranges is None:
            return self.database[self.name]
        return self.database.read_partitions(self.name, ranges).drop(KEY_RANGE_COLUMN)

    def ranges_of(self, keys: DataFrame) -> list[int] | None:
        """Return the range IDs (at most 4,096) for `keys`, or None if the table has no ranges."""
        layout = self._layout()
        return layout and [
            row[0] for row in keys.select(layout.range).distinct().collect()
        ]

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._write(materialize(df, "keyed-rows"), ranges=None)

    def replace_keys(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Delete the rows matching `keys` (by default, the keys in `df`) and insert all of `df`."""
        if not self.exists():
            self.rebuild(df)
            return
        df = materialize(df, "changed-rows")
        keys = df if keys is None else keys
        ranges = self.ranges_of(keys)
        unchanged_df = self._without_keys(self.read(ranges), keys)
        if unchanged_df is None and ranges is None:
            self.database.replace(self.name, expand_stored_rows(df))
        elif not keys.isEmpty():
            if unchanged_df is not None:
                df = materialize(unchanged_df, "untouched-rows").unionByName(
                    as_counted(df)
                )
            self._write(df, ranges)

    def rewrite(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the rows of the ranges that `keys` map to and overwrite them."""
        if (ranges := self.ranges_of(keys)) != []:
            self._write(
                materialize(transform(self.read(ranges)), "changed-rows"), ranges
            )

    def _layout(self) -> _Layout | None:
        stored_layout = self.database.layout(self.name) or {}
        return (
            _Layout(**stored_layout) if stored_layout.get("key") == self.key else None
        )

    def _without_keys(
        self, existing_df: DataFrame, keys: DataFrame
    ) -> DataFrame | None:
        """Return a counted table of rows whose key is null or not in `keys`, or None if empty.

        The result is often empty, but an anti join would shuffle every row to find that out. So
        the unchanged keys are found first, from the key columns alone, and their exact counts are
        used to salt the join. Duplicates compress so well that Spark would sort them all in a few
        tasks, so they are collapsed before the join.
        """
        key = quoted(self.key)
        tagged_keys = existing_df.selectExpr(key, "1 AS _stored").union(
            keys.selectExpr(key, "0")
        )
        key_counts = tagged_keys.groupBy(key).agg(
            expr("sum(_stored) AS _n"), expr("count(*) AS _all")
        )
        unchanged_keys = key_counts.filter(f"_n = _all OR {key} IS NULL").drop("_all")
        unchanged_keys = materialize(unchanged_keys, "untouched-keys")
        if unchanged_keys.isEmpty():
            return None
        counted_df = collapse_duplicates(existing_df)
        null_key_df = counted_df.filter(f"{key} IS NULL")
        return counted_lookup(
            counted_df, unchanged_keys, self.key, "_n", "left_semi"
        ).union(null_key_df)

    def _write(self, df: DataFrame, ranges: list[int] | None) -> None:
        """Write `df`, scaling each range's number of tasks, and so files, with its row count."""
        df = as_counted(df)
        if ranges is None:
            layout = self._fixed or _Layout.fitted_to(df, self.key)
        else:
            layout = self._layout()
        df = df.withColumn(KEY_RANGE_COLUMN, layout.range)
        range_sizes = dict(
            df.groupBy(KEY_RANGE_COLUMN).agg(F.sum(COPIES_COLUMN)).collect()
        )
        rows_per_writer = sum(range_sizes.values()) / task_count(self.database.spark)
        rows_per_writer = min(
            max(rows_per_writer, _FEWEST_ROWS_PER_WRITER), _MOST_ROWS_PER_WRITER
        )
        n_writers = [
            math.ceil(range_sizes.get(range_id, 0) / rows_per_writer)
            for range_id in range(layout.n_ranges)
        ]

        def lookup_by_range(values: list[int]) -> Column:
            return expr(f"array({', '.join(map(str, values))})[{KEY_RANGE_COLUMN}]")

        def assign_writer(row_hash: Column) -> Column:
            return lookup_by_range([0, *accumulate(n_writers)]) + pmod(
                row_hash, lookup_by_range(n_writers)
            )

        expanded_df = expand_rows(df, sum(n_writers) or 1, assign_writer)
        self.database.replace_partitions(
            self.name, expanded_df, KEY_RANGE_COLUMN, ranges, asdict(layout)
        )
