"""Typed access to the raw loan tables that feed models and reports."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tapewright.functions import casts
from tapewright.operators.conform import conform
from tapewright.operators.joins import MatchSource, StoredCounts, count_rows_by_key
from tapewright.operators.skew import get_hot_keys_from_counts, estimate_hot_keys
from tapewright.runtime import materialize, thread_safe_cache
from tapewright.schemas import LOAD_TIME, LOAN_ID, RAW_TABLES


class RawRows:
    """Reader for the raw tables, scoped to a single run.

    `landed_before` sets a point-in-time cutoff that excludes loads at or after that time. With
    `strict`, an invalid value fails the run instead of becoming null. Each column is then validated
    in full as soon as it is requested, regardless of which rows the plan ends up using.

    Enable `share_counts` for runs that repeatedly join all tables: row counts per loan are then
    computed once and reused for all joins and hot key detection.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        landed_before: datetime | None = None,
        strict: bool = False,
        share_counts: bool = False,
    ):
        self.tables = tables
        self.landed_before = landed_before
        self.strict = strict
        self.share_counts = share_counts
        self._loan_counts = thread_safe_cache(self._count_loans)
        self._hot_loans = thread_safe_cache(self._find_hot_loans)
        self._check_once = thread_safe_cache(self._check)

    def text(self, table: str) -> DataFrame:
        """Return a table's raw rows without casting, applying the `landed_before` cutoff if set."""
        df = self.tables[table]
        if self.landed_before is None:
            return df
        return df.filter(col(LOAD_TIME) < lit(self.landed_before))

    def typed(self, table: str, *columns: str) -> DataFrame:
        """Return the given columns (default: all string columns) cast to their schema types.

        The load time can also be requested, and is returned as the last column.
        """
        return self._conformed(self.text(table), table, columns)

    def loan_ids(self, *tables: str) -> list[DataFrame]:
        """Return one DataFrame per table with the typed loan id of every row."""
        return [self.typed(table, LOAN_ID) for table in tables]

    def matches(self, *tables: str) -> list[MatchSource]:
        """Return each table's loan ids or shared row counts, for joins that add no columns."""
        if not self.share_counts:
            return self.loan_ids(*tables)
        return [StoredCounts(self._loan_counts(), table) for table in tables]

    def hot_loans(self, table: str) -> list:
        """Return the skewed loan ids to salt when joining a table. The result is cached."""
        return self._hot_loans(table)

    def current(self, table: str, *columns: str) -> DataFrame:
        """Like `typed`, but return only the most recently loaded row for each loan.

        Ties are broken by the greatest raw string, column by column, so results are deterministic.
        Columns after the last requested one cannot affect the result and are not read.
        """
        all_columns = list(RAW_TABLES[table])
        value_columns = [
            column for column in columns or all_columns if column != LOAN_ID
        ]
        tiebreak_columns = all_columns[
            : max(map(all_columns.index, value_columns), default=0) + 1
        ]
        loan_key = expr(casts.typed(LOAN_ID, RAW_TABLES[table][LOAN_ID])).alias("loan")
        latest_expr = expr(
            f"max(struct({', '.join([LOAD_TIME, *tiebreak_columns])})) AS latest"
        )
        latest_df = (
            self.text(table)
            .groupBy(loan_key)
            .agg(latest_expr)
            .filter("loan IS NOT NULL")
        )
        typed_df = self._conformed(
            latest_df.select("loan", "latest.*"), table, [*value_columns, "loan"]
        )
        return typed_df.selectExpr(f"loan AS {LOAN_ID}", *value_columns)

    def _count_loans(self) -> DataFrame:
        loan_ids_by_table = dict(zip(RAW_TABLES, self.loan_ids(*RAW_TABLES)))
        return materialize(count_rows_by_key(loan_ids_by_table, LOAN_ID), "loan-counts")

    def _find_hot_loans(self, table: str) -> list:
        if self.share_counts:
            return get_hot_keys_from_counts(self._loan_counts(), LOAN_ID, table)
        return estimate_hot_keys(self.typed(table, LOAN_ID), LOAN_ID)

    def _conformed(
        self, df: DataFrame, table: str, columns: Sequence[str]
    ) -> DataFrame:
        types = RAW_TABLES[table]
        schema = {
            column: types[column] for column in columns or types if column in types
        }
        passthrough_columns = [column for column in columns if column not in types]
        if self.strict:
            self._check_once(table, *schema)
        return conform(df, schema, keep=passthrough_columns)

    def _check(self, table: str, *columns: str) -> None:
        types = RAW_TABLES[table]
        if schema := {
            column: types[column] for column in columns if types[column] != "STRING"
        }:
            conform(self.text(table), schema, strict=True).agg(
                *map(count, schema)
            ).collect()
