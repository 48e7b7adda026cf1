"""Incremental loads whose cost scales with the changed data rather than the table size."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from tapewright.functions.casts import money_total, typed
from tapewright.functions.times import utc_day
from tapewright.operators.joins import lookup, semi_join
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.plans.models import MODELS, ModelInputs
from tapewright.plans.raw_rows import RawRows
from tapewright.runtime import (
    run_concurrently,
    run_in_dependency_order,
    materialize,
    metadata_table,
    union_all,
)
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    LOAD_TIME,
    LOAN_ID,
    LOANS,
    PAYMENTS,
    RAW_TABLES,
)
from tapewright.sources.database import Database

FINISHED_BATCHES = "finished_batches"


def get_changed_loans(
    raw: RawRows, tables: Iterable[str], since: datetime
) -> DataFrame:
    """Return the distinct loan IDs loaded into any of the given tables at or after `since`."""
    keys = union_all(raw.typed(table, LOAN_ID, LOAD_TIME) for table in tables)
    return keys.filter(col(LOAD_TIME) >= lit(since)).select(LOAN_ID).dropna().distinct()


def refresh_payments(
    raw: RawRows, table: RangePartitionedTable, since: datetime
) -> DataFrame:
    """Refresh cleansed payments, without join fan-out, from rows loaded at or after `since`.

    A late-arriving loan or borrower row can match earlier payments, so a new row in any of the
    three inputs triggers a rebuild of its loan. Returns the row count and payment total of each
    changed loan, before and after the refresh.
    """
    changed = materialize(
        get_changed_loans(raw, (PAYMENTS, LOANS, BORROWERS), since), "touched-loans"
    )
    ranges = table.ranges_of(changed)
    before = materialize(
        _with_totals(changed, table.read(ranges), "before"), "totals-before"
    )
    required_keys = [changed, *raw.loan_ids(LOANS, BORROWERS)]
    rebuilt = ModelInputs(raw, keep_grain=True).star(PAYMENTS, inner=required_keys)
    table.replace_keys(rebuilt, changed)
    totals = _with_totals(before, table.read(ranges), "after")
    return totals.select(
        LOAN_ID, "rows_before", "rows_after", "total_before", "total_after"
    )


def refresh_models(
    raw: RawRows,
    database: Database,
    since: datetime | None = None,
    *,
    keep_grain: bool = False,
) -> None:
    """Refresh the six range-partitioned model tables to match a full build, excluding null keys.

    Without `since`, the tables are fully rebuilt. Otherwise only loans changed at or after that
    time are rebuilt. Unlike the models' own load rules, this captures every change and joins only
    the rows of the changed loans.
    """
    changed = None
    if since is not None:
        if missing := [name for name in MODELS if name not in database]:
            raise ValueError(
                f"{database.name} needs a full build first, as it lacks {missing}"
            )
        keys = get_changed_loans(raw, RAW_TABLES, since).union(
            _get_loans_with_changed_co_borrowers(raw, since)
        )
        changed = materialize(keys.distinct(), "touched-loans")
        raw = _filter_by_loans(raw, changed)
    inputs = ModelInputs(raw, database, keep_grain)

    def write_model(name: str) -> None:
        table = RangePartitionedTable(database, name, LOAN_ID)
        df = MODELS[name].rows(inputs).dropna(subset=[LOAN_ID])
        if changed is None:
            table.rebuild(df)
        else:
            table.replace_keys(df, changed)

    run_in_dependency_order(
        database.spark, write_model, MODELS, needs=lambda name: MODELS[name].upstream
    )


def apply_batches(
    table: RangePartitionedTable,
    audit: Database,
    batches: Iterable[int],
    read_batch: Callable[[int], DataFrame],
) -> list[int]:
    """Upsert each pending batch by key, in order, and return the IDs of the applied batches.

    A batch is recorded in the audit database after it is applied. If the job stops in between, the
    next run reapplies that batch, which is safe because the write is idempotent.
    """
    schema = "table_name STRING, batch BIGINT"
    table_name = f"{table.database.name}.{table.name}"
    audit.create_if_absent(FINISHED_BATCHES, StructType.fromDDL(schema))
    completed = (
        audit[FINISHED_BATCHES].filter(col("table_name") == table_name).collect()
    )
    pending = sorted(set(batches) - {row.batch for row in completed})
    for batch in pending:
        table.replace_keys(read_batch(batch))
        audit.append(
            FINISHED_BATCHES, metadata_table(audit.spark, [(table_name, batch)], schema)
        )
    return pending


def loans_by_load_year(raw: RawRows) -> DataFrame:
    """Return typed loan rows with a non-null ID, adding the UTC load year as `batch_year`."""
    loans = raw.typed(LOANS, *RAW_TABLES[LOANS], LOAD_TIME).dropna(subset=[LOAN_ID])
    return loans.withColumn("batch_year", F.year(utc_day(LOAD_TIME))).drop(LOAD_TIME)


def backfill_by_year(
    loans: DataFrame, table: RangePartitionedTable, audit: Database
) -> list[int]:
    """Backfill each pending `batch_year` in order, so each loan keeps its latest year's rows."""
    years = [row.batch_year for row in loans.select("batch_year").distinct().collect()]
    if not years and not table.exists():
        table.rebuild(loans)
    return apply_batches(
        table, audit, years, lambda year: loans.filter(col("batch_year") == year)
    )


def _get_loans_with_changed_co_borrowers(raw: RawRows, since: datetime) -> DataFrame:
    """Return loans whose borrower references a co-borrower with a newly loaded row on any loan."""
    co_borrowers = raw.typed(CO_BORROWERS, "co_borrower_id", LOAD_TIME)
    changed_co_borrowers = co_borrowers.filter(col(LOAD_TIME) >= lit(since))
    references = raw.typed(BORROWERS, "co_borrower_id", LOAN_ID).distinct().dropna()
    return semi_join(references, changed_co_borrowers, "co_borrower_id").select(LOAN_ID)


def _filter_by_loans(raw: RawRows, loans: DataFrame) -> RawRows:
    """Filter the raw tables to the given loans, scanning each table once.

    Co-borrowers are not filtered because borrowers join to them on `co_borrower_id`.
    """

    def filter_table(table: str) -> DataFrame:
        if table == CO_BORROWERS:
            return raw.text(table)
        df = raw.text(table).withColumn("_loan", expr(typed(LOAN_ID, "INT")))
        matched = lookup(
            df, loans.toDF("_loan"), "_loan", "left_semi", raw.hot_loans(table)
        )
        return materialize(matched.drop("_loan"), "touched-rows")

    filtered = run_concurrently(loans.sparkSession, filter_table, RAW_TABLES)
    return RawRows(dict(zip(RAW_TABLES, filtered)), strict=raw.strict)


def _with_totals(loans: DataFrame, payments: DataFrame, suffix: str) -> DataFrame:
    count_col = f"rows_{suffix}"
    total_col = f"total_{suffix}"
    totals = payments.groupBy(LOAN_ID).agg(
        count("*").alias(count_col),
        expr(money_total("payment_amount")).alias(total_col),
    )
    return lookup(loans, totals, LOAN_ID).fillna(0, [count_col, total_col])
