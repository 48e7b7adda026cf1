"""Incremental model updates. Each run first builds the table from the snapshot's earlier loads."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewright.operators.joins import lookup
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.operators.skew import estimate_hot_keys
from tapewright.plans import models, refresh
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.warehouse import Warehouse, model_summary
from tapewright.queries.models import count_duplicates
from tapewright.queries.workspace import EARLIER_RUN, LAST_REFRESH, Workspace
from tapewright.schemas import LOAN_ID

logger = logging.getLogger(__name__)


def borrowers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borrowers after a delete+insert by loan id; `replaced` flags existing loans."""
    return _update_and_flag_replaced(spark, data_dir, models.BORROWERS_CLEANSED)


def collateral_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collateral after appending rows above the loan id high-water mark."""
    return _run_incremental_update(spark, data_dir, models.COLLATERAL_CLEANSED)


def delinquency_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delinquency reports after refreshing only the loans already in the table."""
    return _run_incremental_update(spark, data_dir, models.DELINQUENCY_CLEANSED)


def documents_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents after appending rows for loans not yet in the table."""
    return _run_incremental_update(spark, data_dir, models.DOCUMENTS_CLEANSED)


def loan_master_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct loan master rows with duplicate counts after appending new loans."""
    return count_duplicates(
        _run_incremental_update(spark, data_dir, models.LOAN_MASTER_CLEANSED)
    )


def payments_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments after a delete+insert by loan id; `replaced` flags existing loans."""
    return _update_and_flag_replaced(spark, data_dir, models.PAYMENTS_CLEANSED)


def full_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's incremental update with a full refresh to find missing or stale loans."""
    warehouse = _build_initial_warehouse(spark, data_dir, *models.MODELS)
    warehouse.update()
    return warehouse.refresh_and_compare()


def payments_refresh_touched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the loans affected by the latest loads and compare each before and after."""
    workspace = Workspace(spark, data_dir)
    table = RangePartitionedTable(
        workspace.database("cleansed"), models.PAYMENTS_CLEANSED, LOAN_ID
    )
    initial_inputs = models.ModelInputs(
        RawRows(workspace.snapshot, LAST_REFRESH), keep_grain=True
    )
    table.rebuild(models.payments(initial_inputs))
    return refresh.refresh_payments(workspace.raw, table, since=LAST_REFRESH)


def models_refresh_touched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all six models, including duplicates, after rebuilding only the affected loans."""
    workspace = Workspace(spark, data_dir)
    current_db = workspace.database("current")
    refresh.refresh_models(RawRows(workspace.snapshot, LAST_REFRESH), current_db)
    refresh.refresh_models(workspace.raw, current_db, since=LAST_REFRESH)
    return model_summary(spark, current_db).select(
        "model", "n_rows", "n_loans", "amount_total"
    )


def upsert_loads_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a yearly backfill on its second write, restart it and return the resulting loans.

    Recovery relies only on the state persisted by the first attempt.
    """
    workspace = Workspace(spark, data_dir)
    loans_df = refresh.loans_by_load_year(workspace.raw)
    write_counter = count(1)

    def fail_on_second_write(_table: str, folder: str) -> None:
        if next(write_counter) == 2:
            raise InterruptedError(f"stopped before publishing {folder}")

    def run_backfill(**options) -> RangePartitionedTable:
        table = RangePartitionedTable(
            workspace.database("cleansed", **options), "loan_terms", LOAN_ID
        )
        refresh.backfill_by_year(loans_df, table, workspace.database("audit"))
        return table

    try:
        run_backfill(before_publish=fail_on_second_write)
    except InterruptedError as exc:
        logger.warning("Restarting the backfill, which %s", exc)
    return run_backfill().read()


def _build_initial_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    warehouse = Workspace(spark, data_dir).warehouse()
    warehouse.update(names, landed_before=EARLIER_RUN)
    return warehouse


def _run_incremental_update(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    warehouse = _build_initial_warehouse(spark, data_dir, model)
    warehouse.update([model])
    return warehouse.cleansed[model]


def _update_and_flag_replaced(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    warehouse = _build_initial_warehouse(spark, data_dir, model)
    # Replacing a table leaves its old files in place, so this still reads the pre-update rows.
    existing_loans_df = (
        warehouse.cleansed[model]
        .select(LOAN_ID, lit(True).alias("replaced"))
        .distinct()
    )
    warehouse.update([model])
    updated_df = warehouse.cleansed[model]
    # Duplicates compress so well that one task may get a very large number of rows, so use a
    # shuffle hash join to stream them without sorting.
    flagged_df = lookup(
        updated_df,
        existing_loans_df.hint("shuffle_hash"),
        LOAN_ID,
        hot=estimate_hot_keys(updated_df, LOAN_ID),
    )
    return flagged_df.fillna({"replaced": False})
