"""Data tests, quarantine and audits of the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tapewright.functions.casts import money_total
from tapewright.operators.data_tests import repeated_values
from tapewright.plans import audits, consistency, quality
from tapewright.queries.workspace import Workspace, raw_rows
from tapewright.runtime import union_all
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    COLLATERAL,
    DOCUMENTS,
    LOAD_TIME,
    LOANS,
    PAYMENTS,
)

# The column that is expected to be unique in each of these raw tables.
UNIQUE_COLUMNS = {
    LOANS: "loan_id",
    BORROWERS: "borrower_id",
    CO_BORROWERS: "co_borrower_id",
    COLLATERAL: "vin_or_property_id",
    DOCUMENTS: "document_link",
}


def unique_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values, compared after casting, in columns that should be unique."""
    raw = raw_rows(spark, data_dir)
    return union_all(
        repeated_values(raw.typed(table, column), column).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "string(failing_value) AS failing_value",
            "n_rows",
        )
        for table, column in UNIQUE_COLUMNS.items()
    )


def not_null_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of each typed raw table and store the failing rows."""
    workspace = Workspace(spark, data_dir)
    return quality.check_not_null(
        workspace.snapshot.raw_tables(), workspace.database("failures")
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw table into accepted and quarantined rows, and summarize the invalid values."""
    workspace = Workspace(spark, data_dir)
    quarantine_db = workspace.database("quarantined")
    quality.quarantine(
        workspace.snapshot.raw_tables(), workspace.database("accepted"), quarantine_db
    )
    return quality.summarize_invalid_values(quarantine_db)


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store only fully valid payment loads and return each load's status and stored total."""
    workspace = Workspace(spark, data_dir)
    validated_db = workspace.database("gated")
    loads = quality.validate_and_store_loads(
        workspace.snapshot[PAYMENTS], PAYMENTS, validated_db
    )
    stored_total = expr(f"{money_total('payment_amount')} AS stored_total")
    return (
        loads.select(LOAD_TIME, "n_rows", "n_bad_rows", "accepted")
        .join(
            validated_db[PAYMENTS].groupBy(LOAD_TIME).agg(stored_total),
            LOAD_TIME,
            "left",
        )
        .fillna({"stored_total": 0})
    )


def remove_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each raw table across loads, store the result and count the removed rows."""
    workspace = Workspace(spark, data_dir)
    return quality.deduplicate_raw_tables(
        workspace.snapshot.raw_tables(), workspace.database("repaired")
    )


def orphan_loan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan IDs in each child table that are missing from the loan master."""
    return audits.orphan_keys(raw_rows(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans affected by join fan-out in the payments model, with the overstated amount."""
    return audits.payment_fanout(raw_rows(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw payments by load month as retained or dropped, with the drop reason."""
    return audits.reconcile_payments(raw_rows(spark, data_dir))


def loan_tape_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with inconsistent terms or a missing borrower, agreement or collateral."""
    return consistency.broken_rules(raw_rows(spark, data_dir))


def shared_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collateral pledged for multiple open loans, with their total outstanding balance."""
    return consistency.shared_assets(raw_rows(spark, data_dir))


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversals with no matching payment, which suggest a missing or duplicate delivery."""
    return consistency.excess_reversals(raw_rows(spark, data_dir))
