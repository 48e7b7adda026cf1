"""Audits of the rows dropped or duplicated by the models' joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tapewright.functions.casts import money_total
from tapewright.functions.times import utc_month
from tapewright.operators.joins import lookup, count_matches_by_key, anti_join
from tapewright.operators.skew import estimate_hot_keys
from tapewright.plans.raw_rows import RawRows
from tapewright.runtime import union_all
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    COLLATERAL,
    DELINQUENCY,
    LOAD_TIME,
    LOAN_ID,
    LOANS,
    PAYMENTS,
    RAW_TABLES,
)

KEPT = "kept"


def orphan_keys(raw: RawRows) -> DataFrame:
    """Return child-table loan IDs missing from the loan master, with first and last load times."""
    child_keys = union_all(
        raw.typed(table, LOAN_ID, LOAD_TIME).withColumn("table_name", lit(table))
        for table in RAW_TABLES
        if table != LOANS
    )
    key_stats = child_keys.groupBy("table_name", LOAN_ID).agg(
        count("*").alias("n_rows"),
        F.min(LOAD_TIME).alias("first_seen"),
        F.max(LOAD_TIME).alias("last_seen"),
    )
    return anti_join(
        key_stats.dropna(subset=[LOAN_ID]), raw.typed(LOANS, LOAN_ID), LOAN_ID
    )


def payment_fanout(raw: RawRows) -> DataFrame:
    """Return loans with join fan-out in the payments model, with the `factor` and excess amount."""
    tables = {
        "n_master": LOANS,
        "n_borrowers": BORROWERS,
        "n_co_borrowers": CO_BORROWERS,
        "n_collateral": COLLATERAL,
        "n_reports": DELINQUENCY,
    }
    counts = count_matches_by_key(
        dict(zip(tables, raw.loan_ids(*tables.values()))), LOAN_ID
    )
    factor = """
        n_master * n_borrowers
        * greatest(n_co_borrowers, 1) * greatest(n_collateral, 1) * greatest(n_reports, 1)
    """
    fanout_loans = counts.withColumn("factor", expr(factor)).filter("factor > 1")
    totals = (
        raw.typed(PAYMENTS, LOAN_ID, "payment_amount")
        .groupBy(LOAN_ID)
        .agg(
            count("*").alias("n_payments"),
            expr(f"{money_total('payment_amount')} AS paid"),
        )
    )
    excess = expr("CAST((factor - 1) * paid AS DECIMAL(38,2))")
    return (
        totals.join(fanout_loans, LOAN_ID)
        .withColumn("excess_amount", excess)
        .drop("paid")
    )


def classify_loan_outcomes(raw: RawRows) -> DataFrame:
    """Return the payment `outcome` for each loan in the master: `kept` or `no_borrower`."""
    loans, borrowers = raw.loan_ids(LOANS, BORROWERS)
    counts = count_matches_by_key(
        {"n_master": loans, "n_borrowers": borrowers}, LOAN_ID
    )
    outcome = f"IF(n_borrowers > 0, '{KEPT}', 'no_borrower') AS outcome"
    return counts.filter("n_master > 0").selectExpr(LOAN_ID, outcome)


def with_outcome(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `outcome` from `classify_loan_outcomes`; unmatched rows get `no_loan` or `bad_key`."""
    outcome = expr(f"coalesce(outcome, IF({LOAN_ID} IS NULL, 'bad_key', 'no_loan'))")
    joined = lookup(
        payments, outcomes, LOAN_ID, hot=estimate_hot_keys(payments, LOAN_ID)
    )
    return joined.withColumn("outcome", outcome)


def reconcile_payments(raw: RawRows) -> DataFrame:
    """Count and sum all raw payments by load month and outcome."""
    payments = raw.typed(PAYMENTS, LOAN_ID, "payment_amount", LOAD_TIME)
    return (
        with_outcome(payments, classify_loan_outcomes(raw))
        .groupBy(utc_month(LOAD_TIME).alias("load_month"), "outcome")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(payment_amount IS NULL) AS n_no_amount"),
            expr(f"{money_total('payment_amount')} AS amount_total"),
        )
    )
