"""Cross-column and cross-table checks for values that are individually valid but inconsistent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapewright.functions.casts import money_total, trim_whitespace
from tapewright.functions.names import sql_string
from tapewright.operators.joins import lookup, count_matches_by_key
from tapewright.plans.portfolio import label
from tapewright.plans.raw_rows import RawRows
from tapewright.schemas import (
    BORROWERS,
    COLLATERAL,
    DOCUMENTS,
    LOAD_TIME,
    LOAN_ID,
    LOANS,
    PAYMENTS,
)

# Maps each rule to its violation predicate on `build_loan_facts`. Nulls never violate a rule.
LOAN_RULES = {
    "matures_before_origination": "maturity_date < origination_date",
    "balance_above_amount": "remaining_balance > loan_amount",
    "closed_with_balance": "loan_status = 'closed' AND remaining_balance > 0",
    "paid_before_origination": "first_payment_date < origination_date",
    "no_borrower": "n_borrowers = 0",
    "no_agreement": "n_agreements = 0",
    "no_collateral": "loan_type IN ('auto', 'home_equity', 'mortgage') AND n_assets = 0",
}


def build_loan_facts(raw: RawRows) -> DataFrame:
    """Return each loan's current terms, first payment date and child-table row counts."""
    columns = ["loan_amount", "remaining_balance", "origination_date", "maturity_date"]
    terms = raw.current(LOANS).select(
        LOAN_ID, label("loan_type"), label("loan_status"), *columns
    )
    documents = raw.typed(DOCUMENTS).select(LOAN_ID, label("document_type"))
    child_tables = {
        "n_borrowers": raw.typed(BORROWERS, LOAN_ID),
        "n_assets": raw.typed(COLLATERAL, LOAN_ID),
        "n_agreements": documents.filter("document_type = 'agreement'"),
    }
    first_payment = F.min("payment_date").alias("first_payment_date")
    return (
        terms.join(count_matches_by_key(child_tables, LOAN_ID), LOAN_ID, "left")
        .join(raw.typed(PAYMENTS).groupBy(LOAN_ID).agg(first_payment), LOAN_ID, "left")
        .fillna(0, list(child_tables))
    )


def broken_rules(raw: RawRows, rules: Mapping[str, str] = LOAN_RULES) -> DataFrame:
    """Return one row per loan and violated `rule_name`, with the loan's remaining balance."""
    checks = [
        f"IF({predicate}, {sql_string(rule)}, NULL)"
        for rule, predicate in rules.items()
    ]
    return build_loan_facts(raw).selectExpr(
        LOAN_ID,
        f"explode(array_compact(array({', '.join(checks)}))) AS rule_name",
        "remaining_balance",
    )


def shared_assets(raw: RawRows) -> DataFrame:
    """Return assets that secure multiple outstanding loans, with their `combined_ltv`.

    Per-loan LTV counts a shared asset in full each time, understating the risk. Pledges are
    included regardless of stated value. The asset value is the latest positive valuation across its
    pledges, including paid-off loans; if there is none, the value and ratio are null. Asset IDs are
    trimmed and uppercased. IDs with no nonzero digit (`n/a`, `000`) are dropped as placeholders.
    """
    asset_ref = expr(f"upper({trim_whitespace('vin_or_property_id')}) AS asset_ref")
    valuation = f"max(struct({LOAD_TIME}, collateral_value)) FILTER (WHERE collateral_value > 0)"
    pledges = (
        raw.typed(
            COLLATERAL, LOAN_ID, "vin_or_property_id", "collateral_value", LOAD_TIME
        )
        .filter("vin_or_property_id RLIKE '[1-9]'")
        .groupBy(asset_ref, LOAN_ID)
        .agg(expr(valuation).alias("valuation"))
    )
    outstanding_loans = raw.current(LOANS, "remaining_balance").filter(
        "remaining_balance > 0"
    )
    return (
        lookup(pledges, outstanding_loans, LOAN_ID)
        .groupBy("asset_ref")
        .agg(
            expr("count(remaining_balance) AS n_loans"),
            expr(f"{money_total('remaining_balance')} AS balance_total"),
            expr("max(valuation).collateral_value AS asset_value"),
        )
        .filter("n_loans > 1")
        .withColumn("combined_ltv", expr("double(balance_total) / double(asset_value)"))
    )


def excess_reversals(raw: RawRows) -> DataFrame:
    """Return each loan and `amount` with more reversals than payments.

    Payments and reversals of equal amount offset each other, so they are counted, not paired.
    """
    return (
        raw.typed(PAYMENTS)
        .groupBy(LOAN_ID, F.abs("payment_amount").alias("amount"))
        .agg(
            expr("count_if(payment_amount > 0) AS n_payments"),
            expr("count_if(payment_amount < 0) AS n_reversals"),
        )
        .filter(f"{LOAN_ID} IS NOT NULL AND n_reversals > n_payments")
        .withColumn(
            "excess", expr("CAST((n_reversals - n_payments) * amount AS DECIMAL(38,2))")
        )
    )
