"""Tests for reports and cross-table checks, using synthetic data small enough to verify by hand."""

from datetime import date

from tapewright.plans import consistency, portfolio
from tapewright.plans.raw_rows import RawRows
from tapewright.schemas import LOAD_TIME, LOANS
from tests.support import utc_datetime, to_multiset, raw_tables


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def test_current_row_is_latest_with_ties_broken_by_greatest_raw_string(spark):
    loans = rows(
        f"loan_id loan_type loan_amount {LOAD_TIME}",
        ("7", "z", "9", utc_datetime(2022)),
        ("07", "y", "8", utc_datetime(2023)),
        ("7", None, "7", utc_datetime(2023)),
        ("7", "a", "10", utc_datetime(2023)),
        ("7", "a", "2", utc_datetime(2023)),
    )
    raw = RawRows(raw_tables(spark, loan_master_data=loans))
    assert to_multiset(raw.current(LOANS, "loan_type")) == to_multiset([(7, "a")])
    assert to_multiset(raw.current(LOANS, "loan_amount")) == to_multiset([(7, 2)])


def test_loan_rules_flag_violations_and_ignore_missing_values(spark):
    loan_columns = "loan_type loan_amount remaining_balance origination_date maturity_date loan_status"
    tables = raw_tables(
        spark,
        loan_master_data=rows(
            f"loan_id {loan_columns}",
            ("1", "auto", "9", "0", "2023-01-05", "2024-01-05", "closed"),
            ("2", "Auto ", "9", "10", "2023-01-05", "2022-01-05", "CLOSED"),
            ("3",),
        ),
        borrowers_data=rows("loan_id", "1", "3"),
        collateral_details=rows("loan_id", "1"),
        loan_documents=rows(
            "loan_id document_type",
            ("1", " Agreement"),
            ("2", "title"),
            ("3", "agreement"),
        ),
        payment_history=rows(
            "loan_id payment_date", ("1", "2023-01-05"), ("2", "2023-01-04")
        ),
    )
    violations_df = consistency.broken_rules(RawRows(tables))
    assert to_multiset(violations_df) == to_multiset(
        (2, rule, 10) for rule in consistency.LOAN_RULES
    )


def test_shared_assets_counts_each_asset_once_and_ignores_placeholder_ids(spark):
    tables = raw_tables(
        spark,
        loan_master_data=rows(
            "loan_id remaining_balance", ("1", "60"), ("2", "90"), ("3", "0")
        ),
        collateral_details=rows(
            f"loan_id vin_or_property_id collateral_value {LOAD_TIME}",
            *[("1", "A1", "500", utc_datetime(2022))] * 2,
            ("2", " a1", "100", utc_datetime(2023)),
            *[(loan_id, "n/a", "5") for loan_id in "12"],
            *[(loan_id, "B2", "5") for loan_id in "13"],
        ),
    )
    assert to_multiset(consistency.shared_assets(RawRows(tables))) == to_multiset(
        [("A1", 2, 150, 100, 1.5)]
    )


def test_shared_assets_counts_unvalued_pledges_and_uses_valuations_from_paid_off_loans(
    spark,
):
    tables = raw_tables(
        spark,
        loan_master_data=rows(
            "loan_id remaining_balance", ("1", "60"), ("2", "90"), ("3", "0")
        ),
        collateral_details=rows(
            f"loan_id vin_or_property_id collateral_value {LOAD_TIME}",
            ("1", "A1", "500", utc_datetime(2021)),
            ("3", "A1", "300", utc_datetime(2022)),
            ("2", "A1", "#N/A", utc_datetime(2023)),
            ("1", "B2", "0"),
            ("2", "B2", None),
        ),
    )
    expected = [("A1", 2, 150, 300, 0.5), ("B2", 2, 150, None, None)]
    assert to_multiset(consistency.shared_assets(RawRows(tables))) == to_multiset(
        expected
    )


def test_payment_offsets_at_most_one_reversal_on_same_loan(spark):
    amounts_by_loan = {"1": ["5", "-5", "-5.009", "7", "-7"], "2": ["-7"], "x": ["-1"]}
    payments = [
        (loan_id, amount)
        for loan_id in amounts_by_loan
        for amount in amounts_by_loan[loan_id]
    ]
    tables = raw_tables(
        spark, payment_history=rows("loan_id payment_amount", *payments)
    )
    excess_df = consistency.excess_reversals(RawRows(tables))
    assert to_multiset(excess_df) == to_multiset([(1, 5, 1, 2, 5), (2, 7, 0, 1, 7)])


def test_vintage_curve_counts_each_loan_at_first_serious_delinquency(spark):
    tables = raw_tables(
        spark,
        loan_master_data=rows(
            "loan_id origination_date",
            *[(loan_id, "2023-02-28") for loan_id in "1234"],
            ("5", "2023-04-01"),
            ("6", "2023-12-31"),
        ),
        delinquency_status=rows(
            "loan_id delinquency_status last_reported_date",
            ("1", "90", "2023-05-01"),
            ("1", "120", "2023-06-30"),
            ("2", "60", "2023-04-30"),
            ("2", "90", "2024-02-01"),
            ("3", "60", "2024-04-30"),
            ("5", "0", "2023-06-30"),
        ),
    )
    cumulative_counts = enumerate([0] * 3 + [1] * 9 + [2] * 3)
    expected = [
        (date(2023, 1, 1), age, int(age in (3, 12)), n, 4, n / 4)
        for age, n in cumulative_counts
    ]
    expected += [(date(2023, 4, 1), age, 0, 0, 1, 0) for age in range(3)]
    expected += [(date(2023, 10, 1), 0, 0, 0, 1, 0)]
    assert to_multiset(portfolio.vintage_curves(RawRows(tables))) == to_multiset(
        expected
    )
