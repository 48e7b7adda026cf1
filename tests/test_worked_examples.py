"""Test queries on small synthetic datasets against hand-computed results."""

from datetime import date
from uuid import UUID

import pytest

from tapewright.queries import incremental, ingestion, portfolio, profiling, quality
from tapewright.schemas import (
    BORROWERS,
    DOCUMENTS,
    LOAD_TIME,
    LOANS,
    PAYMENTS,
    RAW_TABLES,
)
from tests.odd_snapshot import write_snapshot
from tests.support import utc_datetime, to_multiset

A, B, C, D, E = (str(UUID(int=0xA0 + offset)) for offset in range(5))


def rows(columns, *values):
    """Build raw records from a subset of columns, with `at` as an alias for the load time.

    The `answer` fixture defaults the load time to the start of 2023. A row given as a string has
    one character per column, so "15" is loan 1 with the value 5.
    """
    return [
        dict(zip(columns.replace(" at", f" {LOAD_TIME}").split(), row))
        for row in values
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on a snapshot of the given raw rows and files."""

    def run_query(query, files=(), **rows_by_table):
        tables = {
            table: [
                (
                    *map(row.get, RAW_TABLES[table]),
                    row.get(LOAD_TIME, utc_datetime(2023)),
                )
                for row in table_rows
            ]
            for table, table_rows in rows_by_table.items()
        }
        return to_multiset(
            query(spark, write_snapshot(tmp_path, tables | {"bucket_objects": files}))
        )

    return run_query


def test_header_drift_uses_first_valid_file_as_baseline(answer):
    headers = ["x,x", "a,b", "b,a", "a,b", "z,a,B"]
    files = [
        (f"t.{n}.csv", utc_datetime(2025, 9 - n), f"{header}\n")
        for n, header in enumerate(headers)
    ]
    assert answer(ingestion.header_drift, files) == to_multiset(
        [
            ("t", "t.1.csv", 2, utc_datetime(2025, 6), utc_datetime(2025, 8), "", ""),
            ("t", "t.2.csv", 1, utc_datetime(2025, 7), utc_datetime(2025, 7), "", ""),
            (
                "t",
                "t.4.csv",
                1,
                utc_datetime(2025, 5),
                utc_datetime(2025, 5),
                "B|z",
                "b",
            ),
        ]
    )


def test_duplicate_file_matches_earlier_file_on_target_table_and_bytes(answer):
    files = [
        ("t.a", utc_datetime(2025), "é\n"),
        ("t.b", utc_datetime(2024), "é\n"),
        ("t.c", utc_datetime(2024), "é\n"),
    ]
    files += [("t.d", utc_datetime(2023), "é\r\n"), ("u.a", utc_datetime(2023), "é\n")]
    files += [("t.e", utc_datetime(2023), ""), ("t.f", utc_datetime(2023), "")]
    expected = [("t.a", "t.b", "t", 3), ("t.c", "t.b", "t", 3)]
    assert answer(ingestion.duplicate_files, files) == to_multiset(expected)


def test_five_percent_invalid_values_widen_only_the_safe_type(answer):
    files = [
        ("t.1", utc_datetime(2025), "one,two,wide,blank\n" + "1,1,1, \n" * 18),
        ("t.2", utc_datetime(2025), "blank,wide,two,one\n,1.5,x,x\n,2,x,2\n"),
        ("t.ragged", utc_datetime(2025), "one\nx,y\n"),
    ]
    assert answer(ingestion.infer_feed_types, files) == to_multiset(
        [
            ("t", "one", 20, "STRING", "INT"),
            ("t", "two", 20, "STRING", "STRING"),
            ("t", "wide", 20, "DECIMAL(18,2)", "INT"),
            ("t", "blank", 0, "STRING", "STRING"),
        ]
    )


def test_full_refresh_drift_reports_changes_missed_by_each_load_rule(answer):
    """Loan 5 is in the initial load and later gets a second document. Loan 2 arrives late."""
    loans = rows("loan_id at", "5", ("2", utc_datetime(2024)))
    raw = dict.fromkeys(RAW_TABLES, loans) | {
        DOCUMENTS: loans + rows("loan_id at", ("5", utc_datetime(2024)))
    }
    assert answer(incremental.full_refresh_drift, **raw) == to_multiset(
        [
            ("borrowers_cleansed", 2, 2, 0, 0),
            ("collateral_cleansed", 1, 2, 1, 0),
            ("delinquency_cleansed", 1, 2, 1, 0),
            ("documents_cleansed", 2, 3, 0, 1),
            ("loan_master_cleansed", 2, 3, 0, 1),
            ("payments_cleansed", 2, 2, 0, 0),
        ]
    )


def test_invalid_key_in_one_table_forces_string_type_in_all_tables(answer):
    actual = answer(
        profiling.align_key_types,
        borrowers_data=rows(
            "loan_id co_borrower_id", ("7", A), ("007", A.upper()), ("7", None)
        ),
        payment_history=rows("loan_id", ("",), (None,), "8"),
    )
    assert {row for row in actual if row[1] in (BORROWERS, PAYMENTS, LOANS)} == {
        ("loan_id", BORROWERS, 0, 2, 1, "STRING"),
        ("loan_id", PAYMENTS, 1, 1, 1, "STRING"),
        ("loan_id", LOANS, 0, 0, 0, "STRING"),
        ("co_borrower_id", BORROWERS, 0, 2, 1, "UUID"),
    }


def test_detects_orphan_keys_when_master_has_null_keys(answer):
    actual = answer(
        quality.orphan_loan_keys,
        loan_master_data=rows("loan_id at", ("007", utc_datetime(2025)), (None,), "x"),
        payment_history=rows(
            "loan_id at", "7", "8", "8", ("+8", utc_datetime(2021)), "y"
        ),
        loan_documents=rows("loan_id", "8"),
    )
    expected = [
        (PAYMENTS, 8, 3, utc_datetime(2021), utc_datetime(2023)),
        (DOCUMENTS, 8, 1, utc_datetime(2023), utc_datetime(2023)),
    ]
    assert actual == to_multiset(expected)


def test_join_fanout_multiplies_counts_and_excludes_loans_without_borrowers(answer):
    actual = answer(
        quality.join_fanout_audit,
        payment_history=rows(
            "loan_id payment_amount", "19", ("1", "-2"), "1x", "25", "35", "4x"
        ),
        loan_master_data=rows("loan_id", *"112334"),
        borrowers_data=rows("loan_id", *"1244"),
        delinquency_status=rows("loan_id", *"111"),
    )
    assert actual == to_multiset(
        [(1, 3, 2, 1, 0, 0, 3, 6, 35), (4, 1, 1, 2, 0, 0, 0, 2, 0)]
    )


def test_payment_reconciliation_assigns_first_matching_outcome(answer):
    late_payment = ("1", "-4", utc_datetime(2023, 1, 31, 23))
    actual = answer(
        quality.payment_reconciliation,
        payment_history=rows(
            "loan_id payment_amount at", "15", "1x", late_payment, "26", "37", "xx"
        ),
        loan_master_data=rows("loan_id", *"112"),
        borrowers_data=rows("loan_id", *"11"),
    )
    outcomes = [("kept", 3, 1, 1), ("no_borrower", 1, 0, 6)]
    outcomes += [("no_loan", 1, 0, 7), ("bad_key", 1, 1, 0)]
    assert actual == to_multiset((date(2023, 1, 1), *outcome) for outcome in outcomes)


def test_loan_overview_uses_latest_records_without_fanout(answer):
    actual = answer(
        portfolio.loan_overview,
        loan_master_data=rows(
            "loan_id loan_amount at", ("1", "9", utc_datetime(2021)), "15", "2"
        ),
        borrowers_data=rows(
            "loan_id borrower_id credit_score", ("1", A, "700"), ("1", B, "600")
        ),
        co_borrowers_data=rows(
            "loan_id co_borrower_id", ("1", C), ("1", C.upper()), "1"
        ),
        collateral_details=rows("loan_id", *"113"),
        payment_history=rows(
            "loan_id payment_amount payment_date", ("1", "2", "2023-1-2"), "13"
        ),
        delinquency_status=rows(
            "loan_id delinquency_status", ("1", "120"), ("1", "90"), "1x"
        ),
    )
    assert actual == to_multiset(
        [
            (1, None, 5, None, B, 600, 1, 2, 0, 2, 5, date(2023, 1, 2), 120),
            (2, None, None, None, None, None, 0, 0, 0, 0, 0, None, None),
        ]
    )


def test_monthly_collections_count_each_payment_once_by_current_loan_type(answer):
    payments = [
        (*pair, "2022-05-31") for pair in ["15", "15", ("1", "-2"), "1x", "20", "39"]
    ]
    loans = [("1", "z", utc_datetime(2021)), ("1", " Auto"), "2 ", "3"]
    actual = answer(
        portfolio.monthly_collections,
        payment_history=rows("loan_id payment_amount payment_date", *payments, "19"),
        loan_master_data=rows("loan_id loan_type at", *loans),
        borrowers_data=rows("loan_id", *"112"),
    )
    may = date(2022, 5, 1)
    assert actual == to_multiset(
        [(may, "auto", 3, 1, 10, -2), (may, "unknown", 1, 1, 0, 0)]
    )


def test_roll_rates_use_latest_report_in_consecutive_months_only(answer):
    reports = rows(
        "loan_id delinquency_status last_reported_date at",
        *[(loan_id, "0", "2022-12-31") for loan_id in "1234"],
        ("1", "90", "2022-12-01", utc_datetime(2024)),
        *[(loan_id, "30", "2023-01-31") for loan_id in "123"],
        ("2", "0", "2023-01-31"),
        ("3", "0", "2023-01-31", utc_datetime(2024)),
        ("4", "60", "2023-02-01"),
    )
    expected = [
        (date(2022, 12, 1), 0, 30, 2, 2 / 3),
        (date(2022, 12, 1), 0, 0, 1, 1 / 3),
    ]
    assert answer(
        portfolio.delinquency_roll_rates, delinquency_status=reports
    ) == to_multiset(expected)


def test_loan_to_value_counts_each_asset_once_at_latest_positive_value(answer):
    collateral = [
        ("1", "a", "9", utc_datetime(2021)),
        "1a3",
        "1a2",
        ("1", "a", "0", utc_datetime(2024)),
    ]
    collateral += [("1", None, "1"), ("1", None, "1"), "2a5", "3a5", "4a0"]
    actual = answer(
        portfolio.loan_to_value,
        loan_master_data=rows("loan_id remaining_balance", "12", "2x", "41"),
        collateral_details=rows(
            "loan_id vin_or_property_id collateral_value at", *collateral
        ),
    )
    assert actual == to_multiset([(1, 2, 2, 4, 0.5), (2, None, 1, 5, None)])


def test_exposure_does_not_count_borrower_as_co_borrower_on_same_loan(answer):
    actual = answer(
        portfolio.borrower_exposure,
        loan_master_data=rows("loan_id remaining_balance", "15", "27", "3x"),
        borrowers_data=rows(
            "loan_id borrower_id", ("1", A), ("1", A.upper()), ("3", B), ("4", C)
        ),
        co_borrowers_data=rows(
            "loan_id co_borrower_id", ("1", A), ("2", A), ("2", A), "2"
        ),
    )
    assert actual == to_multiset([(A, 1, 1, 5, 7), (B, 1, 0, 0, 0)])


def test_recurring_status_starts_new_history_period(answer):
    history = [
        ("active", 2020),
        (" Active", 2021),
        ("", 2022),
        ("late", 2023),
        ("active", 2023),
    ]
    loans = [
        ("1", status, utc_datetime(year))
        for status, year in [*history, ("active", 2024)]
    ]
    actual = answer(
        portfolio.loan_status_history, **{LOANS: rows("loan_id loan_status at", *loans)}
    )
    assert actual == to_multiset(
        [
            (1, 1, "active", utc_datetime(2020), utc_datetime(2023)),
            (1, 2, "late", utc_datetime(2023), utc_datetime(2024)),
            (1, 3, "active", utc_datetime(2024), None),
        ]
    )


def test_identity_resolution_is_transitive_and_ignores_placeholders(answer):
    identifiers = [(A, "900-00-0001", "none"), (B, " 900000001", "X@example.com ")]
    identifiers += [
        (C, "000000000", "x@example.com"),
        (D, "000-00-0000", "none"),
        (E, None, None),
    ]
    borrowers = rows("borrower_id ssn email", *identifiers)
    actual = answer(portfolio.borrower_identities, borrowers_data=borrowers)
    assert actual == to_multiset(
        [(A, A, 3), (B, A, 3), (C, A, 3), (D, D, 1), (E, E, 1)]
    )
