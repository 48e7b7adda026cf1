"""The invalid values in these tests are synthetic."""

from tapewright.plans import quality
from tapewright.schemas import BORROWERS, PAYMENTS
from tests.support import utc_datetime, to_multiset, raw_tables


def test_valid_rows_are_cast_and_invalid_rows_are_quarantined_raw(spark, new_database):
    borrowers = [
        {"loan_id": "07", "co_borrower_id": ""},
        {"loan_id": " x", "dob": ""},
        {},
    ]
    accepted_db = new_database()
    quarantine_db = new_database()
    tables = {BORROWERS: raw_tables(spark, borrowers_data=borrowers)[BORROWERS]}
    quality.quarantine(tables, accepted_db, quarantine_db)
    accepted_df = accepted_db[BORROWERS].select("loan_id", "co_borrower_id")
    assert to_multiset(accepted_df) == to_multiset([(7, None), (None, None)])
    quarantined_df = quarantine_db[BORROWERS].select("loan_id", "offences")
    assert to_multiset(quarantined_df) == to_multiset(
        [(" x", [("loan_id", " x"), ("dob", "")])]
    )


def test_not_null_check_stores_failing_rows(spark, database):
    valid_payment = {
        "loan_id": "1",
        "payment_date": "2024-01-05",
        "payment_amount": "1",
    }
    payments = [valid_payment, {**valid_payment, "loan_id": None, "payment_amount": ""}]
    tables = {PAYMENTS: raw_tables(spark, payment_history=payments)[PAYMENTS]}
    counts_df = quality.check_not_null(tables, database).drop("table_name", "n_rows")
    expected = [
        ("loan_id", 1, 1, False),
        ("payment_date", 0, 0, True),
        ("payment_amount", 1, 0, False),
    ]
    assert to_multiset(counts_df) == to_multiset(expected)
    expected_failures = [
        (None, "2024-01-05", "", utc_datetime(2023), ["loan_id", "payment_amount"])
    ]
    assert to_multiset(database[PAYMENTS]) == to_multiset(expected_failures)


def test_invalid_value_rejects_entire_load_and_is_reported(spark, database):
    bad_load = [{"loan_id": "2"}, {"payment_date": "?"}]
    rows = [{"loan_id": "1"}] * 2 + [
        {**row, "ingestion_timestamp": utc_datetime(2024)} for row in bad_load
    ]
    payments_df = raw_tables(spark, payment_history=rows)[PAYMENTS]
    loads_df = quality.validate_and_store_loads(payments_df, PAYMENTS, database)
    expected = [
        (utc_datetime(2023), 2, 0, True, None, None),
        (utc_datetime(2024), 2, 1, False, "payment_date", "?"),
    ]
    assert to_multiset(loads_df) == to_multiset(expected)
    assert to_multiset(database[PAYMENTS]) == to_multiset(
        [(1, None, None, utc_datetime(2023))] * 2
    )


def test_removes_only_duplicates_from_later_loads(spark):
    later_load = [
        {"loan_id": "1"},
        {"loan_id": "01"},
        {"loan_id": "1", "payment_date": ""},
    ]
    payments = [{"loan_id": "1"}] * 2 + [
        {**row, "ingestion_timestamp": utc_datetime(2024)} for row in later_load
    ]
    deduplicated_df = quality.deduplicate_across_loads(
        raw_tables(spark, payment_history=payments)[PAYMENTS]
    )
    expected = [("1", None, utc_datetime(2023))] * 2 + [
        ("01", None, utc_datetime(2024)),
        ("1", "", utc_datetime(2024)),
    ]
    assert to_multiset(deduplicated_df.drop("payment_amount")) == to_multiset(expected)
    assert to_multiset(
        quality.deduplicate_across_loads(deduplicated_df)
    ) == to_multiset(deduplicated_df)
