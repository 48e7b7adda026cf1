from uuid import UUID

import pytest
from pyspark.errors import PySparkException

from tapewright.operators.incremental import LoadRule, load_incrementally
from tapewright.operators.joins import COPIES_COLUMN, expand_rows
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.plans import models, refresh
from tapewright.plans.raw_rows import RawRows
from tapewright.runtime import metadata_table
from tapewright.schemas import COLLATERAL, DELINQUENCY, DOCUMENTS, LOANS, PAYMENTS
from tests.support import utc_datetime, to_multiset, inject_task_failure, raw_tables


def make_keyed_df(spark, spec):
    """Build a DataFrame from space-separated tokens: `2a` is (2, "a") and `_a` is (null, "a")."""
    pairs = [
        (None if token[0] == "_" else int(token[:-1]), token[-1])
        for token in spec.split()
    ]
    return metadata_table(spark, pairs, "id INT, value STRING")


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (LoadRule.REPLACE_BY_KEY, "1p 2q 4r 4s 6d 10t"),
        (LoadRule.ABOVE_HIGHEST_KEY, "2a 2b 4c 6d 10t"),
        (LoadRule.NEW_KEYS_ONLY, "1p 2a 2b 4c 6d 10t"),
        (LoadRule.KNOWN_KEYS_ONLY, "2q 4r 4s 6d"),
    ],
)
def test_load_rule_is_idempotent_and_overridden_by_full_refresh(
    spark, database, rule, expected
):
    load_incrementally(
        database, "t", make_keyed_df(spark, "2a 2b 4c 6d _x"), "id", rule
    )
    source_df = make_keyed_df(spark, "1p 2q 4r 4s 10t _y")
    for _ in range(2):
        load_incrementally(database, "t", source_df, "id", rule)
        assert to_multiset(database["t"]) == to_multiset(make_keyed_df(spark, expected))
    load_incrementally(database, "t", source_df, "id", rule, full_refresh=True)
    assert to_multiset(database["t"]) == to_multiset(source_df.dropna())


@pytest.mark.parametrize("rule", LoadRule)
def test_empty_target_loads_all_rows_unless_known_keys_only(spark, database, rule):
    for spec in ("", "-1a 0b"):
        load_incrementally(database, "t", make_keyed_df(spark, spec), "id", rule)
    assert database["t"].count() == (0 if rule is LoadRule.KNOWN_KEYS_ONLY else 2)


@pytest.mark.parametrize("rule", [LoadRule.REPLACE_BY_KEY, LoadRule.KNOWN_KEYS_ONLY])
def test_replace_preserves_existing_rows_with_null_keys(spark, database, rule):
    database.replace("t", make_keyed_df(spark, "1a 2b 2b _x"))
    load_incrementally(database, "t", make_keyed_df(spark, "1p _y"), "id", rule)
    assert to_multiset(database["t"]) == to_multiset(
        make_keyed_df(spark, "1p 2b 2b _x")
    )


def test_small_append_of_counted_rows_adds_one_file(spark, database):
    n_files = len(database.replace("t", spark.range(1)).inputFiles())
    source_df = spark.range(100).selectExpr("id", f"3L AS {COPIES_COLUMN}")
    load_incrementally(database, "t", source_df, "id", LoadRule.NEW_KEYS_ONLY)
    assert database["t"].count() == 1 + 99 * 3
    assert len(database["t"].inputFiles()) == n_files + 1


def test_backfill_resumes_from_failed_batch(spark, database, new_database):
    table = RangePartitionedTable(database, "t", "id", keys_per_range=2)
    audit_db = new_database()
    batches = {
        1: make_keyed_df(spark, "1a 2a 3a"),
        2: make_keyed_df(spark, "1b 3b 3b"),
        3: make_keyed_df(spark, "1c"),
    }
    with pytest.raises(PySparkException):
        refresh.apply_batches(
            table,
            audit_db,
            batches,
            {**batches, 2: inject_task_failure(batches[2])}.get,
        )
    assert to_multiset(table.read()) == to_multiset(batches[1])

    assert refresh.apply_batches(table, audit_db, batches, batches.get) == [2, 3]
    assert refresh.apply_batches(table, audit_db, batches, batches.get) == []
    assert to_multiset(table.read()) == to_multiset(make_keyed_df(spark, "1c 2a 3b 3b"))


def test_incremental_payments_refresh_matches_full_build(spark, database):
    late_arrival = {"ingestion_timestamp": utc_datetime(2025)}
    tables = raw_tables(
        spark,
        payment_history=[{"loan_id": key, "payment_amount": "1"} for key in "1123"]
        + [
            {"loan_id": "03", "payment_amount": "2.5", **late_arrival},
            {"loan_id": "x", **late_arrival},
        ],
        loan_master_data=[{"loan_id": key} for key in "123"]
        + [{"loan_id": "4", **late_arrival}],
        borrowers_data=[
            {"loan_id": "1"},
            {"loan_id": "2", **late_arrival},
            {"loan_id": "3"},
        ],
    )

    def build_payments(landed_before=None):
        return models.payments(
            models.ModelInputs(RawRows(tables, landed_before), keep_grain=True)
        )

    table = RangePartitionedTable(database, "t", "loan_id", keys_per_range=2)
    table.rebuild(build_payments(utc_datetime(2025)))
    changes_df = refresh.refresh_payments(
        RawRows(tables), table, since=utc_datetime(2025)
    )
    assert to_multiset(changes_df) == to_multiset(
        [(2, 0, 1, 0, 1), (3, 1, 2, 1, 3.5), (4, 0, 0, 0, 0)]
    )
    refresh.refresh_payments(RawRows(tables), table, since=utc_datetime(2025))
    assert to_multiset(table.read()) == to_multiset(build_payments())


def test_incremental_model_refresh_matches_full_build(spark, database):
    """Two rows arrive late: a borrower on loan 1 and a co-borrower on loan 3 referenced by loan 2's borrower."""
    late_arrival = {"ingestion_timestamp": utc_datetime(2025)}
    co_borrower = {"co_borrower_id": str(UUID(int=1))}
    loans = [{"loan_id": key} for key in "1124x"]
    tables = raw_tables(
        spark,
        **dict.fromkeys([LOANS, COLLATERAL, DELINQUENCY, PAYMENTS, DOCUMENTS], loans),
        borrowers_data=[
            {"loan_id": "01", **late_arrival},
            {"loan_id": "2", **co_borrower},
            {"loan_id": "4"},
        ],
        co_borrowers_data=[
            {
                "loan_id": "3",
                "relationship_to_borrower": "aunt",
                **co_borrower,
                **late_arrival,
            }
        ],
    )
    with pytest.raises(ValueError, match="full build first"):
        refresh.refresh_models(RawRows(tables), database, since=utc_datetime(2025))
    refresh.refresh_models(RawRows(tables, landed_before=utc_datetime(2025)), database)
    refresh.refresh_models(RawRows(tables), database, since=utc_datetime(2025))

    inputs = models.ModelInputs(RawRows(tables), database)
    for name, model in models.MODELS.items():
        expected_df = expand_rows(model.rows(inputs)).dropna(subset="loan_id")
        assert to_multiset(
            RangePartitionedTable(database, name, "loan_id").read()
        ) == to_multiset(expected_df), name
