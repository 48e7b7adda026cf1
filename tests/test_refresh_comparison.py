"""Tests for comparing stored tables with a full rebuild when rows are heavily duplicated."""

import uuid

import pyarrow.parquet as pq
import pytest

from tapewright.operators.joins import COPIES_COLUMN, expand_rows
from tapewright.plans import warehouse as warehouses
from tapewright.plans.models import COLLATERAL_CLEANSED, MODELS
from tapewright.plans.warehouse import Warehouse, model_drift
from tapewright.runtime import metadata_table
from tests.support import utc_datetime, to_multiset, raw_tables


@pytest.mark.parametrize(
    "keep_grain, drift", [(False, (51, 82, 1, 1)), (True, (2, 3, 1, 0))]
)
def test_refresh_writes_expanded_rows_without_reading_them_back(
    spark, tmp_path, monkeypatch, keep_grain, drift
):
    compared_row_counts = []

    def spy_model_drift(spark, before, after):
        compared_row_counts.append(after[COLLATERAL_CLEANSED].count())
        return model_drift(spark, before, after)

    monkeypatch.setattr(warehouses, "model_drift", spy_model_drift)
    late_arrival = {"ingestion_timestamp": utc_datetime(2025)}
    rows_by_table = {
        "loan_master_data": [{"loan_id": "1"}],
        "borrowers_data": [{"loan_id": "1"}] * 50
        + [{"loan_id": "1", **late_arrival}] * 30,
        "co_borrowers_data": [],
        "collateral_details": [
            {"loan_id": "1"},
            {"loan_id": "2"},
            {"loan_id": "3", **late_arrival},
            {},
        ],
    }
    database_names = (f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "cleansed"))
    warehouse = Warehouse(
        spark, *database_names, root=str(tmp_path), models=[MODELS[COLLATERAL_CLEANSED]]
    )
    tables = raw_tables(spark, **rows_by_table)
    for table in rows_by_table:
        warehouse.raw.append(table, tables[table])
    warehouse.update(landed_before=utc_datetime(2025), keep_grain=keep_grain)

    drift_df = warehouse.refresh_and_compare(keep_grain=keep_grain)
    assert to_multiset(drift_df) == to_multiset([(COLLATERAL_CLEANSED, *drift)])
    assert warehouse.cleansed[COLLATERAL_CLEANSED].count() == drift[1]
    assert compared_row_counts == [3]


def test_drift_is_identical_for_counted_and_expanded_rows(spark):
    """Loans 1 and 2 are unchanged, 3 changes a value, 4 swaps copy counts between rows, 5 is deleted and 6 is new."""
    schema = f"loan_id INT, rate DOUBLE, {COPIES_COLUMN} LONG"
    nan = float("nan")
    old_rows = [
        (1, None, 5),
        (2, nan, 2),
        (3, 1.0, 2),
        (4, 1.0, 1),
        (4, 2.0, 2),
        (5, 1.0, 1),
    ]
    new_rows = [
        (1, None, 2),
        (1, None, 3),
        (2, nan, 2),
        (3, 2.0, 2),
        (4, 1.0, 2),
        (4, 2.0, 1),
    ]
    before = {"m": expand_rows(metadata_table(spark, old_rows, schema))}
    counted_df = metadata_table(spark, [*new_rows, (6, 1.0, 9)], schema)
    for after_df in (counted_df, expand_rows(counted_df)):
        assert to_multiset(model_drift(spark, before, {"m": after_df})) == to_multiset(
            [("m", 13, 21, 1, 2)]
        )


def test_duplicate_rows_are_split_into_row_groups_for_parallel_reads(spark, database):
    duplicates_df = spark.range(5_000_000, numPartitions=1).selectExpr("7 AS id")
    (file,) = database.replace("t", duplicates_df).inputFiles()
    footer = pq.read_metadata(file)
    row_group_sizes = [
        footer.row_group(index).num_rows for index in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 5_000_000 and max(row_group_sizes) <= 2**22
