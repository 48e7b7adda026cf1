"""Tests for sharing per-loan raw row counts across the models in a run."""

import uuid
from collections import Counter

from tapewright.operators.joins import (
    StoredCounts,
    count_rows_by_key,
    count_matches_by_key,
    expand_rows,
)
from tapewright.plans.models import MODELS, ModelInputs
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.warehouse import Warehouse
from tapewright.runtime import metadata_table
from tapewright.schemas import LOAN_ID, LOANS, PAYMENTS, RAW_TABLES
from tests.support import to_multiset, raw_tables


def test_update_counts_each_raw_table_once_and_matches_unshared_build(
    spark, tmp_path, monkeypatch
):
    loan_ids = ["11234x", "1123", "1155", "1226x", "1137", "112348x", "1229"]
    rows_by_table = {
        table: [{LOAN_ID: key} for key in keys]
        for table, keys in zip(RAW_TABLES, loan_ids)
    }
    tables = raw_tables(spark, **rows_by_table)
    database_names = (f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "cleansed"))
    warehouse = Warehouse(spark, *database_names, root=str(tmp_path))
    for table, raw_df in tables.items():
        warehouse.raw.append(table, raw_df)
    counted_tables, original_typed = [], RawRows.typed

    def spy_typed(raw, table, *columns):
        if columns == (LOAN_ID,):
            counted_tables.append(table)
        return original_typed(raw, table, *columns)

    monkeypatch.setattr(RawRows, "typed", spy_typed)
    warehouse.update()
    assert Counter(counted_tables) == dict.fromkeys(RAW_TABLES, 1)

    unshared_inputs = ModelInputs(RawRows(tables), warehouse.cleansed)
    for name, model in MODELS.items():
        expected_df = expand_rows(model.rows(unshared_inputs)).dropna(subset=LOAN_ID)
        assert to_multiset(warehouse.cleansed[name]) == to_multiset(expected_df), name


def test_stored_counts_give_same_match_counts_as_source_tables(spark):
    keys_by_table = {"a": [1, 1, 2, None], "b": [2, 3, 3], "c": [1, 4, None]}
    tables = {
        name: metadata_table(spark, zip(keys), "k INT")
        for name, keys in keys_by_table.items()
    }
    shared_counts = count_rows_by_key(tables, "k")
    separate_counts = count_rows_by_key({"b": tables["b"]}, "k")
    for source in (
        StoredCounts(shared_counts, "b"),
        StoredCounts(separate_counts, "b"),
        tables["b"],
    ):
        matches_df = count_matches_by_key(
            {"x": source, "y": StoredCounts(shared_counts, "a")}, "k"
        )
        assert matches_df.columns == ["k", "x", "y"]
        assert to_multiset(matches_df) == to_multiset([(1, 0, 2), (2, 1, 1), (3, 2, 0)])


def test_shared_counts_detect_hot_loan_ids_including_null(spark):
    payments = [{LOAN_ID: "7"}] * 6000 + [{}] * 5000 + [{LOAN_ID: "8"}] * 10
    raw = RawRows(raw_tables(spark, payment_history=payments), share_counts=True)
    assert (raw.hot_loans(PAYMENTS), raw.hot_loans(LOANS)) == ([7, None], [])
