"""Validate sketch estimates against exact counts, and trained models against held-out data."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tapewright.plans.raw_rows import RawRows
from tapewright.plans.risk import score_loans
from tapewright.queries import profiling
from tapewright.schemas import DELINQUENCY, LOANS, PAYMENTS, RAW_TABLES
from tapewright.sources.snapshot import Snapshot
from tests.brute_force import typed
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import to_multiset, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def snapshot(request, tmp_path_factory):
    if request.param == "sf0.01":
        return data_dir(request.param)
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_snapshot(tmp_path_factory.mktemp(request.param), tables)


def records(snapshot, table):
    return pq.read_table(f"{snapshot}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def value_counts(snapshot):
    tables = {table: records(snapshot, table) for table in RAW_TABLES}
    return {
        (table, column): Counter(row[column] for row in rows)
        for table, rows in tables.items()
        for column in RAW_TABLES[table]
    }


def non_empty_values(counts):
    return counts.keys() - {None, ""}


def test_cardinality_estimates_are_within_five_percent(spark, snapshot, value_counts):
    rows = profiling.approx_column_cardinality(spark, snapshot).collect()
    assert sorted(row[:2] for row in rows) == sorted(value_counts)
    for table, column, n_non_empty, estimate in rows:
        counts = value_counts[table, column]
        assert n_non_empty == sum(counts[value] for value in non_empty_values(counts))
        assert estimate == pytest.approx(len(non_empty_values(counts)), rel=0.05)


def test_jaccard_estimates_are_within_tolerance(spark, snapshot, value_counts):
    value_sets = {
        column: non_empty_values(counts)
        for column, counts in sorted(value_counts.items())
    }
    expected = {
        (*left, *right): len(value_sets[left] & value_sets[right])
        / max(len(value_sets[left] | value_sets[right]), 1)
        for left, right in combinations(value_sets, 2)
        if left[0] != right[0]
    }
    rows = profiling.approx_column_overlap(spark, snapshot).collect()
    assert len(rows) == len(expected)
    assert {row[:4]: row.approx_jaccard for row in rows} == pytest.approx(
        expected, abs=0.05
    )


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, snapshot, value_counts
):
    estimates = {
        row[:3]: row[3]
        for row in profiling.approx_frequent_values(spark, snapshot).collect()
    }
    for column, counts in value_counts.items():
        one_percent = counts.total() / 100
        for value, count in counts.items():
            estimate = estimates.pop((*column, value), None)
            if estimate is None:
                assert value is None or count < 2 * one_percent
            else:
                assert value is not None and count >= one_percent
                assert abs(estimate - count) <= one_percent
    assert not estimates


def test_quantiles_are_observed_amounts_within_rank_error(spark, snapshot):
    amounts_by_month = defaultdict(list)
    for row in records(snapshot, PAYMENTS):
        if (amount := typed(row["payment_amount"], "DECIMAL(18,2)")) is not None:
            amounts_by_month[row["ingestion_timestamp"].date().replace(day=1)].append(
                amount
            )
    rows = profiling.approx_amount_quantiles(spark, snapshot).collect()
    expected = [
        (m, pct, len(amounts_by_month[m]))
        for m in amounts_by_month
        for pct in profiling.AMOUNT_PERCENTS
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for month, pct, n, estimate in rows:
        ranked = enumerate(sorted(amounts_by_month[month]), 1)
        ranks = [rank for rank, amount in ranked if amount == estimate]
        assert any(abs(rank - n * pct / 100) <= 0.005 * n + 1 for rank in ranks)


def test_every_loan_has_expected_label_and_valid_probability(spark, snapshot):
    labels = {}
    for row in records(snapshot, DELINQUENCY):
        loan_id, days_past_due = typed(row["loan_id"], "INT"), typed(
            row["delinquency_status"], "INT"
        )
        if days_past_due is not None:
            labels[loan_id] = labels.get(loan_id, False) or days_past_due >= 90
    loan_ids = {typed(row["loan_id"], "INT") for row in records(snapshot, LOANS)} - {
        None
    }
    rows = score_loans(RawRows(Snapshot(spark, snapshot))).loans.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (loan_id, labels.get(loan_id), loan_id % 5 == 0) for loan_id in loan_ids
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_model_meets_held_out_auc_without_label_leakage(spark):
    tables = Snapshot(spark, data_dir("sf0.01")).raw_tables()
    scores = score_loans(RawRows(tables))
    rows = scores.loans.collect()
    positives = [row.risk for row in rows if row.held_out and row.label is True]
    negatives = [row.risk for row in rows if row.held_out and row.label is False]
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert auc >= 0.65
    assert scores.held_out_auc == pytest.approx(auc, abs=0.01)

    train_delinquency_df = tables[DELINQUENCY].filter(
        "try_cast(loan_id AS INT) % 5 != 0"
    )
    rescored_rows = score_loans(
        RawRows({**tables, DELINQUENCY: train_delinquency_df})
    ).loans.collect()
    assert {r.loan_id: r.risk for r in rescored_rows} == pytest.approx(
        {r.loan_id: r.risk for r in rows}
    )
