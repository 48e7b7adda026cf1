"""Tests for physical plans at cluster scale, where no table is small enough to broadcast."""

import re

import pytest

from tapewright.operators.cells import Cells
from tapewright.operators.joins import expand_rows
from tapewright.operators.profiling import castability
from tapewright.plans import audits, consistency, models, portfolio
from tapewright.plans.raw_rows import RawRows
from tapewright.schemas import LOANS
from tapewright.sources.snapshot import Snapshot
from tests.support import utc_datetime, data_dir, deliver_files


@pytest.fixture
def snapshot(spark):
    return Snapshot(spark, data_dir("sf0.001"))


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_six_table_join_shuffles_payments_twice_and_prunes_other_tables_to_keys(
    snapshot, plan_of
):
    inputs = models.ModelInputs(RawRows(snapshot, landed_before=utc_datetime(2024)))
    plan = plan_of(expand_rows(models.payments(inputs)))
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("Exchange") == 4
    assert (
        plan.count("ReadSchema: struct<loan_id:string,ingestion_timestamp:timestamp>")
        == 5
    )
    assert len(re.findall(r"PushedFilters: .*LessThan\(ingestion_timestamp", plan)) == 6


def test_current_row_prunes_columns_after_last_requested(snapshot, plan_of):
    plan = plan_of(RawRows(snapshot).current(LOANS, "loan_type"))
    assert (
        "struct<loan_id:string,loan_type:string,ingestion_timestamp:timestamp>" in plan
    )
    assert "partial_max" in plan and "Window" not in plan


def test_type_profile_scans_each_table_once_without_shuffling_values(
    spark, snapshot, plan_of
):
    plan = plan_of(castability(Cells(spark, snapshot.raw_tables())))
    assert plan.count("FileScan") == len(snapshot.raw_tables())
    assert not re.search(r"Exchange .*value#", plan)


def test_records_are_not_shuffled_after_file_read(spark, tmp_path, plan_of):
    plan = plan_of(deliver_files(spark, tmp_path, {"t.csv": "a\n1\n"}).scan(["a"]))
    downstream_plan, read_node, _ = plan.partition("MapInArrow")
    assert read_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "report",
    [
        audits.orphan_keys,
        audits.payment_fanout,
        audits.reconcile_payments,
        consistency.broken_rules,
        consistency.excess_reversals,
        consistency.shared_assets,
        portfolio.collections,
        portfolio.exposure,
        portfolio.loan_to_value,
        portfolio.overview,
        portfolio.roll_rates,
        portfolio.status_periods,
        portfolio.summary,
        portfolio.vintage_curves,
    ],
)
def test_report_scans_each_table_once_and_stays_parallel(snapshot, plan_of, report):
    report_df = report(RawRows(snapshot))
    plan = plan_of(report_df)
    assert plan.count("FileScan") == len(report_df.inputFiles())
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Broadcast", plan)
