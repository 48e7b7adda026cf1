"""Tests for the command-line interface. All input files are synthetic."""

import json
import uuid
from decimal import Decimal

import pytest

from tapewright.cli import main
from tapewright.plans.targets import create_targets
from tapewright.plans.warehouse import Warehouse
from tapewright.runtime import metadata_table
from tapewright.schemas import (
    BORROWERS,
    DELINQUENCY,
    DOCUMENTS,
    LOANS,
    PAYMENTS,
    RAW_TABLES,
)
from tests.support import utc_datetime, to_multiset, raw_tables, write_files


@pytest.fixture
def warehouse(spark, tmp_path):
    database_names = (f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "cleansed"))
    return Warehouse(spark, *database_names, root=str(tmp_path))


@pytest.fixture
def tapewright(warehouse, tmp_path):
    """Return a function that runs a CLI command on the warehouse and returns its exit code."""
    database_options = [
        "--raw",
        warehouse.raw.name,
        "--cleansed",
        warehouse.cleansed.name,
    ]
    return lambda *args: main(
        ["--root", str(tmp_path), *database_options, *map(str, args)]
    )


@pytest.fixture
def report_of(spark, tapewright, tmp_path):
    """Return a function that runs a CLI command, asserts success and returns its report."""

    def run(*args):
        report_dir = str(tmp_path / uuid.uuid4().hex)
        assert tapewright("--report", report_dir, *args) == 0
        return spark.read.parquet(report_dir)

    return run


@pytest.fixture
def one_loan(tmp_path):
    """Create a bucket with one row for loan 7 in every raw table except `co_borrowers_data`."""
    files = {
        f"{table}.csv": ",".join(columns) + "\n" + ",".join("7" * len(columns))
        for table, columns in RAW_TABLES.items()
        if table != "co_borrowers_data"
    }
    return write_files(tmp_path / "bucket", files)


def test_land_once_skips_files_ingested_by_run_once(tapewright, database, one_loan):
    audit_options = ["--audit", f"audit_{uuid.uuid4().hex}"]
    assert tapewright("run", "--once", one_loan, *audit_options) == 0
    assert tapewright("land-once", one_loan, *audit_options) == 0
    assert tapewright("refresh", "--keep-grain", "--into", database.name) == 0
    assert database["payments_cleansed"].count() == 1


def test_checks_pass_on_initial_run_and_fail_after_duplicate_load(
    tapewright, warehouse, one_loan
):
    assert tapewright("check-files", one_loan) == 0
    assert tapewright("run", one_loan) == 0
    assert to_multiset(warehouse.cleansed["payments_cleansed"]) == to_multiset(
        [(7, None, 7)]
    )

    assert tapewright("land", one_loan, "--prefix", "pay") == 0
    assert tapewright("update", "--model", "payments_cleansed") == 0
    assert tapewright("test") == 1
    assert warehouse.cleansed["payments_cleansed"].count() == 2


def test_added_mappings_populate_target_table(
    tapewright, report_of, warehouse, database, tmp_path
):
    files = {"fees.csv": "loan_id,Sum\n07,1.239\n", "z": "a,b\n1"}
    bucket = write_files(tmp_path / "bucket", files)
    assert (
        tapewright("land-once", bucket, "--stop-at-bad-file", "--audit", database.name)
        == 1
    )
    request = json.dumps({"mappings": [{"source": "Sum", "target": "fee"}]}, indent=2)
    assert (
        tapewright(
            "add-mappings", write_files(tmp_path / "requests", {"1.json": request})
        )
        == 0
    )

    create_targets(
        warehouse.cleansed, {"loan_fees": {"loan_id": "INT", "fee": "DECIMAL(9,2)"}}
    )
    lineage_df = report_of("build-targets", "--audit", database.name)
    lineage_df = lineage_df.select("target_column", "source_column")
    assert to_multiset(warehouse.cleansed["loan_fees"]) == to_multiset(
        [(7, Decimal("1.23"))]
    )
    assert to_multiset(lineage_df) == to_multiset(
        [("loan_id", "loan_id"), ("fee", "Sum")]
    )
    assert to_multiset(report_of("coverage").select(lineage_df.columns)) == to_multiset(
        lineage_df
    )

    rejected_df = report_of("onboard", bucket, "loan_fees", "--into", database.name)
    assert to_multiset(rejected_df) == to_multiset([("z", "ragged_record")])
    assert to_multiset(database["loan_fees"].drop("key_range")) == to_multiset(
        [(7, Decimal("1.23"), "fees.csv")]
    )


def test_build_targets_applies_key_pin_and_default_options(
    spark, report_of, warehouse, database
):
    def append_raw_rows(table, columns, year, *rows):
        schema = (
            "".join(f"{name} STRING, " for name in columns)
            + "ingestion_timestamp TIMESTAMP"
        )
        warehouse.raw.append(
            table,
            metadata_table(spark, [(*r, utc_datetime(year)) for r in rows], schema),
        )

    append_raw_rows(
        "fees",
        ["acct", "desk", "team"],
        2023,
        ("07", "01", "x"),
        ("7", "2", "x"),
        ("", "", ""),
    )
    append_raw_rows("desks", ["desk", "team"], 2023, ("1", "north"))
    create_targets(warehouse.cleansed, {"t": {"acct": "STRING", "team": "STRING"}})
    options = ["--base", "fees", "--key", "acct", "--join-key", "desks=desk:INT"]
    options += [
        "--pin",
        "team=desks",
        "--default",
        "team=none",
        "--audit",
        database.name,
    ]
    report_of("build-targets", *options)
    assert to_multiset(warehouse.cleansed["t"]) == to_multiset(
        [("07", "north"), ("7", "none")]
    )
    assert database["t_set_aside"].count() == 1

    append_raw_rows("desks", ["desk", "team"], 2024, ("2", "south"))
    for _ in range(2):
        report_of("build-targets", *options, "--since", "2024-01-01")
        assert to_multiset(warehouse.cleansed["t"]) == to_multiset(
            [("07", "north"), ("7", "south")]
        )


@pytest.mark.parametrize("command", ["describe", "columns", "mappings"])
def test_listing_commands_print_stored_metadata(
    spark, tapewright, warehouse, capsys, command
):
    warehouse.raw.append("t", spark.sql("SELECT 'x' AS some_name"))
    mappings_sql = (
        "SELECT '1' AS id, 'some_name' AS source_column, 'other' AS target_column"
    )
    warehouse.raw.append("field_mappings", spark.sql(mappings_sql))
    assert tapewright(command) == 0
    assert "some_name" in capsys.readouterr().out


def test_raw_tables_are_profiled_and_quarantined(
    spark, report_of, warehouse, new_database
):
    tables = raw_tables(
        spark, payment_history=[{"loan_id": "7", "payment_amount": "$5"}]
    )
    for table in (PAYMENTS, DELINQUENCY):
        warehouse.raw.append(table, tables[table])
    int_columns_df = report_of("profile", "types").filter(
        "type_name = 'INT' AND n_valid > 0"
    )
    assert to_multiset(int_columns_df.select("column_name")) == to_multiset(
        [("loan_id",)]
    )
    assert to_multiset(
        report_of("join-keys").select("column_name", "n_shared")
    ) == to_multiset([("loan_id", 0)])

    quarantine_options = ["--quarantined", new_database().name]
    violations_df = report_of(
        "quarantine", "--accepted", new_database().name, *quarantine_options
    )
    assert to_multiset(violations_df.select("raw_value")) == to_multiset([("$5",)])
    with pytest.raises(ValueError, match="raw inputs"):
        report_of("quarantine", "--accepted", warehouse.raw.name, *quarantine_options)


def test_landed_before_filters_report_by_ingestion_time(spark, report_of, warehouse):
    loans = [
        {"loan_id": "1"},
        {"loan_id": "2", "ingestion_timestamp": utc_datetime(2024)},
    ]
    warehouse.raw.append(LOANS, raw_tables(spark, loan_master_data=loans)[LOANS])
    assert report_of("report", "summary").first().n_loans == 2
    assert (
        report_of("report", "summary", "--landed-before", "2024-01-01").first().n_loans
        == 1
    )


def test_only_replaced_versions_are_listed_as_unused(spark, report_of, database):
    for _ in range(2):
        database.replace("t", spark.range(1))
    database.create_view("v", f"SELECT * FROM {database.identifier('t')}")
    unused_df = report_of("unused-folders", database.name)
    assert to_multiset(unused_df) == to_multiset(
        [("t", f"{database.location}/t/v000001")]
    )
    with pytest.raises(ValueError, match="no database"):
        report_of("unused-folders", "misspelt")


def test_mapping_suggestions_use_streamed_files(tapewright, report_of, tmp_path):
    files = {
        "payment_history.csv": "loan_id,payment_date,payment_amount\n7,2024-01-05,1.50\n",
        "new.csv": "When\n2024-02-06\n",
    }
    bucket = write_files(tmp_path / "bucket", files)
    assert (
        tapewright("stream-files", bucket, PAYMENTS, "--checkpoint", tmp_path / "saved")
        == 0
    )
    suggestion = report_of("suggest-mappings", bucket, "--prefix", "new").first()
    assert (suggestion.column_name, suggestion.suggested_column) == (
        "When",
        "payment_date",
    )


@pytest.mark.parametrize(
    ("command", "feed", "result"),
    [
        ("stream-payments", PAYMENTS, "accepted_payments"),
        ("stream-monitor", PAYMENTS, "daily_payment_loads"),
        ("stream-delinquency", DELINQUENCY, "latest_delinquency"),
        ("stream-documents", DOCUMENTS, "distinct_documents"),
    ],
)
def test_stream_commands_write_output_table(
    spark, tapewright, warehouse, database, tmp_path, command, feed, result
):
    row = {
        "loan_id": "7",
        "delinquency_status": "30",
        "last_reported_date": "2024-01-31",
    }
    tables = raw_tables(spark, **dict.fromkeys(RAW_TABLES, [row]))
    for table in (LOANS, BORROWERS):
        warehouse.raw.append(table, tables[table])
    tables[feed].write.parquet(str(tmp_path / "feed"))
    options = ["--checkpoint", tmp_path / "saved", "--into", database.name]
    assert tapewright(command, tmp_path / "feed", *options) == 0
    assert database[result].count() == 1
