"""CLI command handlers.

Each handler takes the warehouse and the parsed options and returns a `CommandResult`. Its
docstring is used as the command's help text.
"""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tapewright.operators import profiling, sketches
from tapewright.operators.cells import Cells
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.plans import (
    audits,
    consistency,
    deliveries,
    ingest,
    inventory,
    onboarding,
    parties,
    portfolio,
    quality,
    registry,
    risk,
    targets,
)
from tapewright.plans.coverage import compute_column_coverage
from tapewright.plans.inference import infer_targets
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.recipes import KeyColumn
from tapewright.plans.refresh import refresh_models
from tapewright.plans.renaming import MappedTables
from tapewright.plans.suggestions import ColumnClassifier
from tapewright.plans.warehouse import Warehouse
from tapewright.runtime import metadata_table
from tapewright.schemas import DELINQUENCY, DOCUMENTS, LOAN_ID, PAYMENTS, RAW_TABLES
from tapewright.sources.bucket import Bucket
from tapewright.sources.csv_files import CsvFiles
from tapewright.sources.database import Database
from tapewright.streaming import delinquency, documents, files, payments
from tapewright.streaming.feeds import read_feed

REPORTS: dict[str, Callable[[RawRows], DataFrame]] = {
    "overview": portfolio.overview,
    "summary": portfolio.summary,
    "activity": portfolio.loan_activity,
    "collections": portfolio.collections,
    "roll-rates": portfolio.roll_rates,
    "vintages": portfolio.vintage_curves,
    "loan-to-value": portfolio.loan_to_value,
    "exposure": portfolio.exposure,
    "status-history": portfolio.status_periods,
    "linked-loans": parties.linked_loans,
    "identities": parties.identities,
    "risk": lambda raw: risk.score_loans(raw).loans,
    "orphans": audits.orphan_keys,
    "fan-out": audits.payment_fanout,
    "reconciliation": audits.reconcile_payments,
    "exceptions": consistency.broken_rules,
    "shared-collateral": consistency.shared_assets,
    "unmatched-reversals": consistency.excess_reversals,
}
PROFILES: dict[str, Callable[[Cells], DataFrame]] = {
    "counts": profiling.column_profile,
    "types": profiling.castability,
    "cardinality": sketches.cardinalities,
    "overlap": sketches.overlaps,
    "frequent": sketches.frequent_values,
}


class CommandResult(NamedTuple):
    """A command's optional report and success flag."""

    report: DataFrame | None = None
    succeeded: bool = True


def check_files(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Validate a bucket's files without loading them; fails if any file is malformed."""
    validation_df = deliveries.validate_files(
        _list_delivery_files(warehouse, options).inspected
    )
    report_df = validation_df.select(
        "object_key", "table_name", "verdict", "defect", "n_records"
    )
    return CommandResult(
        report_df, validation_df.filter("verdict = 'malformed'").isEmpty()
    )


def land(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Append a bucket's files to the raw tables and report rejected files."""
    csv_files = _list_delivery_files(warehouse, options)
    if options.unified:
        return CommandResult(ingest.ingest_unified(csv_files, warehouse.raw).refused)
    return CommandResult(
        ingest.ingest(csv_files, warehouse.raw, by_position=options.by_position).refused
    )


def land_once(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Append only files that have not been loaded yet; fails if ingestion stops at a bad file."""
    result = ingest.ingest_once(
        _list_delivery_files(warehouse, options),
        warehouse.raw,
        warehouse.database(options.audit),
        stop_at_bad_file=options.stop_at_bad_file,
    )
    return CommandResult(result.refused, result.stopped_at is None)


def build(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run a full rebuild of the cleansed models."""
    warehouse.build(options.model, keep_grain=options.keep_grain, strict=options.strict)
    return CommandResult()


def update(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Load the cleansed models using their incremental strategies."""
    warehouse.update(
        options.model,
        full_refresh=options.full_refresh,
        keep_grain=options.keep_grain,
        strict=options.strict,
    )
    return CommandResult()


def refresh(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Refresh all models to match a full build, recomputing only loans affected by new rows."""
    target_db = warehouse.database(options.into)
    refresh_models(
        RawRows(warehouse.raw), target_db, options.since, keep_grain=options.keep_grain
    )
    return CommandResult()


def test(warehouse: Warehouse, _options: Namespace) -> CommandResult:
    """Run the models' data tests; fails if any test fails."""
    test_results = warehouse.test()
    return CommandResult(test_results.to_table(warehouse.spark), test_results.passed)


def run(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Ingest a bucket, then update and test all models; fails if any test fails."""
    result = warehouse.run(
        options.bucket,
        prefix=options.prefix,
        inventory=_read_inventory(warehouse, options),
        keep_grain=options.keep_grain,
        audit=warehouse.database(options.audit) if options.once else None,
    )
    return CommandResult(result.tests.to_table(warehouse.spark), result.tests.passed)


def describe(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """List the tables of a database with their columns and types."""
    return CommandResult(
        inventory.describe_columns(
            warehouse.spark, _resolve_database(warehouse, options).name
        )
    )


def unused_folders(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """List the folders of superseded table versions for a retention job to remove."""
    database = _resolve_database(warehouse, options)
    folders = [
        (table, folder)
        for table in database
        for folder in database.unused_folders(table)
    ]
    return CommandResult(
        metadata_table(warehouse.spark, folders, "table_name STRING, folder STRING")
    )


def columns(warehouse: Warehouse, _options: Namespace) -> CommandResult:
    """List the distinct column names of the raw tables."""
    return CommandResult(
        inventory.list_source_columns(warehouse.spark, warehouse.raw.name)
    )


def add_mappings(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Register column mappings from JSON files, one request per file; fails if any is rejected."""
    json_df = warehouse.spark.read.text(options.requests, wholetext=True)
    requests_df = json_df.selectExpr("_metadata.file_path", "value AS payload")
    rejected_df = registry.store_requests(warehouse.raw, requests_df)
    return CommandResult(rejected_df, rejected_df.isEmpty())


def mappings(warehouse: Warehouse, _options: Namespace) -> CommandResult:
    """List each registered column mapping with its row count and whether it is usable."""
    return CommandResult(
        registry.classify_renames(registry.open_registry(warehouse.raw))
    )


def suggest_mappings(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Suggest a matching raw loan table column for each column in a bucket's files."""
    classifier = ColumnClassifier.train(warehouse.spark, _read_loan_tables(warehouse))
    values_df = deliveries.read_file_values(_list_delivery_files(warehouse, options))
    return CommandResult(
        classifier.suggest(values_df, ["object_key", "column_no", "column_name"])
    )


def coverage(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Report the candidate raw columns for each target column, with invalid value counts."""
    mapped = MappedTables(
        targets.get_feed_tables(warehouse.raw), registry.open_registry(warehouse.raw)
    )
    return CommandResult(
        compute_column_coverage(
            warehouse.spark, mapped, _load_definitions(warehouse, options)
        )
    )


def build_targets(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Load the defined target tables from the raw tables and report column lineage."""
    definitions = _load_definitions(warehouse, options)
    definitions = {table: definitions[table] for table in options.target or definitions}
    renames = registry.open_registry(warehouse.raw)
    mapped = MappedTables(
        targets.get_feed_tables(warehouse.raw), renames, options.strict
    )
    if options.infer:
        target_plans = infer_targets(warehouse.spark, mapped, definitions)
    else:
        target_plans = targets.plan_targets(
            mapped,
            definitions,
            base=options.base,
            key=_parse_key(options.key),
            pinned=dict(options.pin),
            join_keys={table: _parse_key(key) for table, key in options.join_key},
            defaults=dict(options.default),
        )
    if options.since:
        targets.refresh_targets(
            target_plans, mapped.tables, warehouse.cleansed, options.since
        )
    else:
        targets.load_targets(target_plans, mapped.tables, warehouse.cleansed)
    targets.quarantine_invalid_key_rows(
        target_plans, mapped.tables, warehouse.database(options.audit)
    )
    return CommandResult(targets.build_column_lineage(warehouse.spark, target_plans))


def onboard(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Load a lender's files into a table with the target schema, mapping columns by header."""
    result = onboarding.onboard_loan_tapes(
        _list_delivery_files(warehouse, options),
        registry.open_registry(warehouse.raw),
        _load_definitions(warehouse, options)[options.target],
        RangePartitionedTable(
            warehouse.database(options.into), options.target, options.key
        ),
    )
    return CommandResult(result.refused)


def profile(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Profile every string column in the raw tables."""
    return CommandResult(
        PROFILES[options.kind](
            Cells(warehouse.spark, targets.get_feed_tables(warehouse.raw))
        )
    )


def join_keys(warehouse: Warehouse, _options: Namespace) -> CommandResult:
    """Evaluate each column shared by two raw tables as a candidate join key."""
    return CommandResult(
        profiling.find_join_candidates(
            warehouse.spark, targets.get_feed_tables(warehouse.raw)
        )
    )


def quarantine(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Split the raw loan tables into typed and quarantined rows, and list the invalid values."""
    quarantine_db = warehouse.database(options.quarantined)
    quality.quarantine(
        _read_loan_tables(warehouse),
        warehouse.database(options.accepted),
        quarantine_db,
    )
    return CommandResult(quality.summarize_invalid_values(quarantine_db))


def report(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Compute a loan portfolio report or audit from the raw tables."""
    return CommandResult(
        REPORTS[options.name](RawRows(warehouse.raw, options.landed_before))
    )


def stream_files(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Ingest files for one raw table, skipping those already recorded in the checkpoint."""
    bucket = Bucket(warehouse.spark, options.folder)
    file_listing = bucket.list_files(inventory=_read_inventory(warehouse, options))
    files.ingest_new_files(
        bucket, options.table, warehouse.raw, options.checkpoint, file_listing
    )
    return CommandResult()


def stream_payments(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Cleanse new payments from a feed and quarantine those with no matching loan or borrower."""
    feed = read_feed(warehouse.spark, options.folder, PAYMENTS)
    target_db = warehouse.database(options.into)
    payments.cleanse_payments(
        feed, RawRows(warehouse.raw), target_db, options.checkpoint
    )
    return CommandResult()


def stream_monitor(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Update the daily metrics for a payment feed."""
    feed = read_feed(warehouse.spark, options.folder, PAYMENTS)
    payments.monitor_loads(feed, warehouse.database(options.into), options.checkpoint)
    return CommandResult()


def stream_delinquency(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Upsert each loan's latest status from a feed of delinquency reports."""
    feed = read_feed(warehouse.spark, options.folder, DELINQUENCY)
    table = RangePartitionedTable(
        warehouse.database(options.into), delinquency.LATEST_DELINQUENCY, LOAN_ID
    )
    delinquency.upsert_statuses(feed, table, options.checkpoint)
    return CommandResult()


def stream_documents(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Ingest new documents from a feed, dropping duplicates."""
    feed = read_feed(warehouse.spark, options.folder, DOCUMENTS)
    documents.ingest_distinct_documents(
        feed, warehouse.database(options.into), options.checkpoint
    )
    return CommandResult()


def _list_delivery_files(warehouse: Warehouse, options: Namespace) -> CsvFiles:
    bucket = Bucket(warehouse.spark, options.bucket)
    return CsvFiles(
        bucket, bucket.list_files(options.prefix, _read_inventory(warehouse, options))
    )


def _resolve_database(warehouse: Warehouse, options: Namespace) -> Database:
    return warehouse.existing_database(options.database or options.raw)


def _read_inventory(warehouse: Warehouse, options: Namespace) -> DataFrame | None:
    return (
        warehouse.spark.read.parquet(options.inventory) if options.inventory else None
    )


def _parse_key(key_spec: str) -> KeyColumn:
    return KeyColumn(*key_spec.rsplit(":", 1))


def _read_loan_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = {name: warehouse.raw[name] for name in RAW_TABLES if name in warehouse.raw}
    if not tables:
        raise ValueError(f"No loan table has been landed in {warehouse.raw.name} yet")
    return tables


def _load_definitions(
    warehouse: Warehouse, options: Namespace
) -> dict[str, dict[str, str]]:
    if options.definitions:
        return targets.read_definitions(
            warehouse.spark.read.parquet(options.definitions)
        )
    return targets.stored_definitions(warehouse.cleansed)
