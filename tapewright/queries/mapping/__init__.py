"""Queries for the schema inventory, the mapping registry, and the target tables built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size

from tapewright.functions.casts import money_total
from tapewright.functions.names import quoted, get_string_columns
from tapewright.operators.cells import Cells
from tapewright.operators.conform import conform, invalid_values
from tapewright.operators.joins import lookup, count_matches_by_key
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.operators.profiling import column_profile
from tapewright.plans import inventory, registry, targets
from tapewright.plans.coverage import compute_column_coverage
from tapewright.plans.deliveries import read_file_values
from tapewright.plans.inference import infer_targets
from tapewright.plans.ingest import create_missing_tables, ingest
from tapewright.plans.onboarding import onboard_loan_tapes
from tapewright.plans.recipes import (
    LOAN_KEY,
    KeyColumn,
    SourceColumn,
    make_hot_key_detector,
    create_build_spec,
)
from tapewright.plans.registry import FIELD_MAPPINGS, SCHEMA_MAPPINGS
from tapewright.plans.renaming import MappedTables
from tapewright.queries.workspace import EARLIER_RUN, LAST_REFRESH, Workspace, split_at
from tapewright.runtime import run_concurrently, materialize, metadata_table, union_all
from tapewright.schemas import (
    ACCOUNTS,
    AGENTS,
    BORROWERS,
    CO_BORROWERS,
    COLLATERAL,
    FEES,
    LOAN_ID,
    LOANS,
    RAW_TABLES,
    SERVICER_TABLES,
)
from tapewright.sources.database import Database
from tapewright.sources.snapshot import Snapshot

BORROWER_CREDIT = {
    "loan_id": "INT",
    "borrower_id": "UUID",
    "co_borrower_id": "UUID",
    "last_name": "STRING",
    "credit_score": "INT",
    "income": "DECIMAL(18,2)",
    "dob": "DATE",
}
SECURED_ASSETS = {
    "loan_id": "INT",
    "asset_kind": "STRING",
    "asset_value": "DECIMAL(10,2)",
    "asset_ref": "STRING",
    "product": "STRING",
    "principal": "DECIMAL(18,2)",
}
LOAN_TERMS = {
    "loan_id": "INT",
    "product": "STRING",
    "principal": "DECIMAL(18,2)",
    "balance": "DECIMAL(18,2)",
    "annual_rate": "DOUBLE",
    "origination_date": "DATE",
    "maturity_date": "DATE",
    "loan_status": "STRING",
}
BORROWER_PARTNERS = {
    "borrower_id": "UUID",
    "co_borrower_id": "UUID",
    "loan_id": "INT",
    "first_name": "STRING",
    "last_name": "STRING",
    "birth_date": "DATE",
    "annual_income": "DECIMAL(9,2)",
    "credit_score": "INT",
    "relationship_to_borrower": "STRING",
    "product": "STRING",
}
LENDER_TAPE = "north_loan_tape"

# Two of the servicer's targets: name -> (base table, joined table, key, main amount column).
TEXT_KEY_TARGETS = {
    "account_fees": (FEES, ACCOUNTS, "account_no", "fee_amount"),
    "agent_caseloads": (ACCOUNTS, AGENTS, "agent_id", "boarded_balance"),
}


def table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's column definitions for every raw table and defined target."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.database_over("raw", [*RAW_TABLES, FIELD_MAPPINGS])
    cleansed = workspace.database("cleansed")
    targets.create_targets(cleansed, _read_target_definitions(workspace.snapshot))
    return union_all(
        inventory.describe_columns(spark, database.name).select(
            lit(layer).alias("layer"), "*"
        )
        for layer, database in (("raw", raw), ("cleansed", cleansed))
    )


def distinct_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names available for mapping after creating any missing feed tables."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.database_over("raw", [*RAW_TABLES, FIELD_MAPPINGS])
    create_missing_tables(workspace.delivery(), raw)
    return inventory.list_source_columns(spark, raw.name)


def append_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append well-formed mapping requests and return the registry; `is_new` flags added rows."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.database_with("raw", [FIELD_MAPPINGS])
    existing_files_df = _list_data_files(raw[FIELD_MAPPINGS])
    registry.store_requests(raw, workspace.snapshot["mapping_requests"])
    return registry.read_renames(_flag_new_rows(raw[FIELD_MAPPINGS], existing_files_df))


def store_schema_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table-level mappings, with those inferred from the registry added as `is_new` rows."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    raw = workspace.database_with("raw", [SCHEMA_MAPPINGS])
    existing_files_df = _list_data_files(raw[SCHEMA_MAPPINGS])
    inferred_renames = registry.infer_table_renames(
        snapshot[FIELD_MAPPINGS], snapshot.raw_tables(), snapshot["target_columns"]
    )
    registry.store_table_mappings(raw, inferred_renames)
    return _flag_new_rows(raw[SCHEMA_MAPPINGS], existing_files_df)


def read_schema_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table-level mapping entry and whether the registry has the same rename."""
    snapshot = Snapshot(spark, data_dir)
    return registry.unpack_table_mappings(
        snapshot[SCHEMA_MAPPINGS], snapshot[FIELD_MAPPINGS]
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct rename and flag whether its source column exists in any raw table."""
    snapshot = Snapshot(spark, data_dir)
    raw_columns = {
        name for df in snapshot.raw_tables().values() for name in get_string_columns(df)
    }
    is_known = coalesce(col("source_column").isin(*raw_columns), lit(False))
    return registry.classify_renames(snapshot[FIELD_MAPPINGS]).withColumn(
        "source_known", is_known
    )


def resolve_mapping_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source column to its final name, unless its rename chain branches or cycles."""
    return registry.resolve_rename_chains(Snapshot(spark, data_dir)[FIELD_MAPPINGS])


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate raw columns for each target column and count values invalid for its type."""
    snapshot = Snapshot(spark, data_dir)
    return compute_column_coverage(
        spark, _mapped_raw_tables(snapshot), _read_target_definitions(snapshot)
    )


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw table with its mapped column names and report the outcome for each column."""
    workspace = Workspace(spark, data_dir)
    mapped = _mapped_raw_tables(workspace.snapshot)
    renamed_db = workspace.database("renamed")
    run_concurrently(
        spark,
        lambda table: renamed_db.replace(table, mapped.renamed(table)),
        mapped.tables,
    )

    column_mappings_df = metadata_table(
        spark,
        [
            (
                table,
                column,
                mapped.renames.mapped(column),
                column in mapped.suppliers[table].values(),
            )
            for table, columns in mapped.columns.items()
            for column in columns
        ],
        "table_name STRING, column_name STRING, mapped_name STRING, kept BOOLEAN",
    )
    profile_df = column_profile(Cells(spark, renamed_db)).selectExpr(
        "table_name",
        "column_name AS mapped_name",
        "true AS kept",
        "n_rows - n_null AS n_filled",
        "n_distinct",
    )
    report_df = column_mappings_df.join(
        profile_df, ["table_name", "mapped_name", "kept"], "left"
    )
    return report_df.select(*column_mappings_df.columns, "n_filled", "n_distinct")


def conform_to_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw borrowers to a target schema and count the invalid values in each row."""
    borrowers_df = Snapshot(spark, data_dir)[BORROWERS]
    validated_df = borrowers_df.withColumn(
        "n_invalid", size(invalid_values(BORROWER_CREDIT))
    )
    return conform(validated_df, BORROWER_CREDIT, keep=["n_invalid"])


def build_secured_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target table of collateral assets with each loan's product and principal."""
    workspace = Workspace(spark, data_dir)
    raw = {table: workspace.snapshot[table] for table in (COLLATERAL, LOANS)}
    mapped = MappedTables(raw, workspace.snapshot[FIELD_MAPPINGS])
    build_spec = create_build_spec(
        mapped,
        SECURED_ASSETS,
        base=COLLATERAL,
        key=LOAN_KEY,
        pinned={LOAN_ID: SourceColumn(COLLATERAL, LOAN_ID)},
    )
    cleansed = workspace.database("cleansed")
    targets.load_targets(
        {"secured_assets": targets.Target((build_spec,))}, raw, cleansed
    )
    return cleansed["secured_assets"]


def build_mapped_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every defined target and return each column's lineage and profile."""
    workspace = Workspace(spark, data_dir)
    mapped = _mapped_raw_tables(workspace.snapshot)
    target_plans = targets.plan_targets(
        mapped, _read_target_definitions(workspace.snapshot), key=LOAN_KEY
    )
    report_df = _load_and_describe(target_plans, mapped, workspace.database("cleansed"))
    return report_df.select(
        "target_table",
        "target_column",
        "source_table",
        "n_rows",
        "n_null",
        "n_distinct",
    )


def build_targets_inferred_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket, then build every target from all feeds, inferring keys, joins and rules.

    Return one row per target column and base table of that target. Each row holds the inferred
    settings, the stored column's counts, and the number of the target's rows quarantined for an
    invalid key.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.database_with("raw", RAW_TABLES)
    ingest(workspace.delivery(), raw)
    return _infer_and_describe(
        workspace, raw, _read_target_definitions(workspace.snapshot)
    )


def build_servicer_targets_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `build_targets_inferred_joins`, but for the servicer's targets.

    Their keys are strings and UUIDs, and fees join to loans and agents only through accounts.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.snapshot.raw_tables([*SERVICER_TABLES, LOANS])
    definitions = targets.read_definitions(workspace.snapshot["servicer_targets"])
    return _infer_and_describe(workspace, raw, definitions)


def build_target_pinned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target table of borrowers with their loan product and co-borrower relationship.

    The borrowers table also has a relationship column, so the source is pinned to the co-borrowers
    table, which is joined on co-borrower ID rather than loan ID.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.snapshot.raw_tables([BORROWERS, CO_BORROWERS, LOANS])
    mapped = MappedTables(raw, workspace.snapshot[FIELD_MAPPINGS])
    co_borrower_key = KeyColumn("co_borrower_id")
    relationship_column = "relationship_to_borrower"
    pinned = {
        column: LOANS
        for column in BORROWER_PARTNERS.keys() - mapped.suppliers[BORROWERS]
    }
    pinned |= {
        key: SourceColumn(BORROWERS, key) for key in (LOAN_ID, co_borrower_key.column)
    }
    target_plans = targets.plan_targets(
        mapped,
        {"borrower_partners": BORROWER_PARTNERS},
        base=BORROWERS,
        pinned=pinned | {relationship_column: CO_BORROWERS},
        join_keys={CO_BORROWERS: co_borrower_key},
        defaults={relationship_column: ""},
    )
    cleansed = workspace.database("cleansed")
    targets.load_targets(target_plans, raw, cleansed)
    return cleansed["borrower_partners"]


def fill_existing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new raw rows into existing targets, then profile each column.

    The job receives only the two database names. `n_kept` counts the existing rows retained in each
    table, which belong to loans with no new rows.
    """
    workspace = Workspace(spark, data_dir)
    initial_batch, new_batch = split_at(workspace.snapshot.raw_tables(), EARLIER_RUN)
    raw = workspace.database_with("raw", [FIELD_MAPPINGS])
    cleansed = workspace.database("cleansed")
    mapped = MappedTables(initial_batch, raw[FIELD_MAPPINGS])
    initial_plans = targets.plan_targets(
        mapped, _read_target_definitions(workspace.snapshot), key=LOAN_KEY
    )
    targets.load_targets(initial_plans, initial_batch, cleansed)
    run_concurrently(
        spark, lambda table: raw.replace(table, new_batch[table]), new_batch
    )
    # Replacing a table leaves its old files in place, so these still read the pre-update rows.
    tables_before = dict(cleansed)

    target_plans = targets.load_existing_targets(spark, raw.name, cleansed.name)
    hot_key_detector = make_hot_key_detector(raw)

    def count_retained_rows(table: str) -> int:
        if (key := target_plans[table].stored_key) is None:
            return 0
        join_inputs = {
            "_was": tables_before[table],
            "_new": target_plans[table].counted_rows(raw, hot_key_detector),
        }
        return (
            count_matches_by_key(join_inputs, key)
            .filter("_new = 0")
            .agg(F.sum("_was"))
            .first()[0]
            or 0
        )

    retained_counts = dict(
        zip(target_plans, run_concurrently(spark, count_retained_rows, target_plans))
    )
    columns_df = metadata_table(
        spark,
        [
            (table, column, position, type_name, retained_counts[table])
            for table, schema in targets.stored_definitions(cleansed).items()
            for position, (column, type_name) in enumerate(schema.items(), 1)
        ],
        "target_table STRING, target_column STRING, column_no INT, target_type STRING, n_kept LONG",
    )
    report_df = columns_df.join(
        _column_counts(target_plans, cleansed), ["target_table", "target_column"]
    )
    return report_df.select(
        *columns_df.columns[:-1], "n_rows", "n_kept", "n_null", "n_distinct"
    )


def load_text_key_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a string-keyed and a UUID-keyed target, then rebuild only keys affected by new rows.

    Return one row per stored key, with row counts before and after, null count and total amount.
    """
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    cleansed = workspace.database("cleansed")
    raw = snapshot.raw_tables(list(SERVICER_TABLES))
    definitions, target_plans = (
        targets.read_definitions(snapshot["servicer_targets"]),
        {},
    )
    for table, (base_table, joined_table, key, _) in TEXT_KEY_TARGETS.items():
        mapped = MappedTables(
            {base_table: raw[base_table], joined_table: raw[joined_table]},
            snapshot[FIELD_MAPPINGS],
        )
        options = {
            "base": base_table,
            "key": KeyColumn(key),
            "pinned": {key: SourceColumn(base_table, key)},
        }
        target_plans |= targets.plan_targets(
            mapped, {table: definitions[table]}, **options
        )

    def aggregate_by_key(table: str, *agg_exprs: str) -> DataFrame:
        return (
            cleansed[table]
            .groupBy(target_plans[table].stored_key)
            .agg(*map(expr, agg_exprs))
        )

    targets.refresh_targets(target_plans, split_at(raw, LAST_REFRESH)[0], cleansed)
    counts_before = {
        t: materialize(aggregate_by_key(t, "count(*) AS n_before"), "rows-before")
        for t in target_plans
    }
    affected_keys = targets.refresh_targets(
        target_plans, raw, cleansed, since=LAST_REFRESH
    )
    targets.quarantine_invalid_key_rows(target_plans, raw, workspace.database("audit"))

    def summarize_target(table: str) -> DataFrame:
        *_, key, amount_column = TEXT_KEY_TARGETS[table]
        null_count_sql = " + ".join(
            f"count_if({quoted(name)} IS NULL)" for name in cleansed[table].columns
        )
        after_df = aggregate_by_key(
            table,
            "count(*) AS n_after",
            f"{null_count_sql} AS n_null",
            f"{money_total(amount_column)} AS total",
        )
        flags_df = affected_keys[table].withColumn("touched", lit(True))
        return lookup(
            lookup(after_df, counts_before[table], key), flags_df, key
        ).selectExpr(
            f"'{table}' AS target_table",
            f"string({key}) AS key_value",
            "touched IS NOT NULL AS touched",
            "coalesce(n_before, 0) AS rows_before",
            "n_after AS rows_after",
            "n_null",
            "total AS amount_total",
        )

    return union_all(map(summarize_target, target_plans))


def onboard_lender_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan terms table from one lender's tapes, using the latest tape for each loan."""
    workspace = Workspace(spark, data_dir)
    tapes = workspace.dated_delivery().routed_to(LENDER_TAPE)
    table = RangePartitionedTable(workspace.database("cleansed"), "loan_terms", LOAN_ID)
    onboard_loan_tapes(tapes, workspace.snapshot[FIELD_MAPPINGS], LOAN_TERMS, table)
    return table.read()


def _read_target_definitions(snapshot: Snapshot) -> dict[str, dict[str, str]]:
    return targets.read_definitions(snapshot["target_columns"])


def _mapped_raw_tables(snapshot: Snapshot) -> MappedTables:
    return MappedTables(snapshot.raw_tables(), snapshot[FIELD_MAPPINGS])


def _list_data_files(table: DataFrame) -> DataFrame:
    return materialize(
        table.selectExpr("_metadata.file_name AS _file").distinct(), "files"
    )


def _flag_new_rows(table: DataFrame, existing_files_df: DataFrame) -> DataFrame:
    """Flag rows outside the pre-existing data files as `is_new`, since appends write new files."""
    df = table.withColumn("_file", col("_metadata.file_name"))
    flagged_df = lookup(df, existing_files_df.withColumn("is_new", lit(False)), "_file")
    return flagged_df.drop("_file").fillna({"is_new": True})


def _infer_and_describe(
    workspace: Workspace,
    raw: Mapping[str, DataFrame],
    definitions: Mapping[str, dict[str, str]],
) -> DataFrame:
    mapped = MappedTables(raw, workspace.snapshot[FIELD_MAPPINGS])
    target_plans = infer_targets(workspace.spark, mapped, definitions)
    quarantine_counts = targets.quarantine_invalid_key_rows(
        target_plans, mapped.tables, workspace.database("audit")
    )
    schema = "target_table STRING, n_set_aside BIGINT"
    report_df = _load_and_describe(target_plans, mapped, workspace.database("cleansed"))
    return report_df.join(
        metadata_table(workspace.spark, quarantine_counts.items(), schema),
        "target_table",
    )


def _load_and_describe(
    target_plans: Mapping[str, targets.Target], mapped: MappedTables, cleansed: Database
) -> DataFrame:
    targets.load_targets(target_plans, mapped.tables, cleansed)
    profile_df = _column_counts(target_plans, cleansed)
    return targets.build_column_lineage(cleansed.spark, target_plans).join(
        profile_df, ["target_table", "target_column"]
    )


def _column_counts(
    target_plans: Mapping[str, targets.Target], cleansed: Database
) -> DataFrame:
    columns = {
        table: list(target.recipes[0].schema) for table, target in target_plans.items()
    }
    return column_profile(Cells(cleansed.spark, cleansed, columns)).selectExpr(
        "table_name AS target_table",
        "column_name AS target_column",
        "n_rows",
        "n_null",
        "n_distinct",
    )
