"""Data quality checks for raw tables: invalid values, nulls, rejected loads and duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit, when, xxhash64

from tapewright.functions import casts
from tapewright.functions.names import quoted, get_string_columns
from tapewright.operators.conform import (
    conform,
    conform_valid_rows,
    has_invalid_value,
    invalid_values,
)
from tapewright.operators.joins import lookup
from tapewright.operators.profiling import count_table_rows
from tapewright.operators.skew import SALT_COLUMN, estimate_hot_keys, salt_join_inputs
from tapewright.runtime import run_concurrently, union_all
from tapewright.schemas import BORROWERS, LOAD_TIME, RAW_TABLES
from tapewright.sources.database import Database

# Typed columns where lenders use an empty string to mean null.
NULLABLE_COLUMNS = {BORROWERS: ("co_borrower_id",)}


def quarantine(
    raw_tables: Mapping[str, DataFrame], accepted_db: Database, quarantine_db: Database
) -> None:
    """Cast and store each raw table's valid rows, and quarantine rows with invalid values.

    Quarantined rows keep their raw values, with validation errors listed in `offences`. The job
    fails if the accepted and quarantined row counts do not reconcile with the input.
    """

    def split_table(table: str) -> None:
        raw_df = raw_tables[table]
        schema = RAW_TABLES[table]
        nullable_columns = NULLABLE_COLUMNS.get(table, ())
        valid_df = accepted_db.replace(
            table, conform_valid_rows(raw_df, schema, nullable_columns, [LOAD_TIME])
        )
        flagged_df = raw_df.withColumn(
            "offences", invalid_values(schema, nullable_columns)
        )
        invalid_df = quarantine_db.replace(
            table, flagged_df.filter(has_invalid_value(schema, nullable_columns))
        )
        counts = count_table_rows(
            {"raw": raw_df, "accepted": valid_df, "quarantined": invalid_df}
        )
        if counts["accepted"] + counts["quarantined"] != counts["raw"]:
            raise RuntimeError(f"The rows of {table} don't add up: {counts}")

    run_concurrently(accepted_db.spark, split_table, raw_tables)


def summarize_invalid_values(quarantined_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct invalid value by table and column, with `n_rows` and `first_seen`."""
    violations_df = union_all(
        df.select(lit(table).alias("table_name"), inline("offences"), LOAD_TIME)
        for table, df in quarantined_tables.items()
    )
    return violations_df.groupBy("table_name", "column_name", "raw_value").agg(
        count("*").alias("n_rows"), F.min(LOAD_TIME).alias("first_seen")
    )


def check_not_null(
    raw_tables: Mapping[str, DataFrame], failures_db: Database
) -> DataFrame:
    """Test every column of the typed raw tables for nulls, and return one row per test.

    Each table's failing rows are stored once, with their raw values and `null_columns`.
    `n_raw_null` counts the failures that were null before casting; the rest are failed casts.
    """

    def check_table(table: str) -> DataFrame:
        schema = RAW_TABLES[table]
        validity_checks = {
            column: casts.is_valid(column, type_name)
            for column, type_name in schema.items()
        }
        null_columns_sql = ", ".join(
            f"IF({check}, NULL, '{column}')"
            for column, check in validity_checks.items()
        )
        incomplete_df = raw_tables[table].filter(
            f"NOT ({' AND '.join(validity_checks.values())})"
        )
        flagged_df = incomplete_df.selectExpr(
            "*", f"array_compact(array({null_columns_sql})) AS null_columns"
        )
        failures_df = failures_db.replace(table, flagged_df)
        counts_sql = ", ".join(
            f"'{column}', count_if(array_contains(null_columns, '{column}')), "
            f"count(null_columns) - count({column})"
            for column in schema
        )
        # Union in one marker per raw row, without data columns, to get the total row count.
        combined_df = union_all(
            [failures_df, raw_tables[table].selectExpr("true AS is_raw")]
        )
        return combined_df.selectExpr(
            f"'{table}' AS table_name",
            "count(is_raw) AS n_rows",
            f"stack({len(schema)}, {counts_sql}) AS (column_name, n_failures, n_raw_null)",
        )

    results_df = union_all(run_concurrently(failures_db.spark, check_table, raw_tables))
    metric_exprs = ["n_rows", "n_failures", "n_raw_null", "n_failures = 0 AS passed"]
    return results_df.selectExpr("table_name", "column_name", *metric_exprs)


def validate_and_store_loads(
    raw_df: DataFrame, table: str, database: Database
) -> DataFrame:
    """Cast and store only the loads of a raw table in which every value is valid.

    The validation results are stored as `<table>_loads` and returned. Each load has `n_rows`,
    `n_bad_rows`, `accepted` and, if rejected, an `offending_column` with its `offending_value`.
    """
    schema = RAW_TABLES[table]
    first_violation = when(has_invalid_value(schema), invalid_values(schema)[0]).alias(
        "offence"
    )
    results_df = (
        raw_df.groupBy(LOAD_TIME, first_violation)
        .count()
        .groupBy(LOAD_TIME)
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(offence IS NULL, 0, count)) AS n_bad_rows"),
            expr("count(offence) = 0 AS accepted"),
            expr("min(offence).column_name AS offending_column"),
            expr("min(offence).raw_value AS offending_value"),
        )
    )
    loads_df = database.replace(f"{table}_loads", results_df)
    hot_load_times = estimate_hot_keys(raw_df, LOAD_TIME)
    accepted_df = lookup(
        raw_df, loads_df.filter("accepted"), LOAD_TIME, "left_semi", hot_load_times
    )
    database.replace(table, conform(accepted_df, schema, keep=[LOAD_TIME]))
    return loads_df


def deduplicate_across_loads(raw_df: DataFrame) -> DataFrame:
    """Remove raw rows that exactly duplicate a row from an earlier load.

    Duplicates within the earliest load are all kept, as they may be legitimate. Only rows found in
    multiple loads are joined back, which is a small set unless an entire bucket was reloaded.
    """
    columns = [quoted(column) for column in raw_df.columns if column != LOAD_TIME]
    row_hash = xxhash64(*columns)
    duplicates_df = (
        raw_df.groupBy(columns)
        .agg(
            F.min(LOAD_TIME).alias("_first_load"), F.max(LOAD_TIME).alias("_last_load")
        )
        .filter("_first_load < _last_load")
        .withColumn("_digest", row_hash)
    )
    # The hash is only used to detect and salt hot keys. The join compares the full row values.
    hashed_df = raw_df.withColumn("_digest", row_hash)
    hashed_df, duplicates_df = salt_join_inputs(
        hashed_df, duplicates_df, "_digest", estimate_hot_keys(hashed_df, "_digest")
    )
    is_same_row = " AND ".join(
        f"landed.{name} <=> repeated.{name}" for name in [*columns, SALT_COLUMN]
    )
    is_later_duplicate = expr(f"{is_same_row} AND {LOAD_TIME} > _first_load")
    deduplicated_df = hashed_df.alias("landed").join(
        duplicates_df.alias("repeated"), is_later_duplicate, "left_anti"
    )
    return deduplicated_df.drop("_digest", SALT_COLUMN)


def deduplicate_raw_tables(
    raw_tables: Mapping[str, DataFrame], target_db: Database
) -> DataFrame:
    """Write each table to `target_db` after `deduplicate_across_loads`, and return row counts."""

    def deduplicate_table(table: str) -> DataFrame:
        deduplicated_df = target_db.replace(
            table, deduplicate_across_loads(raw_tables[table])
        )
        distinct_df = deduplicated_df.groupBy(
            *map(quoted, get_string_columns(deduplicated_df))
        ).agg(count("*").alias("_kept"))
        combined_df = union_all(
            [distinct_df.select("_kept"), raw_tables[table].selectExpr("true AS _raw")]
        )
        return combined_df.select(
            lit(table).alias("table_name"),
            expr("count(_raw) AS n_rows"),
            expr("count(_raw) - coalesce(sum(_kept), 0) AS n_removed"),
            expr("coalesce(sum(_kept), 0) AS n_kept"),
            expr("count(_kept) AS n_distinct"),
        )

    return union_all(run_concurrently(target_db.spark, deduplicate_table, raw_tables))
