"""Profiling queries for raw columns: castability, join key candidates and frequent values."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.functions.times import utc_month
from tapewright.operators import profiling, sketches
from tapewright.operators.cells import Cells
from tapewright.operators.conform import align_keys
from tapewright.queries.workspace import Workspace, raw_rows
from tapewright.runtime import run_concurrently
from tapewright.schemas import LOAD_TIME, PAYMENTS
from tapewright.sources.snapshot import Snapshot

JOIN_KEYS = {"loan_id": "INT", "co_borrower_id": "UUID"}
AMOUNT_PERCENTS = (1, 25, 50, 75, 99)


def castability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw column's values that can be cast to each type, and flag whether all can."""
    profile_df = profiling.castability(_raw_cells(spark, data_dir))
    return profile_df.selectExpr("*", "n_invalid = 0 AS castable")


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile value overlap and duplication for each column name shared by two raw tables."""
    return profiling.find_join_candidates(spark, Snapshot(spark, data_dir).raw_tables())


def align_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables with typed join keys and report on keys merged or lost by casting."""
    workspace = Workspace(spark, data_dir)
    raw = workspace.snapshot.raw_tables()
    aligned_db = workspace.database("aligned")
    run_concurrently(
        spark,
        lambda item: aligned_db.replace(*item),
        align_keys(raw, JOIN_KEYS).items(),
    )
    return profiling.profile_key_alignment(spark, raw, JOIN_KEYS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish keys from categorical columns."""
    return sketches.cardinalities(_raw_cells(spark, data_dir))


def approx_column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value overlap between pairs of columns from different raw tables."""
    return sketches.overlaps(_raw_cells(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in each raw column, such as hot loan IDs and placeholders."""
    return sketches.frequent_values(_raw_cells(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per load month to reveal changes in units."""
    amounts_df = raw_rows(spark, data_dir).typed(PAYMENTS, "payment_amount", LOAD_TIME)
    load_month = utc_month(LOAD_TIME).alias("load_month")
    return sketches.amount_quantiles(
        amounts_df, load_month, "payment_amount", AMOUNT_PERCENTS
    )


def _raw_cells(spark: SparkSession, data_dir: str) -> Cells:
    return Cells(spark, Snapshot(spark, data_dir).raw_tables())
