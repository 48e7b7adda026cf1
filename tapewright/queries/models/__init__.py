"""Queries that run full builds of the cleansed models and test them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tapewright.operators.profiling import count_table_rows
from tapewright.plans import models, portfolio
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.warehouse import model_summary
from tapewright.queries.workspace import EARLIER_RUN, Workspace, split_at
from tapewright.runtime import run_concurrently, materialize, metadata_table, union_all
from tapewright.schemas import LOANS, RAW_TABLES


def borrowers_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borrowers model: typed rows with the relationship of each matching co-borrower."""
    return _build_model(spark, data_dir, models.BORROWERS_CLEANSED)


def collateral_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collateral model, including the duplicates produced by its chained joins."""
    return _build_model(spark, data_dir, models.COLLATERAL_CLEANSED)


def delinquency_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delinquency model: typed reports on known loans, one row per join match."""
    return _build_model(spark, data_dir, models.DELINQUENCY_CLEANSED)


def documents_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the documents model: all documents, one row per join match, each with a loan UUID."""
    return _build_model(spark, data_dir, models.DOCUMENTS_CLEANSED)


def loan_master_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan master model and return its distinct rows with occurrence counts."""
    return count_duplicates(_build_model(spark, data_dir, models.LOAN_MASTER_CLEANSED))


def payments_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments model: typed payments on known loans, one row per join match."""
    return _build_model(spark, data_dir, models.PAYMENTS_CLEANSED)


def payments_keep_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments model with one row per payment, so totals are not inflated."""
    return _build_model(spark, data_dir, models.PAYMENTS_CLEANSED, keep_grain=True)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models in one run, and summarize each stored table."""
    return _build_and_summarize(spark, data_dir, keep_grain=False)


def build_all_models_keep_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `build_all_models`, but without the redundant rows caused by join fan-out."""
    return _build_and_summarize(spark, data_dir, keep_grain=True)


def test_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models and return the result of each declared data test."""
    warehouse = Workspace(spark, data_dir).warehouse()
    warehouse.build()
    results_df = warehouse.test().to_table(spark)
    return results_df.selectExpr(
        "table_name AS model", "test_name", "n_failures", "passed"
    )


def bucket_to_tested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the bucket's new files in an existing warehouse and report each model's growth."""
    workspace = Workspace(spark, data_dir)
    workspace.database_with("raw", RAW_TABLES)
    warehouse = workspace.warehouse(attached=())
    warehouse.update()
    row_counts = count_table_rows(warehouse.cleansed)
    before_df = metadata_table(
        spark, row_counts.items(), "model STRING, rows_before BIGINT"
    )

    warehouse.run(workspace.bucket().location)
    return before_df.join(model_summary(spark, warehouse.cleansed), "model").selectExpr(
        "model", "rows_before", "n_rows AS rows_after", "n_loans", "n_repeated_loans"
    )


def loan_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of all dated loan events: terms, payments and delinquency reports."""
    workspace = Workspace(spark, data_dir)
    activity_df = portfolio.loan_activity(workspace.raw)
    return workspace.database("cleansed").replace("loan_activity", activity_df)


def active_loans_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a view of active loans after rebuilding its underlying table."""
    workspace = Workspace(spark, data_dir)
    cleansed = workspace.database("cleansed")
    cleansed.replace(
        "typed_loans", RawRows(workspace.snapshot, EARLIER_RUN).typed(LOANS)
    )
    view_sql = f"SELECT * FROM {cleansed.identifier('typed_loans')} WHERE loan_status = 'active'"
    cleansed.create_view("active_loans", view_sql)
    cleansed.replace("typed_loans", workspace.raw.typed(LOANS))
    return cleansed["active_loans"]


def run_view_and_table_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize three views and three tables after a run, another raw load, and a second run."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(attached=(), models=models.with_views())
    initial_batch, new_batch = split_at(workspace.snapshot.raw_tables(), EARLIER_RUN)
    is_view = col("model").isin(
        [name for name, model in warehouse.models.items() if model.view]
    )

    def append_to_raw(tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            spark, lambda table: warehouse.raw.append(table, tables[table]), tables
        )

    def summarize_stage(stage: str) -> DataFrame:
        materialization = when(is_view, "view").otherwise("table").alias("kind")
        summary_df = model_summary(spark, warehouse.cleansed).select(
            lit(stage).alias("stage"),
            "model",
            materialization,
            "n_rows",
            "n_loans",
            "n_null_keys",
        )
        return materialize(summary_df, stage)

    append_to_raw(initial_batch)
    warehouse.update()
    after_build_df = summarize_stage("built")
    append_to_raw(new_batch)
    after_load_df = summarize_stage("landed")
    warehouse.update()
    return union_all([after_build_df, after_load_df, summarize_stage("updated")])


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def _build_model(
    spark: SparkSession, data_dir: str, model: str, keep_grain: bool = False
) -> DataFrame:
    warehouse = Workspace(spark, data_dir).warehouse()
    warehouse.build([model], keep_grain=keep_grain)
    return warehouse.cleansed[model]


def _build_and_summarize(
    spark: SparkSession, data_dir: str, keep_grain: bool
) -> DataFrame:
    warehouse = Workspace(spark, data_dir).warehouse()
    warehouse.build(keep_grain=keep_grain)
    return model_summary(spark, warehouse.cleansed).drop("n_repeated_loans")
