"""Reporting queries for the loan portfolio and its borrowers and co-borrowers."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans import parties, portfolio, risk
from tapewright.queries.workspace import Workspace, raw_rows


def loan_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an overview table with one row per loan from all seven raw tables."""
    workspace = Workspace(spark, data_dir)
    overview_df = portfolio.overview(workspace.raw)
    return workspace.database("cleansed").replace("loan_overview", overview_df)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans, balances and balance-weighted rates by current loan type and status."""
    return portfolio.summary(raw_rows(spark, data_dir))


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and reversals on known loans by payment month and loan type."""
    return portfolio.collections(raw_rows(spark, data_dir))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between delinquency buckets."""
    return portfolio.roll_rates(raw_rows(spark, data_dir))


def vintage_delinquency_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the credit quality of quarterly vintages by how fast loans reach 90 days past due."""
    return portfolio.vintage_curves(raw_rows(spark, data_dir))


def loan_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan-to-value for each secured loan, counting each collateral asset once."""
    return portfolio.loan_to_value(raw_rows(spark, data_dir))


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's outstanding balances as a borrower and as a co-borrower."""
    return portfolio.exposure(raw_rows(spark, data_dir))


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each loan's status history as date ranges from successive deliveries."""
    return portfolio.status_periods(raw_rows(spark, data_dir))


def linked_loan_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans into connected components linked by shared parties."""
    return parties.linked_loans(raw_rows(spark, data_dir))


def borrower_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve borrower IDs to identities by linking shared tax IDs and email addresses."""
    return parties.identities(raw_rows(spark, data_dir))


def delinquency_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's risk of becoming 90 days past due."""
    return risk.score_loans(raw_rows(spark, data_dir)).loans
