"""Loan portfolio reports. Each aggregates its inputs to one row per loan before joining them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    struct,
    trunc,
    when,
)

from tapewright.functions.casts import money_total, trim_whitespace
from tapewright.operators.joins import lookup
from tapewright.plans.raw_rows import RawRows
from tapewright.runtime import union_all
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    COLLATERAL,
    DELINQUENCY,
    DOCUMENTS,
    LOAD_TIME,
    LOAN_ID,
    LOANS,
    PAYMENTS,
)

SERIOUS_DAYS_PAST_DUE = 90


def label(column: str) -> Column:
    """Trim and lowercase a categorical column, replacing null or blank values with `unknown`."""
    return expr(
        f"coalesce(nullif(lower({trim_whitespace(column)}), ''), 'unknown') AS {column}"
    )


def loan_activity(raw: RawRows) -> DataFrame:
    """Union loan terms, payments and delinquency reports into one table of dated events."""
    terms_df = raw.typed(LOANS).selectExpr(
        LOAN_ID,
        "'terms' AS activity",
        "origination_date AS activity_date",
        "loan_amount AS amount",
    )
    payments_df = raw.typed(PAYMENTS).selectExpr(
        LOAN_ID,
        "'payment' AS activity",
        "payment_date AS activity_date",
        "payment_amount AS amount",
    )
    reports_df = raw.typed(DELINQUENCY).selectExpr(
        LOAN_ID,
        "'report' AS activity",
        "last_reported_date AS activity_date",
        "delinquency_status AS days_past_due",
    )
    return union_all([terms_df, payments_df, reports_df]).dropna(subset=[LOAN_ID])


def overview(raw: RawRows) -> DataFrame:
    """Return one row per loan in the master, with current terms and the other tables' metrics."""

    def aggregate_by_loan(table: str, *agg_exprs: str) -> DataFrame:
        return raw.typed(table).groupBy(LOAN_ID).agg(*map(expr, agg_exprs))

    per_loan_dfs = [
        raw.current(LOANS, "loan_status", "loan_amount", "remaining_balance"),
        raw.current(BORROWERS, "borrower_id", "credit_score"),
        aggregate_by_loan(
            CO_BORROWERS, "count(DISTINCT co_borrower_id) AS n_co_borrowers"
        ),
        aggregate_by_loan(COLLATERAL, "count(*) AS n_collateral"),
        aggregate_by_loan(DOCUMENTS, "count(*) AS n_documents"),
        aggregate_by_loan(
            PAYMENTS,
            "count(*) AS n_payments",
            f"{money_total('payment_amount')} AS paid_total",
            "max(payment_date) AS last_payment_date",
        ),
        aggregate_by_loan(
            DELINQUENCY, "max(delinquency_status) AS worst_days_past_due"
        ),
    ]
    loans_df = reduce(
        lambda left, right: left.join(right, LOAN_ID, "left"), per_loan_dfs
    )
    count_columns = [column for column in loans_df.columns if column.startswith("n_")]
    return loans_df.fillna(0, [*count_columns, "paid_total"])


def summary(raw: RawRows) -> DataFrame:
    """Return current loan counts, totals and the balance-weighted rate by loan type and status."""
    weight_filter = "FILTER (WHERE remaining_balance > 0 AND abs(interest_rate) < double('Infinity'))"
    weighted_rate_sum = f"sum(interest_rate * remaining_balance) {weight_filter}"
    return (
        raw.current(LOANS)
        .groupBy(label("loan_type"), label("loan_status"))
        .agg(
            expr("count(*) AS n_loans"),
            expr(f"{money_total('loan_amount')} AS amount_total"),
            expr(f"{money_total('remaining_balance')} AS balance_total"),
            expr(
                f"{weighted_rate_sum} / double(sum(remaining_balance) {weight_filter}) AS weighted_rate"
            ),
        )
    )


def collections(raw: RawRows) -> DataFrame:
    """Return collected and reversed payment totals by payment month and current loan type."""
    monthly_payments_df = (
        raw.typed(PAYMENTS)
        .groupBy(LOAN_ID, trunc("payment_date", "month").alias("payment_month"))
        .agg(
            expr("count(payment_amount) AS n_payments"),
            expr("sum(greatest(payment_amount, 0)) AS collected"),
            expr("sum(least(payment_amount, 0)) AS reversed"),
        )
        .filter("payment_month IS NOT NULL AND n_payments > 0")
    )
    borrower_loan_ids = raw.typed(BORROWERS, LOAN_ID).distinct()
    loans_df = raw.current(LOANS, "loan_type").join(
        borrower_loan_ids, LOAN_ID, "left_semi"
    )
    return (
        lookup(
            monthly_payments_df,
            loans_df.select(LOAN_ID, label("loan_type")),
            LOAN_ID,
            "inner",
        )
        .groupBy("payment_month", "loan_type")
        .agg(
            expr("sum(n_payments) AS n_payments"),
            expr("count(*) AS n_loans"),
            expr(f"{money_total('collected')} AS collected"),
            expr(f"{money_total('reversed')} AS reversed"),
        )
    )


def roll_rates(raw: RawRows) -> DataFrame:
    """Compute month-over-month transition counts and rates between delinquency statuses.

    A month's status comes from the latest correction of its last report. Only transitions between
    consecutive months are counted.
    """
    reports_df = raw.typed(
        DELINQUENCY, LOAN_ID, "delinquency_status", "last_reported_date", LOAD_TIME
    )
    last_report_expr = (
        f"max(struct(last_reported_date, {LOAD_TIME}, delinquency_status))"
    )
    monthly_status_df = (
        reports_df.dropna()
        .groupBy(LOAN_ID, trunc("last_reported_date", "month").alias("from_month"))
        .agg(expr(f"{last_report_expr}.delinquency_status AS from_status"))
    )
    # Each window partition has one row per calendar month, regardless of the loan's report count.
    loan_window = Window.partitionBy(LOAN_ID).orderBy("from_month")
    transitions_df = (
        monthly_status_df.withColumn(
            "following", lead(struct("from_month", "from_status")).over(loan_window)
        )
        .filter("following.from_month = add_months(from_month, 1)")
        .groupBy(
            "from_month", "from_status", col("following.from_status").alias("to_status")
        )
        .agg(count("*").alias("n_loans"))
    )
    from_status_total = F.sum("n_loans").over(
        Window.partitionBy("from_month", "from_status")
    )
    return transitions_df.withColumn("share", col("n_loans") / from_status_total)


def vintage_curves(raw: RawRows) -> DataFrame:
    """Compute the cumulative serious delinquency rate by origination quarter and loan age.

    The age, `months_on_book`, counts calendar months until a loan's first serious delinquency. Each
    curve has a row for every age from 0 to the highest age at which any of its loans has a report.
    """
    is_serious = col("delinquency_status") >= SERIOUS_DAYS_PAST_DUE
    by_loan = raw.typed(DELINQUENCY).groupBy(LOAN_ID)
    reports_df = by_loan.agg(
        F.min(when(is_serious, col("last_reported_date"))).alias("first_serious"),
        F.max("last_reported_date").alias("last_report"),
    )

    def get_months_on_book(date_column: str) -> Column:
        months = months_between(
            trunc(date_column, "month"), trunc("origination_date", "month")
        )
        return when(months < 0, 0).otherwise(months).cast("int")

    age_counts_df = (
        raw.current(LOANS, "origination_date")
        .filter("origination_date IS NOT NULL")
        .join(reports_df, LOAN_ID, "left")
        .groupBy(
            trunc("origination_date", "quarter").alias("vintage"),
            coalesce(get_months_on_book("first_serious"), lit(-1)).alias("age"),
        )
        .agg(
            count("*").alias("n"),
            F.max(get_months_on_book("last_report")).alias("observed"),
        )
    )
    # Each vintage has one row per age, plus age -1 for loans that were never seriously delinquent.
    vintages_df = age_counts_df.groupBy("vintage").agg(
        expr("map_from_entries(collect_list(struct(age, n))) AS by_age"),
        expr("sum(n) AS n_loans"),
        expr("explode(sequence(0, coalesce(max(observed), 0))) AS months_on_book"),
    )
    curves_df = vintages_df.withColumn(
        "n_new", expr("coalesce(by_age[months_on_book], 0)")
    )
    running_total = F.sum("n_new").over(
        Window.partitionBy("vintage").orderBy("months_on_book")
    )
    return curves_df.select(
        "vintage", "months_on_book", "n_new", running_total.alias("n_so_far"), "n_loans"
    ).withColumn("share", col("n_so_far") / col("n_loans"))


def loan_to_value(raw: RawRows) -> DataFrame:
    """Compute each secured loan's current LTV from its distinct assets' latest positive values."""
    assets_df = (
        raw.typed(
            COLLATERAL, LOAN_ID, "vin_or_property_id", "collateral_value", LOAD_TIME
        )
        .filter("collateral_value > 0")
        .groupBy(LOAN_ID, "vin_or_property_id")
        .agg(
            expr(
                f"max(struct({LOAD_TIME}, collateral_value)).collateral_value AS value"
            )
        )
    )
    collateral_totals_df = assets_df.groupBy(LOAN_ID).agg(
        count("*").alias("n_assets"),
        expr(f"{money_total('value')} AS collateral_total"),
    )
    ratio = expr("double(remaining_balance) / double(collateral_total)")
    return (
        raw.current(LOANS, "remaining_balance")
        .join(collateral_totals_df, LOAN_ID)
        .withColumn("ltv", ratio)
    )


def loan_parties(raw: RawRows) -> DataFrame:
    """Return `person_id`, `loan_id` and `is_borrower` for every borrower and co-borrower row."""
    borrowers_df = raw.typed(BORROWERS, "borrower_id", LOAN_ID).selectExpr("*", "true")
    co_borrowers_df = raw.typed(CO_BORROWERS, "co_borrower_id", LOAN_ID).selectExpr(
        "*", "false"
    )
    return borrowers_df.union(co_borrowers_df).toDF("person_id", LOAN_ID, "is_borrower")


def exposure(raw: RawRows) -> DataFrame:
    """Return each person's outstanding balance as a borrower and, on other loans, a co-borrower."""
    roles_df = (
        loan_parties(raw)
        .groupBy("person_id", LOAN_ID)
        .agg(expr("max(is_borrower) AS own"))
    )
    return (
        lookup(
            roles_df.dropna(), raw.current(LOANS, "remaining_balance"), LOAN_ID, "inner"
        )
        .groupBy("person_id")
        .agg(
            expr("count_if(own) AS n_own_loans"),
            expr("count_if(NOT own) AS n_co_loans"),
            expr(f"{money_total('IF(own, remaining_balance, NULL)')} AS own_balance"),
            expr(f"{money_total('IF(own, NULL, remaining_balance)')} AS co_balance"),
        )
    )


def status_periods(raw: RawRows) -> DataFrame:
    """Build an SCD Type 2 history of loan status, with numbered periods bounded by load time."""
    statuses_df = (
        raw.typed(LOANS, LOAN_ID, "loan_status", LOAD_TIME)
        .groupBy(LOAN_ID, col(LOAD_TIME).alias("valid_from"))
        .agg(expr(f"max(lower({trim_whitespace('loan_status')})) AS loan_status"))
        .filter(f"{LOAN_ID} IS NOT NULL AND loan_status != ''")
    )
    # Each window partition has one row per load, regardless of the loan's raw row count.
    loan_window = Window.partitionBy(LOAN_ID).orderBy("valid_from")
    return (
        statuses_df.withColumn("previous", lag("loan_status").over(loan_window))
        .filter("previous IS DISTINCT FROM loan_status")
        .select(
            LOAN_ID,
            row_number().over(loan_window).alias("period_no"),
            "loan_status",
            "valid_from",
            lead("valid_from").over(loan_window).alias("valid_to"),
        )
    )
