"""Cleanse and monitor the payment stream. Rows are never dropped for arriving late."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tapewright.functions.casts import money_total
from tapewright.functions.times import utc_day
from tapewright.operators.conform import conform
from tapewright.plans.audits import KEPT, classify_loan_outcomes, with_outcome
from tapewright.plans.raw_rows import RawRows
from tapewright.runtime import run_concurrently, materialize
from tapewright.schemas import LOAD_TIME, PAYMENTS, RAW_TABLES
from tapewright.sources.database import Database
from tapewright.streaming.feeds import append_idempotent, drain

ACCEPTED_PAYMENTS = "accepted_payments"
REJECTED_PAYMENTS = "rejected_payments"
DAILY_PAYMENT_LOADS = "daily_payment_loads"

LATE_AFTER_DAYS = 30


def cleanse_payments(
    stream_df: DataFrame, raw: RawRows, database: Database, checkpoint: str
) -> None:
    """Append typed payments that match a loan and a borrower, and quarantine the rest.

    Rejected rows are stored with their raw values and a `reason` column.
    """

    @cache
    def get_loan_outcomes() -> DataFrame:
        """Worked out for a run's first batch, and shared by both tables and all later batches."""
        return materialize(classify_loan_outcomes(raw), "loan-outcomes")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = with_outcome(
            _cast_keeping_raw_text(batch_df), get_loan_outcomes()
        )
        is_accepted = col("outcome") == KEPT
        accepted_df = classified_df.filter(is_accepted).drop("text", "outcome")
        rejected_df = classified_df.filter(~is_accepted).selectExpr(
            "text.*", LOAD_TIME, "outcome AS reason"
        )
        outputs = [(ACCEPTED_PAYMENTS, accepted_df), (REJECTED_PAYMENTS, rejected_df)]
        run_concurrently(
            database.spark,
            lambda output: append_idempotent(database, *output, batch_id),
            outputs,
        )

    drain(stream_df, checkpoint, write_batch)


def monitor_loads(stream_df: DataFrame, database: Database, checkpoint: str) -> None:
    """Maintain total, invalid and late row counts and the total amount for each UTC load day."""
    is_invalid = " OR ".join(
        f"(text.{column} IS NOT NULL AND {column} IS NULL)"
        for column in RAW_TABLES[PAYMENTS]
    )
    daily_metrics_df = (
        _cast_keeping_raw_text(stream_df)
        .withColumn("load_day", utc_day(LOAD_TIME))
        .groupBy("load_day")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count_if({is_invalid}) AS n_invalid"),
            expr(
                f"count_if(datediff(load_day, payment_date) > {LATE_AFTER_DAYS}) AS n_late"
            ),
            expr(f"{money_total('payment_amount')} AS amount_total"),
        )
    )

    def publish_metrics(metrics_df: DataFrame, _batch_id: int) -> None:
        database.replace(DAILY_PAYMENT_LOADS, metrics_df)

    # The state is only one row per day, so publish it in full after each batch.
    drain(daily_metrics_df, checkpoint, publish_metrics, output_mode="complete")


def _cast_keeping_raw_text(payments: DataFrame) -> DataFrame:
    with_text_df = payments.withColumn("text", struct(*RAW_TABLES[PAYMENTS]))
    return conform(with_text_df, RAW_TABLES[PAYMENTS], keep=[LOAD_TIME, "text"])
