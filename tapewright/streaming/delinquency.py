"""Maintain the latest delinquency status of each loan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from tapewright.operators.conform import conform
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.schemas import DELINQUENCY, LOAD_TIME, LOAN_ID, RAW_TABLES
from tapewright.streaming.feeds import drain

LATEST_DELINQUENCY = "latest_delinquency"


def upsert_statuses(
    stream_df: DataFrame, table: RangePartitionedTable, checkpoint: str
) -> None:
    """Upsert each micro-batch into a table with one row per loan, dropping reports with nulls.

    The stored report is ranked together with the incoming ones, so neither a late report for an
    earlier date nor a replayed batch changes the table.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if table.exists():
            table.rewrite(
                batch_df,
                lambda existing_df: _latest_reports(existing_df.unionByName(batch_df)),
            )
        else:
            table.rebuild(_latest_reports(batch_df))

    drain(
        conform(stream_df, RAW_TABLES[DELINQUENCY], keep=[LOAD_TIME]).dropna(),
        checkpoint,
        upsert_batch,
    )


def _latest_reports(reports: DataFrame) -> DataFrame:
    """Return each loan's latest report by report date, then load time, then worst status."""
    precedence = struct("last_reported_date", LOAD_TIME, "delinquency_status")
    latest_df = reports.groupBy(LOAN_ID).agg(inline(array(F.max(precedence))))
    return latest_df.select(reports.columns)
