import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.plans.raw_rows import RawRows
from tapewright.schemas import DELINQUENCY, DOCUMENTS, LOAD_TIME, PAYMENTS, RAW_TABLES
from tapewright.sources.bucket import Bucket
from tapewright.streaming import delinquency, documents, feeds, files, payments
from tests.support import utc_datetime, to_multiset, raw_tables, write_files


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a table's feed and returns the feed as a stream."""

    def append_to_feed(table, *rows):
        feed_dir = str(tmp_path / "feed")
        raw_tables(spark, **{table: rows})[table].write.mode("append").parquet(feed_dir)
        return feeds.read_feed(spark, feed_dir, table)

    return append_to_feed


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def replayed(monkeypatch):
    """Return a function that fails a job between its write and checkpoint, then reruns it."""

    def run_with_failure(stream, checkpoint, write_batch, **options):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        feeds.drain(stream, checkpoint, write_then_fail, **options)

    def run_with_replay(module, job):
        with monkeypatch.context() as patch:
            patch.setattr(module, "drain", run_with_failure)
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                job()
        job()

    return run_with_replay


def test_ingests_each_file_once_regardless_of_age(
    spark, tmp_path, database, checkpoint, replayed
):
    def trigger(new_files):
        bucket = Bucket(spark, write_files(tmp_path / "the bucket", new_files))
        for key in new_files:
            os.utime(tmp_path / "the bucket" / key, (0, 0) if "old" in key else None)
        files.ingest_new_files(bucket, PAYMENTS, database, checkpoint)

    trigger({})
    assert database[PAYMENTS].isEmpty()
    csv_text = "payment_amount,payment_date,loan_id\n1,,7\n"
    special_char_key = "Payment History.%41 [1] 10:30.csv"
    trigger(
        {
            special_char_key: csv_text,
            "other.csv": csv_text,
            "payment_history.x": "a\n1\n",
        }
    )
    replayed(files, lambda: trigger({"payment/history.old": csv_text}))
    trigger({})
    expected = [
        (key, "7", "", "1") for key in (special_char_key, "payment/history.old")
    ]
    assert to_multiset(
        database[PAYMENTS].drop("ingestion_timestamp", "batch_id")
    ) == to_multiset(expected)


def test_ingests_files_with_hidden_names_once(
    spark, tmp_path, database, checkpoint, replayed
):
    keys = ["payment_history.2025/_part1.csv", "payment_history.2025/.p.csv"]
    keys.append("payment_history.csv._COPYING_")

    def trigger(new_keys):
        new_files = dict.fromkeys(
            new_keys, "loan_id,payment_date,payment_amount\n7,,1\n"
        )
        bucket = Bucket(spark, write_files(tmp_path / "bucket", new_files))
        files.ingest_new_files(bucket, PAYMENTS, database, checkpoint)

    trigger(keys[:1])
    replayed(files, lambda: trigger(keys[1:]))
    trigger([])
    assert to_multiset(database[PAYMENTS].select("object_key")) == to_multiset(
        zip(keys)
    )
    source_logs = (
        path.read_text() for path in Path(checkpoint, "sources", "0").glob("[0-9]*")
    )
    assert "payment_history" not in "".join(source_logs)


def test_batch_replay_does_not_duplicate_payments(
    spark, arrive, database, checkpoint, replayed
):
    loans = [{"loan_id": "1"}, {"loan_id": "1"}, {"loan_id": "2"}]
    raw = RawRows(raw_tables(spark, loan_master_data=loans, borrowers_data=loans[:2]))
    payments.cleanse_payments(
        arrive(PAYMENTS, {"loan_id": "01"}), raw, database, checkpoint
    )
    stream_df = arrive(PAYMENTS, *({"loan_id": key} for key in "123x"))
    replayed(
        payments,
        lambda: payments.cleanse_payments(stream_df, raw, database, checkpoint),
    )

    assert to_multiset(
        database[payments.ACCEPTED_PAYMENTS].select("loan_id")
    ) == to_multiset([(1,), (1,)])
    rejected_df = database[payments.REJECTED_PAYMENTS].select("loan_id", "reason")
    assert to_multiset(rejected_df) == to_multiset(
        [("2", "no_borrower"), ("3", "no_loan"), ("x", "bad_key")]
    )
    with pytest.raises(StreamingQueryException, match="later batches"):
        payments.cleanse_payments(
            stream_df, raw, database, f"{checkpoint}-of-another-stream"
        )


def test_daily_metrics_are_updated_after_each_batch(
    arrive, database, checkpoint, replayed
):
    stream_df = arrive(PAYMENTS, {"payment_date": "2022-12-02", "payment_amount": "2"})
    payments.monitor_loads(stream_df, database, checkpoint)
    assert to_multiset(database[payments.DAILY_PAYMENT_LOADS]) == to_multiset(
        [(date(2023, 1, 1), 1, 0, 0, 2)]
    )
    stream_df = arrive(
        PAYMENTS, {"loan_id": "", "payment_date": "2022-12-01", "payment_amount": "3"}
    )
    replayed(payments, lambda: payments.monitor_loads(stream_df, database, checkpoint))
    assert to_multiset(database[payments.DAILY_PAYMENT_LOADS]) == to_multiset(
        [(date(2023, 1, 1), 2, 1, 1, 5)]
    )


def test_upsert_applies_corrections_and_ignores_late_data(
    arrive, database, checkpoint, replayed
):
    def make_report(loan_id, status, report_day, load_year):
        values = loan_id, status, f"2023-01-{report_day}", utc_datetime(load_year)
        return dict(zip([*RAW_TABLES[DELINQUENCY], LOAD_TIME], values))

    table = RangePartitionedTable(database, "latest", "loan_id", keys_per_range=2)
    stream_df = arrive(
        DELINQUENCY, *(make_report(loan_id, "60", 20, 2023) for loan_id in "125")
    )
    delinquency.upsert_statuses(stream_df, table, checkpoint)
    late_report = make_report("1", "90", 10, 2024)
    correction = make_report("2", "0", 20, 2024)
    stream_df = arrive(
        DELINQUENCY, late_report, correction, make_report("5", "", 30, 2024)
    )
    replayed(
        delinquency, lambda: delinquency.upsert_statuses(stream_df, table, checkpoint)
    )
    statuses_df = table.read().select("loan_id", "delinquency_status")
    assert to_multiset(statuses_df) == to_multiset([(1, 60), (2, 0), (5, 60)])


def test_deduplicates_documents_across_restarts(arrive, database, checkpoint, replayed):
    document = {"loan_id": "7", "document_type": "deed"}
    documents.ingest_distinct_documents(
        arrive(DOCUMENTS, document, document), database, checkpoint
    )
    stream_df = arrive(
        DOCUMENTS, {**document, "loan_id": "007"}, {**document, "document_link": ""}, {}
    )
    replayed(
        documents,
        lambda: documents.ingest_distinct_documents(stream_df, database, checkpoint),
    )
    expected = [(7, "deed", None, 0), (7, "deed", "", 1)]
    assert to_multiset(database[documents.DISTINCT_DOCUMENTS]) == to_multiset(expected)
