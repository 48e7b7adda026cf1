from tapewright.queries.incremental import payments_incremental
from tapewright.runtime import run_concurrently
from tests.support import utc_datetime, to_multiset, raw_tables


def test_replaced_loans_are_flagged_without_sorting_duplicate_rows(
    spark, settings, tmp_path, capsys
):
    tables = raw_tables(
        spark,
        payment_history=[{"loan_id": key, "payment_amount": "1"} for key in "12"],
        loan_master_data=[{"loan_id": key} for key in "1112"],
        borrowers_data=[
            {"loan_id": "1"},
            {"loan_id": "2", "ingestion_timestamp": utc_datetime(2025)},
        ],
    )
    run_concurrently(
        spark,
        lambda name: tables[name].write.save(f"{tmp_path}/{name}.parquet"),
        tables,
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    flagged_df = payments_incremental(spark, str(tmp_path))
    flagged_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert to_multiset(flagged_df) == {(1, None, 1, True): 3, (2, None, 1, False): 1}
