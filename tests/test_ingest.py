"""All file contents in these tests are synthetic, and some are intentionally malformed."""

import pytest

from tapewright.functions.names import get_string_columns
from tapewright.plans import ingest as landing
from tapewright.plans.ingest import (
    LEDGER_TABLE,
    UNIFIED_TABLE,
    ingest,
    ingest_once,
    ingest_unified,
)
from tapewright.runtime import metadata_table
from tapewright.sources.database import Database
from tests.support import utc_datetime, to_multiset, deliver_files

FILES = {
    "a.1.csv": "x,y\n1,2\n1,2\n",
    "a.2.csv": 'y,x\r\n"4",\r\n',
    "a.3.csv": "x,z\n5,6\n",
    "a.4.csv": "x,y\n7,8\n9\n",
    "b.csv": "only\n",
    "c.csv": "n\n1\n",
}


def test_appends_by_column_name_and_reports_rejected_files(spark, tmp_path, database):
    report = ingest(
        deliver_files(spark, tmp_path, FILES), database, load_time=utc_datetime(2025)
    )
    assert list(database) == ["a", "b", "c"]
    assert to_multiset(database["a"]) == to_multiset(
        [("1", "2", utc_datetime(2025))] * 2 + [("", "4", utc_datetime(2025))]
    )
    assert database["b"].columns == ["only", "ingestion_timestamp"]
    expected_rejections = [
        ("a.3.csv", "a", "other_columns"),
        ("a.4.csv", "a", "ragged_record"),
    ]
    assert to_multiset(report.refused) == to_multiset(expected_rejections)


def test_ingest_by_position_ignores_later_headers(spark, tmp_path, database):
    report = ingest(deliver_files(spark, tmp_path, FILES), database, by_position=True)
    assert to_multiset(database["a"].select("x", "y")) == to_multiset(
        [("1", "2")] * 2 + [("4", ""), ("5", "6")]
    )
    assert to_multiset(report.refused.select("object_key")) == to_multiset(
        [("a.4.csv",)]
    )
    assert to_multiset(
        database["a"].selectExpr("unix_micros(ingestion_timestamp) % 1000000")
    ) == {(0,): 4}


def test_rerun_appends_again_and_preserves_table_schema(spark, tmp_path, database):
    ingest(
        deliver_files(spark, tmp_path, {"c.5.csv": "n\n1\n"}),
        database,
        load_time=utc_datetime(2024),
    )
    ingest(
        deliver_files(spark, tmp_path, {"c.0.csv": "m\n2\n"}),
        database,
        load_time=utc_datetime(2025),
    )
    assert to_multiset(database["c"]) == to_multiset(
        [("1", utc_datetime(2024)), ("1", utc_datetime(2025))]
    )


def test_ingest_stops_at_first_bad_file_and_resumes(
    spark, tmp_path, database, new_database
):
    delivery = deliver_files(spark, tmp_path, FILES)
    audit_db = new_database()
    assert (
        ingest_once(delivery, database, audit_db, stop_at_bad_file=True).stopped_at
        == "a.3.csv"
    )
    assert list(database) == ["a"]

    for _ in range(2):
        report = ingest_once(delivery, database, audit_db)
        assert to_multiset(report.refused.select("object_key")) == to_multiset(
            [("a.3.csv",), ("a.4.csv",)]
        )
        assert [database[table].count() for table in "abc"] == [3, 0, 1]
    expected_ledger = [
        ("a.1.csv", 1, 2),
        ("a.2.csv", 1, 1),
        ("b.csv", 2, 0),
        ("c.csv", 2, 1),
    ]
    assert to_multiset(audit_db[LEDGER_TABLE].drop("table_name")) == to_multiset(
        expected_ledger
    )


def test_retry_after_failure_between_tables_creates_no_duplicates(
    spark, tmp_path, new_database
):
    tables_to_fail = ["c"]

    def fail_once(table, _folder):
        if table in tables_to_fail:
            raise InterruptedError(tables_to_fail.pop())

    database = new_database(before_publish=fail_once)
    audit_db = new_database()
    delivery = deliver_files(spark, tmp_path, FILES)
    with pytest.raises(InterruptedError):
        ingest_once(delivery, database, audit_db)
    assert database["a"].count() == 3 and audit_db[LEDGER_TABLE].isEmpty()

    ingest_once(delivery, database, audit_db)
    assert [database[table].count() for table in "abc"] == [3, 0, 1]
    assert to_multiset(audit_db[LEDGER_TABLE].filter("n_rows > 0")) == to_multiset(
        landing.count_rows_by_origin(database)
    )


def test_unified_table_distinguishes_missing_columns_from_empty_fields(
    spark, tmp_path, database
):
    files = {"one": "b,a\n1,\n", "two": "B\n2\n", "none": "c\n", "bad": "d\n1,2\n"}
    ingest_unified(
        deliver_files(spark, tmp_path, files), database, load_time=utc_datetime(2025)
    )
    assert get_string_columns(database[UNIFIED_TABLE]) == ["B", "a", "b", "c"]
    expected = [
        (None, "", "1", None, utc_datetime(2025)),
        ("2", None, None, None, utc_datetime(2025)),
    ]
    assert to_multiset(database[UNIFIED_TABLE]) == to_multiset(expected)

    report = ingest_unified(
        deliver_files(spark, tmp_path, {"new": "a,e\n1,2\n"}), database
    )
    assert database[UNIFIED_TABLE].count() == 4
    assert to_multiset(report.refused.select("reason")) == to_multiset(
        [("other_columns",), ("ragged_record",)]
    )


def test_empty_bucket_creates_no_tables(spark, tmp_path, database):
    assert ingest(deliver_files(spark, tmp_path, {}), database).files.isEmpty()
    assert list(database) == []


def test_retry_after_partial_append_stores_records_exactly_once(
    spark, tmp_path, new_database
):
    database = new_database()
    audit_db = new_database()
    partial_append_sql = "SELECT '1' n, now() ingestion_timestamp, struct('t.1' object_key, 1 run_no) origin"
    database.append("t", spark.sql(partial_append_sql))
    delivery = deliver_files(spark, tmp_path, {"t.1": "n\n1\n2\n3\n", "t.2": "n\n4\n"})
    ingest_once(delivery, database, audit_db)
    assert to_multiset(database["t"].select("n")) == to_multiset("1234")
    assert to_multiset(audit_db[LEDGER_TABLE]) == to_multiset(
        [("t.1", 2, "t", 3), ("t.2", 2, "t", 1)]
    )


def test_unpublished_rows_are_not_visible(spark, tmp_path, new_database):
    database = new_database()
    audit_db = new_database()
    ingest_once(deliver_files(spark, tmp_path, {"t.1": "Run\n1\n"}), database, audit_db)

    def fail_before_publish(_table, _folder):
        raise InterruptedError

    delivery = deliver_files(spark, tmp_path, {"t.2": "Run\n2\n3\n"})
    with pytest.raises(InterruptedError):
        ingest_once(
            delivery,
            Database(spark, database.name, before_publish=fail_before_publish),
            audit_db,
        )
    assert to_multiset(database["t"].select("Run")) == to_multiset("1")
    ingest_once(delivery, database, audit_db)
    assert to_multiset(database["t"].select("Run")) == to_multiset("123")


def test_lists_files_recursively_unless_inventory_is_provided(spark, tmp_path):
    keys = ["top", "a/1", "a/b/_2", "a/b/c/.3", "ab/d/4", "z/5"]
    bucket = deliver_files(
        spark, tmp_path, dict.fromkeys(keys, "n\n") | {"a/empty": ""}
    ).bucket
    assert to_multiset(bucket.list_files().select("object_key")) == to_multiset(
        zip(keys)
    )
    assert to_multiset(bucket.list_files("a/b").select("object_key")) == to_multiset(
        zip(keys[2:4])
    )

    inventory_rows = [
        ("a/1", 9, utc_datetime(2024)),
        ("a/1", 2, utc_datetime(2025)),
        ("a/empty", 0, None),
        ("z/5", 2, None),
    ]
    schema = "object_key STRING, n_bytes INT, last_modified TIMESTAMP"
    inventory_df = metadata_table(spark, inventory_rows, schema)
    assert to_multiset(bucket.list_files("a", inventory_df)) == to_multiset(
        [("a/1", 2, utc_datetime(2025), "a_1")]
    )
