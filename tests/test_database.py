import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tapewright.functions.names import get_string_columns, with_column_names
from tapewright.operators.joins import COPIES_COLUMN
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.runtime import metadata_table
from tapewright.sources.database import Database
from tests.support import SALTING_ONLY, to_multiset, inject_task_failure


def rows(spark, *records):
    return metadata_table(spark, records, "id INT, note STRING")


def reopen_without_catalog(database):
    """Reopen the database location under another name, as in a new session with no metastore."""
    return Database(database.spark, f"{database.name}_again", database.location)


def test_replace_can_read_from_the_table_it_overwrites(spark, database):
    database.replace("t", rows(spark, (1, "a"), (2, "b")))
    previous_df = database["t"]
    database.replace("t", previous_df.filter("id = 2"))
    assert to_multiset(database["t"]) == to_multiset([(2, "b")])
    assert previous_df.count() == 2
    assert database.unused_folders("t") == [f"{database.location}/t/v000001"]


def test_replace_allows_schema_change(spark, database):
    database.replace("t", rows(spark, (1, "a")))
    database.replace("t", database["t"].select("note"))
    assert list(database) == ["t"]
    assert to_multiset(database["t"]) == to_multiset([("a",)])


def test_failed_write_leaves_table_unchanged(spark, database):
    database.replace("t", rows(spark, (1, "a")))
    for write in (database.replace, database.append):
        with pytest.raises(PySparkException):
            write("t", inject_task_failure(rows(spark, (2, "b"))))
    assert (
        to_multiset(database["t"])
        == to_multiset(reopen_without_catalog(database)["t"])
        == to_multiset([(1, "a")])
    )
    assert to_multiset(database.replace("t", rows(spark, (3, "c")))) == to_multiset(
        [(3, "c")]
    )


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, database):
    database.append("t", rows(spark, (1, "a")))
    database.append("t", rows(spark, (1, "a")).select("note", "id"))
    with pytest.raises(ValueError, match="has the columns"):
        database.append("t", rows(spark, (1, "a")).select("id"))
    assert to_multiset(database["t"]) == to_multiset([(1, "a"), (1, "a")])


def test_create_if_absent_is_noop_for_existing_table(spark, database):
    database.create_if_absent("t", StructType.fromDDL("id INT, note STRING"))
    assert database["t"].isEmpty()
    database.append("t", rows(spark, (1, "a")))
    database.create_if_absent("t", StructType.fromDDL("other DATE"))
    assert to_multiset(database["t"]) == to_multiset([(1, "a")])


def test_view_reflects_table_replacement(spark, database):
    database.replace("t", rows(spark, (1, "a"), (None, "b")))
    database.create_view(
        "v", f"SELECT note FROM {database.identifier('t')} WHERE id = 1"
    )
    assert to_multiset(database["v"]) == to_multiset([("a",)])
    database.replace("t", rows(spark, (1, "c")))
    assert to_multiset(database["v"]) == to_multiset([("c",)])


def test_arbitrary_table_and_column_names_round_trip(spark, database):
    tables = ["", "Loans", "loans", "prêts (1)", "x" * 300]
    columns = ["a.b", "A.B", "`${x}, '"]
    for table in tables:
        database.replace(
            table, with_column_names(spark.sql("SELECT 'p', 'q', 'r'"), columns)
        )
    reopened = reopen_without_catalog(database)
    assert sorted(reopened) == tables
    assert get_string_columns(reopened["Loans"]) == columns
    assert to_multiset(reopened[""]) == to_multiset([("p", "q", "r")])


def test_replace_rejects_tables_not_written_by_library(spark, database):
    rows(spark, (1, "a")).write.saveAsTable(database.identifier("theirs"))
    with pytest.raises(ValueError, match="not written by this library"):
        database.replace("theirs", rows(spark))
    assert to_multiset(database["theirs"]) == to_multiset([(1, "a")])


def test_replace_keys_rewrites_only_affected_partitions(spark, database):
    table = RangePartitionedTable(database, "t", "id", keys_per_range=10)
    table.replace_keys(
        rows(spark, (-15, "n"), (1, "a"), (1, "b"), (2, "c"), (11, "d"), (21, "e"))
    )
    table.replace_keys(rows(spark, (1, "x"), (1, "x"), (31, "y")))
    table.replace_keys(rows(spark), keys=rows(spark, (21, None)))

    expected = to_multiset(
        [(-15, "n"), (1, "x"), (1, "x"), (2, "c"), (11, "d"), (31, "y")]
    )
    assert to_multiset(table.read()) == expected
    assert (
        to_multiset(
            RangePartitionedTable(reopen_without_catalog(database), "t", "id").read()
        )
        == expected
    )
    second_version_dir = Path(database.location.removeprefix("file:"), "t", "v000002")
    assert sorted(path.name for path in second_version_dir.glob("key*")) == [
        "key_range=0",
        "key_range=3",
    ]
    assert database.unused_folders("t") == []


def test_failed_replace_keys_leaves_all_partitions_unchanged(spark, database):
    table = RangePartitionedTable(database, "t", "id", keys_per_range=10)
    table.rebuild(rows(spark, (1, "a"), (11, "b")))
    updates_df = rows(spark, (1, "x"), (11, "y"))
    with pytest.raises(PySparkException):
        table.replace_keys(inject_task_failure(updates_df), keys=updates_df)
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (11, "b")])


def test_replace_keys_is_atomic_for_concurrent_readers(spark, database):
    table = RangePartitionedTable(database, "t", "id", keys_per_range=10)
    table.rebuild(rows(spark, (1, "a"), (11, "a"), (12, "a")))
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(table.replace_keys, rows(spark, (1, note), (11, note)))
            for note in "bcd"
        ]
        while not futures[-1].done():
            assert all("t" in database for _ in range(200))
            assert list(
                to_multiset(table.read().filter("id < 12").select("note")).values()
            ) == [2]
    assert to_multiset(table.read()) == to_multiset([(1, "d"), (11, "d"), (12, "a")])


@pytest.mark.parametrize("key", ["int(id DIV 10 * 70)", "'A-' || id DIV 10"])
def test_single_key_update_leaves_most_files_unchanged(spark, database, key):
    initial_df = spark.range(300_000).selectExpr(f"{key} AS k", "id")
    RangePartitionedTable(database, "t", "k").rebuild(initial_df)
    table = RangePartitionedTable(reopen_without_catalog(database), "t", "k")
    table.replace_keys(initial_df.filter("id = 5"))
    row_counts = to_multiset(
        table.read().selectExpr("input_file_name() LIKE '%/v000001/%'")
    )
    assert (
        row_counts.total() == 300_000 - 9
        and row_counts[True,] > 0.85 * row_counts.total()
    )
    assert table.read().columns == ["k", "id"]


def test_skewed_key_is_written_by_multiple_tasks(spark, settings, database):
    settings(SALTING_ONLY)
    table = RangePartitionedTable(database, "t", "k")
    ids_df = spark.range(0, 300_000, 1, 1)
    table.rebuild(ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS k", "id"))
    table.replace_keys(spark.sql(f"SELECT 1L AS k, 1L AS id, 3L AS {COPIES_COLUMN}"))
    rows_per_file = to_multiset(table.read().selectExpr("input_file_name()"))
    assert (
        rows_per_file.total() == 300_002
        and max(rows_per_file.values()) < 0.1 * rows_per_file.total()
    )


def test_persisted_views_are_restored_in_dependency_order(spark, tmp_path):
    database_name = f"test_{uuid.uuid4().hex}"
    database = Database(spark, database_name, str(tmp_path))
    database.replace("t", rows(spark, (1, "a")))
    for view, source in ("z", "t"), ("a", "z"):
        database.create_view(view, f"SELECT * FROM {database.identifier(source)}")
    for object_type, object_name in ("VIEW", "a"), ("VIEW", "z"), ("TABLE", "t"):
        spark.sql(f"DROP {object_type} {database.identifier(object_name)}")
    assert to_multiset(Database(spark, database_name)["a"]) == to_multiset([(1, "a")])
    assert list(map(database.stores, "atz")) == [False, True, False]
