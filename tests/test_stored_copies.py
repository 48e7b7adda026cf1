"""Tests for tables whose duplicate rows compress well on disk but use a lot of task memory."""

from collections import Counter

from pyspark.sql.functions import input_file_name

from tapewright.operators import keyed_table
from tapewright.operators.joins import COPIES_COLUMN, counted_lookup
from tapewright.operators.keyed_table import RangePartitionedTable
from tapewright.runtime import metadata_table


def test_replace_keys_collapses_duplicates_before_join_and_preserves_values(
    spark, database, monkeypatch
):
    join_input_counts = []

    def spy_counted_lookup(df, *args):
        join_input_counts.append(df.count())
        return counted_lookup(df, *args)

    monkeypatch.setattr(keyed_table, "counted_lookup", spy_counted_lookup)
    unchanged_rows = [
        (1, 0.0, 900),
        (1, -0.0, 700),
        (1, float("nan"), 2),
        (1, None, 3),
        (None, 1.5, 4),
    ]
    schema = f"id INT, rate DOUBLE, {COPIES_COLUMN} LONG"
    table = RangePartitionedTable(database, "t", "id", 10)
    table.rebuild(metadata_table(spark, [*unchanged_rows, (2, 2.5, 800)], schema))
    table.replace_keys(metadata_table(spark, [(2, 3.5, 5)], schema))

    stored_counts = Counter((key, repr(rate)) for key, rate in table.read().collect())
    assert stored_counts == {
        (key, repr(rate)): n for key, rate, n in [*unchanged_rows, (2, 3.5, 5)]
    }
    assert join_input_counts == [6]


def test_large_table_uses_more_write_tasks_than_cores(spark, database, monkeypatch):
    monkeypatch.setattr(keyed_table, "task_count", lambda _: 1)
    table = RangePartitionedTable(database, "t", "id", keys_per_range=10_000)
    table.rebuild(spark.range(3000).selectExpr("id", f"1000L AS {COPIES_COLUMN}"))
    rows_per_file = [
        n for _, n in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 3_000_000 and max(rows_per_file) < 1_200_000
