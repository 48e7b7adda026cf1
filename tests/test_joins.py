import random

import pytest

from tapewright.operators import joins
from tapewright.operators.joins import COPIES_COLUMN, expand_rows
from tapewright.operators.skew import estimate_hot_keys
from tapewright.plans.quality import deduplicate_across_loads
from tapewright.runtime import metadata_table, task_count
from tests.support import SMALL_CLUSTER, to_multiset, largest_task_share


@pytest.fixture(scope="module")
def tables(spark):
    """Return four DataFrames with duplicate, null and unmatched join keys."""
    rng = random.Random(2)
    keys = [None, *range(8)]

    def make_table(index):
        rows = [(rng.choice(keys), rng.randrange(3)) for _ in range(12)]
        return metadata_table(spark, rows, f"k INT, v{index} INT")

    return [make_table(index) for index in range(4)]


def make_skewed_df(spark, value_column):
    """Build a DataFrame of 60,000 rows, a third of which have key 0."""
    ids_df = spark.range(0, 60_000, 1, 16)
    return ids_df.selectExpr("int(IF(id % 3 = 0, 0, id)) AS k", f"id AS {value_column}")


@pytest.mark.parametrize("n_inner", [0, 1, 3])
def test_star_join_matches_native_joins(tables, n_inner):
    base_df, *right_dfs = tables
    expected_df = base_df
    for index, right_df in enumerate(right_dfs):
        expected_df = expected_df.join(
            right_df, "k", "inner" if index < n_inner else "left"
        )
    counted_df = joins.star_join(base_df, "k", right_dfs[:n_inner], right_dfs[n_inner:])
    assert to_multiset(expand_rows(counted_df)) == to_multiset(
        expected_df.select(base_df.columns)
    )


def test_chain_join_keeps_unmatched_rows_unmatched_in_later_joins(tables):
    expected_df = tables[0]
    for previous_df, right_df in zip(tables, tables[1:]):
        expected_df = expected_df.join(right_df, previous_df.k == right_df.k, "left")
    chained_df = expand_rows(joins.chain_join(tables[0], "k", tables[1:]))
    assert to_multiset(chained_df) == to_multiset(expected_df.select(tables[0].k, "v0"))
    assert to_multiset(chained_df) != to_multiset(
        expand_rows(joins.star_join(tables[0], "k", left=tables[1:]))
    )


def test_left_joins_return_all_combinations_of_matches(tables):
    first_df, second_df, third_df, _ = tables
    counted_df = joins.left_join(
        joins.left_join(first_df, second_df, "k"), third_df, "k"
    )
    expected_df = first_df.join(second_df, "k", "left").join(third_df, "k", "left")
    assert to_multiset(expand_rows(counted_df)) == to_multiset(expected_df)


def test_null_keys_never_match_or_suppress_anti_join_rows(spark):
    left_df = metadata_table(spark, [("a",), ("a",), ("b",), (None,)], "k STRING")
    right_df = metadata_table(spark, [("a",), ("a",), (None,)], "k STRING")
    assert to_multiset(joins.semi_join(left_df, right_df, "k")) == to_multiset(
        [("a",), ("a",)]
    )
    assert to_multiset(joins.anti_join(left_df, right_df, "k")) == to_multiset(
        [("b",), (None,)]
    )
    assert to_multiset(joins.intersect_keys([left_df, right_df], "k")) == to_multiset(
        [("a",)]
    )


@pytest.mark.parametrize("key_type", ["INT", "STRING"])
def test_lookup_against_aggregate_splits_hot_key(spark, settings, key_type):
    settings(SMALL_CLUSTER)
    skewed_df = make_skewed_df(spark, "v").selectExpr(
        f"CAST(k AS {key_type}) AS k", "v"
    )
    counts_df = skewed_df.groupBy("k").count()
    assert largest_task_share(skewed_df.join(counts_df, "k", "left")) > 0.33
    assert largest_task_share(joins.lookup(skewed_df, counts_df, "k")) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(tables, how):
    left_df = tables[0]
    counts_df = tables[1].groupBy("k").count()
    salted_df = joins.lookup(left_df, counts_df, "k", how, hot=[None, 0, 2, 4, 6, 99])
    assert to_multiset(salted_df) == to_multiset(left_df.join(counts_df, "k", how))


@pytest.mark.parametrize("crowded", [None, [], [None, 0, 1, 5, 6]])
def test_salted_left_join_matches_native_join(tables, crowded):
    crowded = crowded and [
        key for key in crowded if (key,) in to_multiset(tables[1].select("k"))
    ]
    counted_df = joins.left_join(
        tables[0], tables[1], "k", [None, 0, 2, 4, 6, 99], crowded
    )
    assert to_multiset(expand_rows(counted_df)) == to_multiset(
        tables[0].join(tables[1], "k", "left")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_reduces_duplicate_row_skew_undetected_by_spark(
    spark, settings, hot_key
):
    settings(SMALL_CLUSTER)
    key_expr = "nullif(k, 0) AS k" if hot_key is None else "k"
    skewed_df = make_skewed_df(spark, "v").selectExpr(
        key_expr, "sha2(string(k), 256) AS text"
    )
    counts_df = skewed_df.groupBy("k").count()
    hot_keys = estimate_hot_keys(skewed_df, "k")
    assert hot_keys == [hot_key]
    assert largest_task_share(joins.lookup(skewed_df, counts_df, "k")) > 0.33
    assert (
        largest_task_share(joins.lookup(skewed_df, counts_df, "k", hot=hot_keys)) < 0.15
    )


def test_deduplicate_across_loads_avoids_skew_from_identical_rows(spark, settings):
    settings(SMALL_CLUSTER)
    load_time_expr = "timestamp_seconds(int(v = 0)) AS ingestion_timestamp"
    skewed_df = make_skewed_df(spark, "v").selectExpr(
        "sha2(string(k), 256) AS text", load_time_expr
    )
    deduplicated_df = deduplicate_across_loads(skewed_df)
    assert deduplicated_df.count() == 59_999
    assert largest_task_share(deduplicated_df) < 0.15


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same type"):
        joins.lookup(spark.range(1), spark.sql("SELECT '0' AS id"), "id")


def test_lookup_never_broadcasts_left_side(spark, capsys):
    left_df = spark.range(10).selectExpr("int(id) AS k")
    joined_df = joins.lookup(
        left_df, spark.range(5, 1000).selectExpr("int(id) AS k", "id"), "k", "inner"
    )
    joined_df.explain()
    assert "BuildRight" in capsys.readouterr().out
    assert to_multiset(joined_df) == to_multiset((k, k) for k in range(5, 10))


def test_left_join_handles_right_side_skew(spark, settings):
    settings(SMALL_CLUSTER)
    left_df = spark.range(60_000).selectExpr("int(id) AS k")
    assert (
        largest_task_share(joins.left_join(left_df, make_skewed_df(spark, "v"), "k"))
        < 0.15
    )


def test_salting_preserves_row_counts(spark, settings):
    """There are more hot keys than tasks, and each has fewer distinct matches than salt buckets."""
    settings({"spark.sql.shuffle.partitions": "1"})
    n_keys = task_count(spark) + 2
    right_df = spark.range(4000 * n_keys).selectExpr(
        "nullif(int(id DIV 4000), 0) AS k", "id % 2 AS v"
    )
    left_df = metadata_table(spark, zip([None, 1, *range(n_keys + 1)]), "k INT")
    expected_df = left_df.join(right_df, "k", "left").groupBy("k", "v").count()
    assert to_multiset(
        joins.left_join(left_df, right_df, "k").groupBy("k", "v").sum(COPIES_COLUMN)
    ) == to_multiset(expected_df)


def test_left_join_handles_left_side_skew(spark, settings):
    settings(SMALL_CLUSTER)
    right_df = spark.range(60_000).selectExpr("int(id) AS k", "id AS w")
    assert (
        largest_task_share(joins.left_join(make_skewed_df(spark, "v"), right_df, "k"))
        < 0.15
    )


def test_expand_rows_distributes_copies_of_one_row_across_tasks(spark):
    counted_df = metadata_table(
        spark, [("a", 1_000_003), ("b", 1)], f"v STRING, {COPIES_COLUMN} BIGINT"
    )
    expanded_df = expand_rows(counted_df)
    assert to_multiset(expanded_df.groupBy("v").count()) == to_multiset(
        [("a", 1_000_003), ("b", 1)]
    )
    assert largest_task_share(expanded_df) < 0.2


def test_measure_and_expand_shuffles_only_rows_with_many_copies(spark, capsys):
    low_count_df = spark.range(50_000).selectExpr(
        "id AS v", f"id % 3 + 1 AS {COPIES_COLUMN}"
    )
    joins.measure_and_expand_rows(low_count_df).explain()
    assert "Exchange" not in capsys.readouterr().out

    counted_df = low_count_df.union(
        spark.sql("VALUES (-1L, 1000003L), (-2L, 16L), (NULL, 17L)")
    )
    expanded_df = joins.measure_and_expand_rows(counted_df)
    assert to_multiset(expanded_df.groupBy("v").count()) == to_multiset(counted_df)
    assert largest_task_share(expanded_df) < 0.2


@pytest.mark.parametrize("n_rows", [0, 100])
def test_small_expansion_uses_single_partition(spark, n_rows):
    counted_df = spark.range(n_rows).selectExpr("id AS v", f"id + 1 AS {COPIES_COLUMN}")
    expanded_df = joins.measure_and_expand_rows(counted_df)
    assert to_multiset(expanded_df.groupBy("v").count()) == to_multiset(counted_df)
    assert expanded_df.rdd.getNumPartitions() == 1
