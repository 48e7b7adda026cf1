from tapewright.operators import profiling
from tapewright.runtime import union_all


def test_row_counts_are_aggregated_before_union(spark, monkeypatch):
    unioned_dfs = []

    def spy_union_all(dfs):
        unioned_dfs.append(union_all(dfs))
        return unioned_dfs[-1]

    monkeypatch.setattr(profiling, "union_all", spy_union_all)
    row_counts = {"many": 5000, "as_many": 5000, "one": 1, "none": 0}
    assert (
        profiling.count_table_rows(
            {name: spark.range(n) for name, n in row_counts.items()}
        )
        == row_counts
    )
    assert profiling.count_table_rows({}) == {}
    assert [df.count() for df in unioned_dfs] == [len(row_counts)]
