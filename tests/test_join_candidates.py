from tapewright.operators.profiling import find_join_candidates
from tapewright.runtime import metadata_table
from tests.support import to_multiset


def test_computes_overlaps_and_totals_in_one_scan_per_table(spark, capsys):
    ids_by_table = {"fees": [*"aabbcd", "", None], "loans": [*"abeee"], "notes": [None]}
    tables = {
        name: metadata_table(spark, zip(ids), "id STRING")
        for name, ids in ids_by_table.items()
    }
    candidates_df = find_join_candidates(spark, tables, with_totals=True)
    candidates_df.explain()
    assert capsys.readouterr().out.count("posexplode") == len(tables)
    assert to_multiset(candidates_df) == to_multiset(
        [
            ("fees", "loans", "id", 4, 3, 2, 2 / 3, 2, 1, 6, 5),
            ("fees", "notes", "id", 4, 0, 0, None, 0, 0, 6, 0),
            ("loans", "notes", "id", 3, 0, 0, None, 0, 0, 5, 0),
        ]
    )
    assert to_multiset(find_join_candidates(spark, tables)) == to_multiset(
        candidates_df.drop("left_values", "right_values")
    )
