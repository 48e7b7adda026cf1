import random
from collections import Counter

from pyspark.sql.functions import col

from tapewright.operators.running_totals import with_exclusive_running_total
from tapewright.runtime import metadata_table
from tests.support import SMALL_CLUSTER, to_multiset, largest_task_share


def test_running_totals_carry_across_range_partitions_without_skew(spark, settings):
    settings(SMALL_CLUSTER)
    rng = random.Random(1)
    totals = Counter()
    expected = []
    for position in range(5000):
        group = rng.choice(["hot", "hot", "other", None])
        amount = rng.randrange(5)
        expected.append((group, position, amount, totals[group]))
        totals[group] += amount
    shuffled_rows = [row[:3] for row in rng.sample(expected, len(expected))]
    input_df = metadata_table(
        spark, shuffled_rows, "kind STRING, place INT, amount INT"
    )
    result_df = with_exclusive_running_total(
        input_df, "before", col("amount"), ["place"], within=["kind"]
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert largest_task_share(result_df) < 0.25
