import random

import pytest

from tapewright.operators import components, joins
from tapewright.operators.components import find_connected_components
from tapewright.runtime import metadata_table
from tests import brute_force
from tests.support import SALTING_ONLY, to_multiset, largest_task_share

_rng = random.Random(4)
_shuffled = _rng.sample(range(300), 300)

GRAPH_CASES = {
    "nothing": [],
    "no links": [(1, None), (1, None), (2, 5), (None, 5)],
    "rising chain": [
        (member, link) for member in range(130) for link in (member, member + 1)
    ],
    "shuffled chain": [
        (member, i + offset) for i, member in enumerate(_shuffled) for offset in (0, 1)
    ],
    "hot link and hot member": [
        *((member, -1) for member in range(500)),
        *((499, link) for link in range(500)),
        (-7, 3),
    ],
    "random": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(450)],
}


@pytest.mark.parametrize("mentions", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_connected_components_match_brute_force(spark, mentions):
    components_df = find_connected_components(
        metadata_table(spark, mentions, "member INT, link INT")
    )
    assert to_multiset(components_df) == to_multiset(brute_force.groups(mentions))


def test_every_join_distributes_skewed_link_across_partitions(
    spark, settings, monkeypatch
):
    settings(SALTING_ONLY)
    original_lookup, task_shares = joins.lookup, []

    def lookup_spy(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        task_shares.append(largest_task_share(joined_df))
        return joined_df

    for module in (components, joins):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    ids_df = spark.range(0, 9000, 1, 1)
    edges_df = ids_df.selectExpr("id AS member", "IF(id < 3000, 0, id DIV 2) AS link")
    extra_edges_df = metadata_table(
        spark, [(-1, -1), (7, -1)], "member LONG, link LONG"
    )
    components_df = find_connected_components(edges_df.union(extra_edges_df))
    assert to_multiset(components_df.filter("group = -1").select("size")) == {
        (3001,): 3001
    }
    assert len(task_shares) > 4 and max(task_shares) < 0.2
