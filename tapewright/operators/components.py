"""Connected components of members that are linked, directly or transitively, by shared values.

Each iteration computes node degrees and salts the joins on the highest-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tapewright.operators.joins import counted_lookup, lookup
from tapewright.operators.skew import get_largest_keys
from tapewright.runtime import materialize


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Return each `member` with its component's ID (`group`, the smallest member) and `size`.

    `links_df` has `(member, link)` rows. Members that share a non-null link are connected. Each
    gets an edge only to the link's smallest member, so n members need O(n) edges, not O(n^2).
    """
    links_df = materialize(links_df.dropna(subset=["member"]).distinct(), "mentions")
    non_null_df = links_df.dropna(subset=["link"])
    link_stats = non_null_df.groupBy("link").agg(
        F.min("member").alias("low"), count("*").alias("n")
    )
    shared_links = materialize(link_stats.filter("n > 1"), "links")
    edges = counted_lookup(non_null_df, shared_links, "link", "n").filter(
        "member > low"
    )
    star_edges = contract_edges(edges.selectExpr("member AS high", "low").distinct())

    sizes = materialize(
        star_edges.groupBy("low").agg((count("*") + 1).alias("size")), "sizes"
    )
    members = links_df.selectExpr("member AS high").distinct()
    components = lookup(members, star_edges, "high").selectExpr(
        "high", "coalesce(low, high) AS low"
    )
    return lookup(
        components, sizes, "low", hot=get_largest_keys(sizes, "low", "size")
    ).selectExpr("high AS member", "low AS group", "coalesce(size, 1) AS size")


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract `(high, low)` edges until every node points directly to its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never add edges, and shorten long paths geometrically.
    """
    while True:
        edges = materialize(edges, "edges")
        node_stats = materialize(_compute_node_stats(edges), "members")
        if node_stats.filter("lowest IS NOT NULL AND degree > 1").isEmpty():
            return edges
        hot_keys = get_largest_keys(node_stats, "member", "degree")
        edges = _small_star(_large_star(edges, node_stats, hot_keys), hot_keys)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each `member` with its `degree` and its `lowest` smaller neighbour, if any."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (member, lower)")
    return endpoints.groupBy("member").agg(
        F.min("lower").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame, hot_keys: list) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's lowest smaller neighbour, if any."""
    min_neighbours = node_stats.dropna(subset=["lowest"]).selectExpr(
        "member AS low", "lowest"
    )
    return lookup(edges, min_neighbours, "low", hot=hot_keys).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node and its other smaller neighbours to its lowest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = lookup(edges, min_neighbours, "high", hot=hot_keys)
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
