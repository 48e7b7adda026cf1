"""Group near duplicates with an exact Jaccard join on a partition of the shingle universe.

Similar sets differ in fewer shingles than a budget derived from their size. Shingles are hashed
into segments, and each set allocates 0, 1 or 2 units of its budget to each. By the pigeonhole
principle a similar set then matches it exactly in a segment allocated 1, or is within one deletion
of it in a segment allocated 2. See Deng et al., "An Efficient Partition Based Method for Exact Set
Similarity Joins" (2015).

1. Identical sets are deduplicated. Most have enough unique subsets to be pruned at this stage.
2. Subsets and their one-deletion neighbourhoods are indexed, and each set allocates its budget to
   the shortest posting lists.
3. Each set is verified against its most central candidate, its leader. Those that pass form a
   connected cluster, so a group of near duplicates costs one comparison per member.
4. Clusters that share a posting list are verified in blocks, which return only spanning edges.

Posting lists are never truncated, so no edge is lost. The cost is quadratic only when many sets
fall just below the similarity threshold, and that work is distributed across blocks.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
)

from tapewright.llm.arrays import lengths_to_offsets
from tapewright.llm.blocks import build_block_pairs
from tapewright.llm.frames import map_chunks, filter_by_doc_ids, store, select_texts
from tapewright.llm.shingle_sets import (
    SizeBands,
    are_similar,
    compute_shingle_sets,
    find_spanning_edges,
)
from tapewright.llm.words import to_binary_array, to_utf8_buffers
from tapewright.operators.components import contract_edges
from tapewright.operators.joins import counted_lookup, lookup
from tapewright.operators.skew import SALT_COLUMN, get_largest_keys, salt_join_inputs

_SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, its group's minimum id.

    A document's set is its distinct shingles of `width` words, with A-Z lowercased; a shorter text
    is one shingle. Groups are the connected components of pairs with a Jaccard similarity of at
    least `threshold`. A text that is null or has no words has the empty set, which matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts(docs)
    bands = SizeBands(min_similarity)

    digests = store(_compute_set_digests(texts, width), "digests")
    exact_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("id"), count("*").alias("n")
    )
    exact_groups = store(exact_groups, "classes")
    canonical_ids = exact_groups.selectExpr("id AS doc_id")
    candidate_ids = store(
        canonical_ids.join(_loners(texts, width, bands), "doc_id", "left_anti"),
        "joined",
    )
    star_edges = contract_edges(
        _find_similarity_edges(
            store(
                _build_shingle_sets(filter_by_doc_ids(texts, candidate_ids), width),
                "sets",
            ),
            bands,
            min_similarity,
        )
    )

    groups = lookup(exact_groups, star_edges.toDF("id", "low"), "id").drop("n")
    return (
        lookup(
            digests, groups, "digest", hot=get_largest_keys(exact_groups, "digest", "n")
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            expr("min(IF(n_shingles > 0, coalesce(low, id), doc_id)) AS component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum `doc_id` in each near-duplicate group, with all columns."""
    return filter_by_doc_ids(
        docs,
        find_near_duplicate_groups(docs, width, threshold).filter(
            "doc_id = component_id"
        ),
    )


def _loners(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return the documents that can be pruned because their unique subsets cover their budget."""

    def compute_signatures(chunk: pa.RecordBatch) -> list:
        shingles, sizes = compute_shingle_sets(chunk["text"], width)
        segments = bands.segments(shingles, sizes)
        ids = chunk["doc_id"].to_numpy()
        return [
            segments.signatures,
            ids[segments.rows],
            sizes[segments.rows],
            segments.bands,
        ]

    @arrow_udf("double")
    def pruned_fraction(size: pa.Array, band: pa.Array, n_unique: pa.Array) -> pa.Array:
        covers_budget = n_unique.to_numpy() >= bands.budgets(
            size.to_numpy(), band.to_numpy()
        )
        return pa.array(covers_budget / bands.entered(size.to_numpy())[1])

    group_cols = ["doc_id", "size", "band"]
    return (
        map_chunks(
            texts, compute_signatures, "signature long, doc_id long, size int, band int"
        )
        .groupBy("signature")
        .agg(
            count("*").alias("n"),
            *(F.min(column).alias(column) for column in group_cols),
        )
        .filter("n = 1")
        .groupBy(*group_cols)
        .count()
        .withColumn("cleared", pruned_fraction("size", "band", "count"))
        .groupBy("doc_id", "size")
        .agg(F.sum("cleared").alias("cleared"))
        .filter("cleared = 1")
    )


def _compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> list:
        shingles, sizes = compute_shingle_sets(chunk["text"], width)
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        return [
            chunk["doc_id"],
            sizes,
            [hashlib.sha256(shingle_set).hexdigest()[:32] for shingle_set in sets],
        ]

    return map_chunks(texts, hash_chunk, "doc_id long, n_shingles long, digest string")


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> list:
        shingles, sizes = compute_shingle_sets(chunk["text"], width)
        return [chunk["doc_id"], to_binary_array(shingles, lengths_to_offsets(sizes))]

    return map_chunks(texts, shingle_chunk, "id long, shingles binary")


def _find_similarity_edges(
    sets: DataFrame, bands: SizeBands, threshold: Fraction
) -> DataFrame:
    """Return verified `(high, low)` edges that span each component of the similarity graph."""
    subsets = _split_into_subsets(sets, bands)
    allocations = store(
        _allocate(subsets, store(_compute_subset_costs(subsets), "costs")),
        "allocations",
    )
    followers, hot_leaders = _assign_leaders(sets, allocations, threshold)
    leader_edges = followers.filter("linked AND id != leader").selectExpr(
        "greatest(id, leader) AS high", "least(id, leader) AS low"
    )
    block_pairs = build_block_pairs(
        _build_candidate_blocks(allocations, followers, hot_leaders), sets
    )
    return leader_edges.union(_verify_blocks(block_pairs, threshold))


def _split_into_subsets(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Split sets into subsets. `spare` is a set's maximum allocation in a band minus its budget."""

    def split_chunk(chunk: pa.RecordBatch) -> list:
        data, offsets = to_utf8_buffers(chunk["shingles"])
        sizes = np.diff(offsets) // 8
        segments = bands.segments(data.view(np.uint64), sizes)
        spare = 2 * bands.n_segments[segments.bands] - bands.budgets(
            sizes[segments.rows], segments.bands
        )
        members = pa.ListArray.from_arrays(
            segments.offsets, segments.shingles.view(np.int64)
        )
        return [
            chunk["id"].to_numpy()[segments.rows],
            segments.bands,
            spare,
            segments.signatures,
            members,
        ]

    schema = "id long, band int, spare int, signature long, members array<long>"
    return map_chunks(sets, split_chunk, schema, sized_by="shingles")


def _compute_subset_costs(subsets: DataFrame) -> DataFrame:
    """Count exact and one-deletion matches for each subset that matches another set.

    `smaller` lists the subset's one-deletion neighbours that occur as a subset of some set.
    """
    subset_counts = subsets.groupBy("signature").agg(
        count("*").alias("n"), first("members").alias("members")
    )
    subset_counts = store(subset_counts, "distinct-subsets")
    deletions = subset_counts.withColumn("deleted", explode("members")).selectExpr(
        "signature AS larger", "n AS n_larger", "signature ^ deleted AS signature"
    )
    neighbours = lookup(
        deletions, subset_counts.drop("members"), "signature", "inner"
    ).selectExpr(
        "stack(2, larger, n_larger, n, signature, signature, n, n_larger, NULL)"
        " AS (signature, n, n_near, smaller)"
    )
    return (
        neighbours.union(
            subset_counts.filter("n > 1").selectExpr("signature", "n", "0L", "NULL")
        )
        .groupBy("signature", "n")
        .agg(F.sum("n_near").alias("n_near"), collect_list("smaller").alias("smaller"))
        .withColumn("n_equal", col("n") - 1)
    )


def _allocate(subsets: DataFrame, costs: DataFrame) -> DataFrame:
    """Allocate each set's budget at minimum cost and return its `probes` and `postings`.

    A signature keys the posting list of sets that have the subset, and its bitwise complement keys
    the list of sets that have it after one deletion. Each set skips its `spare` most expensive
    steps. If the rest all have zero cost, the set has no match and is also dropped from the index.
    """
    steps_expr = """array(
        named_struct('cost', n_equal, 'step', 1, 'lists', array(signature)),
        named_struct(
            'cost', greatest(n_equal, n_near), 'step', 2, 'lists', array_append(smaller, ~signature)
        )
    )"""
    entries = counted_lookup(subsets.drop("members"), costs, "signature", "n")
    postings_expr = "array_append(transform(smaller, subset -> ~subset), signature)"
    entries = (
        entries.repartition("id")
        .groupBy("id", "band", "spare")
        .agg(
            expr(f"sort_array(flatten(collect_list({steps_expr}))) AS steps"),
            expr(f"flatten(collect_list({postings_expr})) AS postings"),
            expr("sum(n_equal) / spare AS centrality"),
        )
    )
    selected_expr = (
        "filter(steps, (step, place) -> place < size(steps) - spare AND step.cost > 0)"
    )
    allocations = entries.selectExpr(
        "id", "centrality", "postings", f"flatten({selected_expr}.lists) AS probes"
    )
    return allocations.filter("size(probes) > 0")


def _assign_leaders(
    sets: DataFrame, allocations: DataFrame, threshold: Fraction
) -> tuple[DataFrame, list]:
    """Return each set's `leader` and `linked` match flag, and the leaders that are hot keys."""

    @arrow_udf("boolean")
    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        pairs = (
            (left.as_py(), right.as_py()) for left, right in zip(left_sets, right_sets)
        )
        return pa.array(
            [a == b or are_similar([a], [b], threshold).item() for a, b in pairs]
        )

    list_leaders = allocations.selectExpr(
        "explode(postings) AS list", "struct(centrality, id) AS member"
    )
    list_leaders = list_leaders.groupBy("list").agg(
        F.max("member").alias("best"), count("*").alias("n")
    )
    probes = allocations.select("id", explode("probes").alias("list"))
    assignments = counted_lookup(
        probes, store(list_leaders, "list-leaders"), "list", "n"
    ).groupBy("id")
    assignments = store(assignments.agg(F.max("best")["id"].alias("leader")), "leaders")

    follower_counts = assignments.groupBy("leader").agg(count("*").alias("n_followers"))
    hot_leaders = get_largest_keys(follower_counts, "leader", "n_followers")
    leaders = sets.toDF("leader", "theirs").join(
        follower_counts.hint("shuffle_hash"), "leader"
    )
    paired = lookup(
        sets.join(assignments.hint("shuffle_hash"), "id"),
        leaders,
        "leader",
        hot=hot_leaders,
    )
    load = greatest(
        length("shingles") / (8 * _SHINGLES_PER_BLOCK), lit(1 / _SETS_PER_BLOCK)
    )
    followers = paired.select(
        "id",
        "leader",
        "n_followers",
        is_similar("shingles", "theirs").alias("linked"),
        least(load, lit(1.0)).alias("load"),
    )
    return store(followers, "followers"), hot_leaders


def _build_candidate_blocks(
    allocations: DataFrame, followers: DataFrame, large: list
) -> DataFrame:
    """For each cluster (`party`), put its members on the right and its candidates' on the left.

    Sets that do not match their leader form an unconnected cluster under that leader's own leader,
    or under the leader itself if it has none. This keeps a large group's near misses together.
    A candidate cluster (`guest`) probes a posting list that contains the indexed cluster (`host`).
    Similar sets are found in both directions, so the larger cluster is the `host` and is never
    replicated.
    """
    parents = followers.selectExpr(
        "id AS leader", "struct(n_followers, leader, false linked) AS up"
    )
    cluster_expr = (
        "IF(linked OR up IS NULL, struct(n_followers, leader, linked), up) AS party"
    )
    members = lookup(followers, parents, "leader", hot=large).selectExpr(
        "id", "load", cluster_expr
    )
    members = store(members, "parties")
    allocations = allocations.join(members.hint("shuffle_hash"), "id")

    def explode_lists(column: str, alias: str) -> DataFrame:
        return allocations.selectExpr(
            f"explode({column}) AS list", f"party AS {alias}"
        ).distinct()

    pairs = explode_lists("probes", "guest").join(
        explode_lists("postings", "host"), "list"
    )
    sides = (
        pairs.filter("guest < host OR (guest = host AND NOT host.linked)")
        .select("guest", "host")
        .distinct()
        .selectExpr(
            "string(host) AS key",
            "stack(2, true, guest, false, host) AS (is_left, party)",
        )
        .select("key", "is_left", "party.leader", "party.linked")
        .distinct()
    )
    members, sides = salt_join_inputs(
        members.select("id", "load", "party.*"), sides, "leader", large
    )
    return members.join(sides, ["leader", "linked", SALT_COLUMN]).select(
        "key", "is_left", "id", "load"
    )


def _verify_blocks(block_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                (left_ids, left_sets), (right_ids, right_sets) = (
                    left.values.flatten(),
                    right.values.flatten(),
                )
                matches = are_similar(
                    left_sets.to_pylist(), right_sets.to_pylist(), threshold
                ).nonzero()
                edges = find_spanning_edges(
                    left_ids.to_numpy()[matches[0]], right_ids.to_numpy()[matches[1]]
                )
                yield pa.record_batch(list(edges), names=["high", "low"])

    return block_pairs.mapInArrow(verify_partition, "high long, low long")
