"""Approximate Euclidean nearest-neighbour search using multiprobe cross-polytope LSH.

Each row is hashed to one bucket per table, and each query probes its most likely buckets. Exact
distances are computed blockwise within each bucket. The bucket count grows with the dataset, and
the probe count is tuned to reach the target recall against a brute-force search of a bounded query
sample. The full query table is never broadcast.

Both inputs have `vec_id` and `embedding` columns. Rows with a null id are ignored, as are vectors
that are null, all zero, or contain a null or non-finite component. Shorter vectors are zero-padded,
and duplicate rows are counted once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    lit,
    size,
    when,
    xxhash64,
)

from tapewright.llm.arrays import find_run_starts
from tapewright.llm.blocks import build_block_pairs
from tapewright.llm.cross_polytope import CrossPolytopeHash
from tapewright.llm.frames import store

_ROWS_PER_BLOCK = 2048
_QUERIES_PER_BLOCK = 512
_COMPONENTS_PER_BATCH = 1 << 21
_CANDIDATES_PER_BATCH = 1 << 19
_PROBES_PER_BATCH = 1 << 14


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    n_tables: int = 8,
    rows_per_bucket: int = 128,
    sample_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision distance. Rows with the query's own id are excluded, and ties
    go to the smaller id. Queries with fewer than `k` results fall back to exact search. The hashes
    depend only on vector direction, so poorly suited data may require probing every bucket.
    """
    items = _prepare_search_items(corpus, queries, k)
    n_rows, dimension = items.agg(
        count_if(~col("is_left")), F.max(size("vector"))
    ).first()
    n_bits = round(math.log2(max(n_rows / rows_per_bucket, 1)))
    lsh = CrossPolytopeHash(dimension or 1, n_bits, n_tables, seed)
    n_probes = _tune_probe_count(items, lsh, k, recall, sample_queries)
    query_ids = items.filter("is_left").select("id")
    if n_probes is None:
        return _brute_force_search(items, query_ids, k)

    results = store(
        _search_buckets(items, _assign_buckets(items, lsh, n_probes), k), "neighbours"
    )
    complete_ids = results.filter(col("rank") == k).selectExpr("query_id AS id")
    incomplete_ids = store(
        query_ids.join(complete_ids, "id", "left_anti"), "short-queries"
    )
    if incomplete_ids.isEmpty():
        return results
    return results.join(
        incomplete_ids.toDF("query_id"), "query_id", "left_anti"
    ).unionByName(_brute_force_search(items, incomplete_ids, k))


def exact_neighbours(corpus: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Like `nearest_neighbours`, but return exact results using a blockwise brute-force search."""
    items = _prepare_search_items(corpus, queries, k)
    return _brute_force_search(items, items.filter("is_left").select("id"), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    matched = exact.drop("rank").join(approximate, ["query_id", "vec_id"], "left")
    n_found, n_exact = matched.agg(count("rank"), count("*")).first()
    return n_found / n_exact if n_exact else 1.0


def _prepare_search_items(corpus: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union the valid corpus rows and queries, marking the queries with `is_left`.

    Identical vectors tie for every query, so only their `k + 1` smallest ids can appear in a
    result. The remaining duplicates are dropped from the corpus.
    """

    def select_valid_vectors(df: DataFrame, is_left: bool) -> DataFrame:
        is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        df = df.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        return df.selectExpr(
            "CAST(vec_id AS LONG) AS id", "embedding AS vector", f"{is_left} AS is_left"
        )

    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates = (
        select_valid_vectors(corpus, False)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    valid_queries = select_valid_vectors(queries, True).distinct()
    return store(candidates.drop("copy").distinct().union(valid_queries), "vectors")


def _tune_probe_count(
    items: DataFrame, lsh: CrossPolytopeHash, k: int, recall: float, sample_queries: int
) -> int | None:
    """Return the fewest probes per table that reach `recall` on a sample, or None if none do."""
    sample = items.filter("is_left").orderBy(xxhash64("id"), "id").limit(sample_queries)
    sample = store(sample.select("id", "vector"), "sample")
    exact = _brute_force_search(items, sample.select("id"), k)
    exact = exact.join(broadcast(sample.toDF("query_id", "query")), "query_id")
    pairs = items.filter("NOT is_left").join(
        broadcast(exact), col("id") == col("vec_id")
    )
    pairs = pairs.select("query_id", "query", "vector").toArrow().sort_by("query_id")
    if not len(pairs):
        return None

    query_starts = find_run_starts(pairs["query_id"].to_numpy())
    queries = _to_matrix(pairs["query"].take(query_starts).combine_chunks())
    neighbour_buckets = np.split(
        lsh.probes(_to_matrix(pairs["vector"].combine_chunks()), 1), query_starts[1:]
    )
    depth = 16
    while True:
        n_found = sum(
            np.logical_or.accumulate(
                (lsh.probes(query[None], depth) == buckets).any(1), 1
            ).sum(0)
            for query, buckets in zip(queries, neighbour_buckets)
        )
        if n_found[-1] >= recall * len(pairs):
            return int(np.searchsorted(n_found, recall * len(pairs))) + 1
        if depth >= lsh.n_buckets:
            return None
        depth *= 4


def _assign_buckets(
    items: DataFrame, lsh: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_query = batch["is_left"].to_numpy(zero_copy_only=False)
            for side, depth in (batch.filter(is_query), n_probes), (
                batch.filter(~is_query),
                1,
            ):
                for chunk in pa.table(side).to_batches(
                    max(1, _PROBES_PER_BATCH // depth)
                ):
                    if len(chunk):
                        keys = lsh.probes(_to_matrix(chunk["vector"]), depth).ravel()
                        row_idx = np.repeat(
                            np.arange(len(chunk)), len(keys) // len(chunk)
                        )
                        yield chunk.drop_columns("vector").take(row_idx).append_column(
                            "key", keys
                        )

    return items.mapInArrow(hash_batches, "id long, is_left boolean, key long")


def _brute_force_search(items: DataFrame, query_ids: DataFrame, k: int) -> DataFrame:
    entries = items.filter("NOT is_left").select("id", "is_left")
    entries = entries.union(query_ids.withColumn("is_left", lit(True)))
    return _search_buckets(items, entries.withColumn("key", lit(0)), k)


def _search_buckets(items: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest rows among those that share a bucket key with it."""

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a partial top `k` per query, since one task may search many of its buckets."""
        candidates, n_candidates = [], 0
        for batch in batches:
            for queries, rows in zip(batch["left"], batch["right"]):
                if n_candidates > _CANDIDATES_PER_BATCH:
                    yield _select_top_k(*pa.concat_batches(candidates).columns, k)
                    candidates, n_candidates = [], 0
                candidates.append(_nearest_in_block(queries.values, rows.values, k))
                n_candidates += len(candidates[-1])
        if candidates:
            yield _select_top_k(*pa.concat_batches(candidates).columns, k)

    load = when(col("is_left"), 1 / _QUERIES_PER_BLOCK).otherwise(1 / _ROWS_PER_BLOCK)
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        build_block_pairs(entries.withColumn("load", load), items)
        .mapInArrow(rerank, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _nearest_in_block(
    queries: pa.StructArray, rows: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Shortlist by matrix product with a rounding tolerance, then rerank by exact distance."""
    query_ids = queries.field("id").to_numpy()
    row_ids = rows.field("id").to_numpy()
    vectors = _to_matrix(
        pa.concat_arrays([queries.field("vector"), rows.field("vector")])
    )
    query_vecs, row_vecs = np.split(vectors, [len(queries)])
    sq_norm_sums = np.add.outer(
        np.square(query_vecs).sum(axis=1), np.square(row_vecs).sum(axis=1)
    )
    not_self = query_ids[:, None] != row_ids
    approx_sq_dists = np.where(
        not_self, sq_norm_sums - 2 * query_vecs @ row_vecs.T, np.inf
    )
    kth = min(k, len(rows)) - 1
    upper_bound = np.partition(approx_sq_dists + 1e-12 * sq_norm_sums, kth, axis=1)[
        :, [kth]
    ]
    query_idx, row_idx = np.nonzero(
        not_self & ~(approx_sq_dists - 1e-12 * sq_norm_sums > upper_bound)
    )

    n_chunks = len(query_idx) * vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
    chunks = zip(np.array_split(query_idx, n_chunks), np.array_split(row_idx, n_chunks))
    scores = np.concatenate(
        [np.linalg.norm(query_vecs[i] - row_vecs[j], axis=1) for i, j in chunks]
    )
    return _select_top_k(query_ids[query_idx], row_ids[row_idx], scores, k)


def _select_top_k(
    query_ids: ArrayLike, row_ids: ArrayLike, scores: ArrayLike, k: int
) -> pa.RecordBatch:
    """Return the `k` nearest distinct candidates for each query."""
    columns = [np.asarray(column) for column in (query_ids, row_ids, scores)]
    order = np.lexsort((columns[1], columns[2], columns[0]))
    order = order[find_run_starts(columns[0][order], columns[1][order])]
    sorted_query_ids = columns[0][order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return pa.record_batch(
        [column[order] for column in columns], ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
