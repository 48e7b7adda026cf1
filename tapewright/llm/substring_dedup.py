"""Deduplicate passages that also occur in an earlier document, using De Bruijn graph compaction.

Each window of k words is an edge, from its first k - 1 words to its last k - 1.

1. Identical windows have the same minimizer, the minimum hash of their shorter n-grams. Windows
   whose minimizer is unique to one document cannot be duplicates and are filtered out first.
2. The remaining windows are aggregated into edges. Edges found in two or more documents are kept,
   each with its occurrence count and its source coordinates: its position in the first document.
3. A self-join on the shared node finds the junctions, where occurrences start, end or branch.
   The edges between two junctions form a nonbranching path, which always occurs in full.
4. A join on its first edge finds all occurrences of a path. The words at those coordinates are
   compared by SHA-256, so collisions of the short edge hashes cannot cause false removals.

Occurrences are never compared pairwise, and the joins on frequent edges are salted. For the
junctions see Minkin et al., "TwoPaCo" (2017), and for minimizers Roberts et al., "Reducing storage
requirements for biological sequence comparison" (2004).
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lead,
    min_by,
    struct,
)

from tapewright.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from tapewright.llm.frames import join_on_doc_id, map_chunks, store, select_texts
from tapewright.llm.words import Words, to_binary_array, to_utf8_buffers
from tapewright.operators.joins import counted_lookup

WINDOW = 50


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the maximal spans covered by windows that also occur under a smaller `doc_id`.

    Returns `doc_id`, `start` and `end`, as zero-based word offsets with an exclusive end. Words are
    split on whitespace and compared exactly. Null texts, texts shorter than a window and repetition
    within a single document produce no spans. Duplicate rows add no spans.
    """
    candidates = store(_find_candidates(select_texts(docs), window), "suspects")
    edge_occurrences = _build_edge_occurrences(candidates, window)
    paths = store(
        compact_paths(store(find_repeated_edges(edge_occurrences), "edges")), "paths"
    )
    path_occurrences = counted_lookup(
        edge_occurrences.drop("follower"), paths.hint("shuffle_hash"), "edge", "n"
    )
    digests = _compute_run_digests(
        join_on_doc_id(candidates.drop("runs"), _collect_runs(path_occurrences)), window
    )
    digests = store(digests, "occurrences")
    duplicates = counted_lookup(digests, _shared(digests, "digest"), "digest", "n")
    end = col("start") + col("n_edges") + window - 1
    return _merge_spans(
        duplicates.filter("doc_id > source").select("doc_id", "start", end.alias("end"))
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each text.

    Returns `doc_id`, `text`, `n_words` and `n_removed` for each row. Words are removed with their
    trailing whitespace; the rest of the text is unchanged. Null texts become empty strings, and
    duplicate rows are preserved.
    """
    spans = find_repeated_spans(docs, window).groupBy("doc_id")
    spans = spans.agg(collect_list(struct("start", "end")).alias("spans"))
    docs_with_spans = join_on_doc_id(select_texts(docs), store(spans, "spans"), "left")
    schema = "doc_id long, text string, n_words long, n_removed long"
    return map_chunks(docs_with_spans, _remove_spans, schema)


def find_repeated_edges(edge_occurrences: DataFrame) -> DataFrame:
    """Return the edges found in multiple documents, flagging those followed by different words."""
    edges = edge_occurrences.groupBy("edge").agg(
        count("*").alias("n"),
        F.min("doc_id").alias("source"),
        min_by("start", "doc_id").alias("start"),
        F.max("doc_id").alias("last"),
        (F.min("follower") != F.max("follower")).alias("forks"),
    )
    return edges.filter("source < last").drop("last")


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first `edge`, `n_edges` and occurrence count `n` of each nonbranching path."""
    incoming = edges.selectExpr(
        "source", "start + 1 AS node", "n AS n_entering", "forks"
    )
    outgoing = edges.selectExpr("source", "start AS node", "n", "edge")
    nodes = incoming.join(outgoing, ["source", "node"], "full")
    junctions = nodes.filter("coalesce(forks OR n_entering != n, true)")
    n_edges = lead("node").over(Window.partitionBy("source").orderBy("node")) - col(
        "node"
    )
    return junctions.select("edge", "n", n_edges.alias("n_edges")).filter(
        "edge IS NOT NULL"
    )


def _find_candidates(docs: DataFrame, window: int) -> DataFrame:
    """Return documents that share a minimizer with another, with their `runs` of such windows."""

    def compute_minimizers(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        width = (window + 1) // 2
        min_hashes = words.fingerprints(np.arange(len(words.starts) - width + 1), width)
        n_covered = 1
        while n_covered <= window - width:
            step = min(n_covered, window - width + 1 - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        starts = words.window_starts(window)
        run_offsets = find_run_starts(min_hashes[starts], words.rows[starts])
        run_starts = starts[run_offsets]
        n_edges = np.diff(run_offsets, append=len(starts))
        return [
            min_hashes[run_starts].view(np.int64),
            *_to_doc_positions(chunk, words, run_starts),
            n_edges,
        ]

    minimizers = map_chunks(
        docs, compute_minimizers, "minimizer long, doc_id long, start int, n_edges int"
    )
    minimizers = store(minimizers, "minimizers")
    candidate_runs = counted_lookup(
        minimizers, _shared(minimizers, "minimizer"), "minimizer", "n", "left_semi"
    )
    return join_on_doc_id(docs, _collect_runs(candidate_runs))


def _build_edge_occurrences(candidates: DataFrame, window: int) -> DataFrame:
    """Return each candidate window as an `edge`, with its position and the next word's hash."""

    def extract_edges(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        starts = concat_ranges(*_locate_runs(chunk, words, window))
        has_next = starts + window < words.offsets[words.rows[starts] + 1]
        next_hashes = words.hashes.take(starts + window, mode="clip") * has_next
        edges = words.fingerprints(starts, window)
        return [
            edges.view(np.int64),
            *_to_doc_positions(chunk, words, starts),
            next_hashes.view(np.int64),
        ]

    return map_chunks(
        candidates, extract_edges, "edge long, doc_id long, start int, follower long"
    )


def _compute_run_digests(occurrences: DataFrame, window: int) -> DataFrame:
    """Compute a digest of the actual words covered by each run of windows."""

    def hash_runs(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        run_starts, n_edges = _locate_runs(chunk, words, window)
        lengths = words.ends - words.starts + 1
        offsets = lengths_to_offsets(lengths)
        normalized = words.data.take(concat_ranges(words.starts, lengths), mode="clip")
        normalized[offsets[1:] - 1] = ord(" ")
        passages = map(
            slice,
            offsets[run_starts].tolist(),
            offsets[run_starts + n_edges + window - 1].tolist(),
        )
        digests = [
            hashlib.sha256(normalized[passage]).digest()[:16] for passage in passages
        ]
        return [digests, *_to_doc_positions(chunk, words, run_starts), n_edges]

    return map_chunks(
        occurrences, hash_runs, "digest binary, doc_id long, start int, n_edges int"
    )


def _shared(df: DataFrame, key: str) -> DataFrame:
    """Return the keys found in multiple documents, with their row count and smallest `doc_id`."""
    key_counts = df.groupBy(key).agg(
        count("*").alias("n"),
        F.min("doc_id").alias("source"),
        F.max("doc_id").alias("last"),
    )
    return store(key_counts.filter("source < last").drop("last"), f"shared-{key}s")


def _collect_runs(df: DataFrame) -> DataFrame:
    return df.groupBy("doc_id").agg(
        collect_list(struct("start", "n_edges")).alias("runs")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("detached", col("start") > prev_max_end)
        .withColumn("span", count_if("detached").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _remove_spans(chunk: pa.RecordBatch) -> list:
    words, (data, offsets) = Words(chunk["text"]), to_utf8_buffers(chunk["text"])
    rows, starts, ends = _flatten_pairs(chunk["spans"])
    starts, ends = np.minimum([starts, ends], words.counts[rows])

    def to_byte_offsets(word_indices: np.ndarray) -> np.ndarray:
        word_starts = np.append(words.starts, len(data))[
            words.offsets[rows] + word_indices
        ]
        return np.minimum(word_starts, offsets[rows + 1])

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(chunk)).astype(np.int64)

    n_bytes = to_byte_offsets(ends) - to_byte_offsets(starts)
    remaining_bytes = np.delete(data, concat_ranges(to_byte_offsets(starts), n_bytes))
    deduped_texts = to_binary_array(
        remaining_bytes, offsets - lengths_to_offsets(sum_by_row(n_bytes))
    )
    return [chunk["doc_id"], deduped_texts, words.counts, sum_by_row(ends - starts)]


def _to_doc_positions(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray
) -> list[np.ndarray]:
    rows = words.rows[starts]
    return [chunk["doc_id"].to_numpy()[rows], starts - words.offsets[rows]]


def _locate_runs(chunk: pa.RecordBatch, words: Words, window: int) -> list[np.ndarray]:
    """Return the chunk-relative start word and edge count of each run that fits within its text."""
    rows, starts, n_edges = _flatten_pairs(chunk["runs"])
    in_bounds = starts + n_edges + window - 1 <= words.counts[rows]
    return [(words.offsets[rows] + starts)[in_bounds], n_edges[in_bounds]]


def _flatten_pairs(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list column of two-field structs into row indices and one array per field."""
    rows = parent_indices(lists.value_lengths().fill_null(0).to_numpy())
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]
