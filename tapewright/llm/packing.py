"""Pack documents into training sequences, keeping related documents together.

Documents are sorted by their highest-weighted BM25 term and split into size-bounded shards, so
documents on the same topic share a shard and large topics span several. Within a shard, a seed
document is used as a query to retrieve unpacked neighbours, which fill its window in descending
score order. The document that overflows is split, and its remainder seeds the next window, so only
the last sequence of a shard needs padding. See Staniszewski et al., "Structured Packing in LLM
Training Improves Long Context Utilization" (2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from tapewright.llm.arrays import lengths_to_offsets, find_run_starts
from tapewright.llm.bm25 import TERM_BITS, InvertedIndex, Postings, BM25Weighting
from tapewright.llm.frames import (
    arrow_schema,
    join_on_doc_id,
    chunks,
    map_chunks,
    store,
    select_texts,
)
from tapewright.llm.tokenization import TextEncoder
from tapewright.llm.words import to_binary_array
from tapewright.operators.running_totals import with_exclusive_running_total
from tapewright.runtime import task_count

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)

# Per-document overhead added to the text size, to limit the number of tiny documents in a shard.
_BYTES_PER_DOCUMENT = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    query_terms: int = 32,
    shard_bytes: int = 1 << 22,
    order: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces that fill sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, the token `ids` as little-endian uint32, its `sequence_id` and its `offset` in that
    sequence. A long document first fills whole sequences of its own. Null or empty text yields only
    `end_id`, duplicate rows are packed once, and score ties go to the smaller `doc_id`. The result
    is independent of the input partitioning.

    `order` names an integer column, such as the slot in a mixture, to sort by before topic and
    `doc_id`; null is treated as 0. Each shard then covers a contiguous range of that order,
    neighbours are retrieved within that range, and `sequence_id` preserves the shard order.
    """
    sort_key = coalesce(order, lit(0)) if order else lit(0)
    texts = select_texts(docs, sort_key.cast("long").alias("turn"))
    encoder = TextEncoder(docs.sparkSession, tokenizer_path)
    weighting = BM25Weighting(texts)
    schema = arrow_schema(_PIECES_SCHEMA)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(column, "ascending") for column in ("turn", "doc_id", "text")]
        )
        shard = shard.take(find_run_starts(shard["doc_id"].to_numpy()))
        token_ids, doc_lengths, postings = _read_shard(
            shard, encoder, weighting, end_id
        )
        index = InvertedIndex(postings, len(doc_lengths), query_terms)
        pieces = np.array(sorted(pack_windows(doc_lengths, index, window)))
        doc_idx, starts, lengths, sequences, offsets = pieces.T
        return pa.table(
            [
                shard["doc_id"].take(doc_idx),
                starts,
                lengths,
                to_binary_array(token_ids, lengths_to_offsets(lengths)),
                doc_lengths[doc_idx],
                shard["shard"][0].as_py() << 32 | sequences,
                offsets,
            ],
            schema=schema,
        )

    sharded = join_on_doc_id(
        texts.drop("turn"), _assign_shards(texts, weighting, shard_bytes)
    )
    partitioned = sharded.repartitionById(task_count(docs.sparkSession), "shard")
    return partitioned.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def build_training_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate `ids` by `sequence_id`; pad to `window` unless `n_tokens` is a power of two."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    n_bytes = expr(f"4 * CAST(IF(bit_count(n_tokens) = 1, n_tokens, {window}) AS INT)")
    padding = lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn(
        "ids", call_function("rpad", col("ids"), n_bytes, padding)
    )


def pack_windows(
    doc_lengths: np.ndarray, index: InvertedIndex, window: int
) -> Iterator[tuple[int, ...]]:
    """Yield (document index, start, length, sequence, offset) for each piece of one shard."""
    position = 0

    def emit_pieces(doc_idx: int, start: int, end: int) -> Iterator[tuple[int, ...]]:
        nonlocal position
        while start < end:
            sequence, offset = divmod(position, window)
            length = min(end - start, window - offset)
            yield doc_idx, start, length, sequence, offset
            start, position = start + length, position + length

    doc_ends, tail_starts = (
        doc_lengths.tolist(),
        (doc_lengths - doc_lengths % window).tolist(),
    )
    for doc_idx, tail_start in enumerate(tail_starts):
        yield from emit_pieces(doc_idx, 0, tail_start)

    score_mask = np.where(doc_lengths % window > 0, 0.0, -np.inf)
    scores, seeded_sequence = score_mask.copy(), None
    for _ in range(np.count_nonzero(doc_lengths % window)):
        doc_idx = int(scores.argmax())
        scores[doc_idx] = score_mask[doc_idx] = -np.inf
        yield from emit_pieces(doc_idx, tail_starts[doc_idx], doc_ends[doc_idx])
        if position // window != seeded_sequence:
            scores, seeded_sequence = (
                index.scores(doc_idx) + score_mask,
                position // window,
            )


def _assign_shards(
    texts: DataFrame, weighting: BM25Weighting, shard_bytes: int
) -> DataFrame:
    """Return each document's minimum `turn` and its `shard`.

    A shard can exceed `shard_bytes`, but by less than one document.
    """

    def extract_topics(chunk: pa.RecordBatch) -> list:
        postings = weighting.postings(chunk["text"])
        max_keys = np.zeros(len(chunk), np.int64)
        term_keys = (
            postings.weights.view(np.int32).astype(np.int64) << TERM_BITS
            | postings.terms
        )
        np.maximum.at(max_keys, postings.rows, term_keys)
        n_bytes = pc.binary_length(chunk["text"])
        return [chunk["doc_id"], chunk["turn"], max_keys % (1 << TERM_BITS), n_bytes]

    doc_stats = map_chunks(
        texts, extract_topics, "doc_id long, turn long, subject int, n_bytes long"
    )
    min_exprs = [F.min(column).alias(column) for column in ("turn", "subject")]
    doc_stats = doc_stats.groupBy("doc_id").agg(
        *min_exprs, F.sum("n_bytes").alias("n_bytes")
    )
    doc_bytes = col("n_bytes") + _BYTES_PER_DOCUMENT
    with_offsets = with_exclusive_running_total(
        store(doc_stats, "subjects"), "ahead", doc_bytes, ["turn", "subject", "doc_id"]
    )
    return with_offsets.selectExpr(
        "doc_id", "turn", f"int(ahead DIV {shard_bytes}) AS shard"
    )


def _read_shard(
    shard: pa.Table, encoder: TextEncoder, weighting: BM25Weighting, end_id: int
) -> tuple[np.ndarray, np.ndarray, Postings]:
    """Return a shard's concatenated token ids, per-document token counts and postings."""
    parts, row_offset = [], 0
    for chunk in chunks(shard.to_batches()):
        token_ids, offsets = encoder.encode(chunk["text"])
        rows, terms, weights = weighting.postings(chunk["text"])
        terminated_ids = np.insert(token_ids, offsets[1:], end_id)
        parts.append(
            (terminated_ids, np.diff(offsets) + 1, rows + row_offset, terms, weights)
        )
        row_offset += len(chunk)
    token_ids, doc_lengths, *postings = map(np.concatenate, zip(*parts))
    return token_ids.astype("<u4", copy=False), doc_lengths, Postings(*postings)
