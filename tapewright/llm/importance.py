"""Select the documents most similar to a target corpus using importance resampling (DSIR).

Two generative models, bags of hashed unigrams and bigrams, are fitted on all target texts and all
raw texts. A document's weight is its likelihood ratio under the two models. Adding Gumbel noise
to the log weights and taking the top k draws a sample without replacement in proportion to the
weights. See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from tapewright.llm.arrays import mix64
from tapewright.llm.frames import (
    map_chunks,
    filter_by_doc_ids,
    store,
    sum_over_chunks,
    select_texts,
)
from tapewright.llm.words import SPLIT_KEEP_PUNCTUATION, Words
from tapewright.operators.running_totals import with_exclusive_running_total

N_BUCKETS = 1 << 14
MOST_BROADCAST_IDS = 2_000_000


def select_target_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `selected`, such as those with a positive label.

    The id set is usually small enough to broadcast, which avoids shuffling the text.
    """
    ids = selected.select("doc_id")
    if ids.count() > MOST_BROADCAST_IDS:
        return filter_by_doc_ids(docs, ids)
    return docs.join(broadcast(ids), "doc_id", "left_semi")


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Return `doc_id`, `n_grams` and `log_weight`, the target-to-raw log-likelihood ratio, per row.

    Only the `n_buckets` log ratios are collected and broadcast. The target model is smoothed
    towards the raw model, so every log weight is 0 if the target is empty. Null or empty text also
    has a log weight of 0. Duplicate rows are counted and returned once per occurrence.
    """
    raw_probs = _count_ngrams(docs, n_buckets) + 1.0
    raw_probs /= raw_probs.sum()
    target_counts = _count_ngrams(target, n_buckets)
    ratios = (target_counts / raw_probs + n_buckets) / (target_counts.sum() + n_buckets)
    log_ratios = docs.sparkSession.sparkContext.broadcast(np.log(ratios))

    def score_chunk(chunk: pa.RecordBatch) -> list:
        row_indices, buckets = hash_ngrams(chunk["text"], n_buckets)
        return [
            chunk["doc_id"],
            np.bincount(row_indices, minlength=len(chunk)),
            np.bincount(row_indices, log_ratios.value[buckets], len(chunk)),
        ]

    return map_chunks(
        select_texts(docs), score_chunk, "doc_id long, n_grams long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Add a 1-based sampling `rank` and a `kept` flag for the top fraction `share` of rows.

    The noise is a hash of `doc_id` and `seed`, and ties go to the smaller `doc_id`. The sample size
    is exact, rounded to the nearest row, even though each task sees only one range partition.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share to keep must lie between 0 and 1, not {share}")
    perturbed = store(
        weights.withColumn("_draw", -col("log_weight") - _gumbel_noise(seed)), "weights"
    )
    ranked = with_exclusive_running_total(
        perturbed, "_ahead", lit(1), ["_draw", "doc_id"]
    )
    return ranked.select(
        *weights.columns,
        (col("_ahead") + 1).alias("rank"),
        (col("_ahead") < round(share * perturbed.count())).alias("kept"),
    )


def resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Score documents with `compute_importance_weights`, then sample them with `gumbel_top_k`."""
    return gumbel_top_k(compute_importance_weights(docs, target), share, seed)


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of every unigram and bigram, including punctuation tokens."""
    words = Words(texts, SPLIT_KEEP_PUNCTUATION)
    unigrams = words.hashes
    bigram_starts = words.window_starts(2)
    ngrams = np.concatenate(
        [unigrams, mix64(unigrams[bigram_starts]) + unigrams[bigram_starts + 1]]
    )
    row_indices = np.concatenate([words.rows, words.rows[bigram_starts]])
    return row_indices, (ngrams % np.uint64(n_buckets)).astype(np.int64)


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            hash_ngrams(chunk["text"], n_buckets)[1], minlength=n_buckets
        )

    return sum_over_chunks(select_texts(docs), count_chunk, n_buckets)


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    return -log(-log(uniform))
