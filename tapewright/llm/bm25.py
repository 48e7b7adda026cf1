"""Sharded BM25 retrieval using corpus-wide term statistics."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapewright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from tapewright.llm.frames import sum_over_chunks
from tapewright.llm.words import SPLIT_ON_PUNCTUATION, Words

TERM_BITS = 20

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_N_TERMS = 1 << TERM_BITS


class Postings(NamedTuple):
    """Distinct (document, term) pairs and their BM25 weights, ordered by document."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BM25Weighting:
    """BM25 weighting for a corpus. Words are hashed to a fixed-size vocabulary to bound memory."""

    def __init__(self, docs: DataFrame):
        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            _, terms, _, lengths = _count_terms(batch["text"])
            counters = np.bincount(terms, minlength=_N_TERMS + 2)
            counters[_N_TERMS:] = len(lengths), lengths.sum()
            return counters

        counters = sum_over_chunks(
            docs.select("text"), compute_batch_stats, _N_TERMS + 2
        )
        doc_freqs, (n_docs, n_words) = np.split(counters, [_N_TERMS])
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        # Zero out terms that occur in only one document, since they cannot match any other.
        idf = (idf * (doc_freqs > 1)).astype(np.float32)
        self._idf = docs.sparkSession.sparkContext.broadcast(idf)
        self._mean_length = max(n_words, 1) / max(n_docs, 1)

    def postings(self, texts: pa.Array) -> Postings:
        """Compute BM25-weighted postings for a batch of texts."""
        rows, terms, counts, lengths = _count_terms(texts)
        length_norms = (_K1 * (1 - _B + _B * lengths / self._mean_length)).astype(
            np.float32
        )
        weights = (
            self._idf.value[terms] * counts * (_K1 + 1) / (counts + length_norms[rows])
        )
        return Postings(rows, terms, weights)


class InvertedIndex:
    """Inverted index for one shard. A document's query is its top `query_terms` terms by weight."""

    def __init__(self, postings: Postings, n_docs: int, query_terms: int):
        sorted_keys = np.sort(postings.terms << 32 | np.arange(len(postings.terms)))
        order = sorted_keys & 0xFFFFFFFF
        run_starts = find_run_starts(sorted_keys >> 32)
        self._docs = postings.rows[order]
        self._weights = postings.weights[order]
        self._n_docs = n_docs
        self._query_terms = query_terms

        lengths = np.diff(run_starts, append=len(order))
        self._lists = np.empty((len(order), 2), np.int32)
        self._lists[order] = np.repeat(
            np.column_stack([run_starts, lengths]), lengths, axis=0
        )
        self._priority = -postings.weights * (self._lists[:, 1] > 1)
        self._offsets = lengths_to_offsets(np.bincount(postings.rows, minlength=n_docs))

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document in the shard against the given document's query."""
        doc_slice = slice(self._offsets[doc_index], self._offsets[doc_index + 1])
        query_indices = np.argsort(self._priority[doc_slice], kind="stable")[
            : self._query_terms
        ]
        match_indices = concat_ranges(*self._lists[doc_slice][query_indices].T)
        return np.bincount(
            self._docs[match_indices], self._weights[match_indices], self._n_docs
        )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, term ID and count per (document, term) pair, plus document lengths."""
    words = Words(pc.ascii_lower(texts), SPLIT_ON_PUNCTUATION)
    keys = np.sort(words.rows << TERM_BITS | words.hashes.view(np.int64) & _N_TERMS - 1)
    run_starts = find_run_starts(keys)
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys)).astype(
        np.float32
    )
    return keys >> TERM_BITS, keys & _N_TERMS - 1, counts, words.counts
