"""Build word shingle sets, partition them into segments and verify their exact Jaccard similarity.

Each set is a sorted array of 64-bit shingle fingerprints, stored as a single binary value.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewright.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    mix64,
)
from tapewright.llm.words import Words

_HALF_BITS = np.uint64(32)
_COLUMNS_PER_BATCH = 4096


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets and their sizes. A short text yields one shingle."""
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    shingles = words.fingerprints(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    rows = parent_indices(counts)
    unique_idx = find_run_starts(rows, shingles)
    return shingles[unique_idx], np.bincount(rows[unique_idx], minlength=len(counts))


class Segments(NamedTuple):
    """Partitioned shingle sets, with one subset per (set, band, segment)."""

    rows: np.ndarray
    bands: np.ndarray
    signatures: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray


class SizeBands:
    """Bands of set sizes, each with its own partitioning of the shingle space into segments.

    Similar sets are matched in the smaller set's band. Bands are wide enough that a set is assigned
    only to its own band and, if it is near the lower boundary, the one below.
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 30:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(Fraction(3, 2), 1 / threshold))
            )
        self._tops = np.array(upper_bounds)
        # Add a few spare segments so that a set can skip those shared by many other sets.
        self.n_segments = (
            self.budgets(self._tops, np.arange(len(upper_bounds))) * 21 // 20 + 2
        )

    def budgets(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return 1 + the maximum symmetric difference between a set and a similar one in a band."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            np.minimum(sizes, self._tops[bands])
            * (denominator - numerator)
            // numerator
            + 1
        )

    def entered(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's lowest assigned band and its band count, which is 0 for empty sets."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_bands = np.searchsorted(
            self._tops, -(-sizes.astype(np.int64) * numerator // denominator)
        )
        return min_bands, (np.searchsorted(self._tops, sizes) - min_bands + 1) * (
            sizes > 0
        )

    def segments(self, shingles: np.ndarray, sizes: np.ndarray) -> Segments:
        """Partition sets into segments. Signatures use XOR, so XORing a shingle again removes it."""
        min_bands, n_bands = self.entered(sizes)
        rows = parent_indices(n_bands)
        bands = concat_ranges(min_bands, n_bands)
        n_segments = self.n_segments[bands]
        lengths = sizes[rows]
        shingles = shingles[concat_ranges(lengths_to_offsets(sizes)[rows], lengths)]

        local_segment_ids = (shingles >> _HALF_BITS) * np.repeat(
            n_segments, lengths
        ).view(np.uint64) >> _HALF_BITS
        segment_ids = local_segment_ids.view(np.int64) + np.repeat(
            lengths_to_offsets(n_segments)[:-1], lengths
        )
        offsets = lengths_to_offsets(
            np.bincount(segment_ids, minlength=n_segments.sum())
        )
        prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))[
            offsets
        ]

        bands = np.repeat(bands, n_segments)
        salts = mix64(bands << 40 | concat_ranges(np.ones_like(n_segments), n_segments))
        signatures = (prefix_xor[1:] ^ prefix_xor[:-1] ^ salts).view(np.int64)
        return Segments(
            np.repeat(rows, n_segments), bands, signatures, offsets, shingles
        )


def are_similar(
    left: Sequence[bytes], right: Sequence[bytes], threshold: Fraction
) -> np.ndarray:
    """Test every left/right pair of sets against the Jaccard threshold using integer arithmetic."""
    sides = [np.frombuffer(b"".join(block), np.uint64) for block in (left, right)]
    sizes = [np.array([len(value) // 8 for value in block]) for block in (left, right)]
    merged = np.sort(
        np.concatenate([side[find_run_starts(side)] for side in map(np.sort, sides)])
    )
    common = merged[1:][merged[1:] == merged[:-1]]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        *(_iter_incidence_matrices(*side, common) for side in zip(sides, sizes))
    ):
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    union_sizes = np.add.outer(*sizes) - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root id to the smallest id in its connected component."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root = roots != np.arange(len(ids))
    return ids[non_root], ids[roots[non_root]]


def _iter_incidence_matrices(
    shingles: np.ndarray, sizes: np.ndarray, common: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets by common shingles, in bounded batches of columns."""
    rows = parent_indices(sizes)
    columns = np.searchsorted(common, shingles)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        batch = common[start : start + _COLUMNS_PER_BATCH]
        match_idx = np.flatnonzero((columns >= start) & (columns < start + len(batch)))
        match_idx = match_idx[common[columns[match_idx]] == shingles[match_idx]]
        matrix = np.zeros((len(sizes), len(batch)), np.float32)
        matrix[rows[match_idx], columns[match_idx] - start] = 1
        yield matrix
