"""Gap-weighted subsequence kernel on words, with Nyström features and a linear SVM solver.

Word similarity is based on shared three-character subsequences, which need not be contiguous; each
skipped character applies a decay factor. See Lodhi et al., "Text Classification using
String Kernels" (2002), and Williams and Seeger, "Using the Nyström Method to Speed Up Kernel
Machines" (2001).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tapewright.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    mix64,
)

GAP_DECAY = 0.6
MAX_GAPS = 3

# Raising the normalized kernel to this power suppresses chance similarity and keeps it a kernel.
DEGREE = 4
# Resulting values below 0.001 are treated as 0, so each word matches only a few landmarks.
_MIN_COSINE = 0.001 ** (1 / DEGREE)
_MIN_EIGENVALUE = 0.01

_WORDS_PER_BATCH = 128
_FEATURE_BITS = 40


class SparseKernelMatrix(NamedTuple):
    """A sparse kernel matrix with one row per word and `width` columns, one per landmark."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `coefficients`."""
        terms = self.values * coefficients[self.columns]
        return np.bincount(
            parent_indices(self.lengths), terms, len(self.lengths)
        ).astype(float)

    def sums(self, rows: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
        """Return the dense sum of each row group, given the groups' concatenated row indices."""
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        flat_indices = (
            np.repeat(parent_indices(group_sizes), self.lengths[rows]) * self.width
            + self.columns[entries]
        )
        totals = np.bincount(
            flat_indices, self.values[entries], len(group_sizes) * self.width
        )
        return totals.astype(np.float32).reshape(-1, self.width)

    def dense(self) -> np.ndarray:
        """Convert the matrix to a dense array."""
        return self.sums(np.arange(len(self.lengths)), np.ones_like(self.lengths))


class Landmarks:
    """The reference words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[bytes]):
        self.words = list(words)
        rows, features, weights = extract_subsequences(self.words)
        order = np.argsort(features, kind="stable")
        self._rows = rows[order]
        self._weights = weights[order]
        self._firsts = find_run_starts(features[order])
        self._features = features[order][self._firsts]
        self._lengths = np.diff(self._firsts, append=len(order))

    def kernel(self, words: Sequence[bytes]) -> SparseKernelMatrix:
        """Compute the kernel value, in [0, 1], between each word and each landmark."""
        batch_starts = range(0, max(len(words), 1), _WORDS_PER_BATCH)
        batches = [
            self._compare(words[start : start + _WORDS_PER_BATCH])
            for start in batch_starts
        ]
        return SparseKernelMatrix(*map(np.concatenate, zip(*batches)), len(self.words))

    def nystrom_map(self) -> np.ndarray:
        """Return the map from kernel values to features whose dot products approximate them."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words).dense())
        is_stable = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def _compare(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, features, weights = extract_subsequences(words)
        positions = np.searchsorted(self._features[:-1], features)
        shared = np.flatnonzero(self._features[positions] == features)
        lengths = self._lengths[positions[shared]]
        matches = concat_ranges(self._firsts[positions[shared]], lengths)
        flat_indices = (
            np.repeat(rows[shared] * len(self.words), lengths) + self._rows[matches]
        )
        cosines = np.bincount(
            flat_indices, np.repeat(weights[shared], lengths) * self._weights[matches]
        )
        flat_indices = np.flatnonzero(cosines > _MIN_COSINE)
        rows, columns = np.divmod(flat_indices, len(self.words))
        return (
            np.bincount(rows, minlength=len(words)),
            columns,
            cosines[flat_indices] ** DEGREE,
        )


def extract_subsequences(
    words: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight of each subsequence, L2-normalized per word.

    Words are padded with a space on each side so that word boundaries count as characters.
    """
    padded = [f" {word.decode(errors='replace')} " for word in words]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    word_indices = parent_indices(np.fromiter(map(len, padded), np.int64))
    packed_keys = []
    for gaps in range(MAX_GAPS + 1):
        last_offset = gaps + 2
        starts = np.flatnonzero(
            word_indices[:-last_offset] == word_indices[last_offset:]
        )
        outer_chars = code_points[starts] << 42 | code_points[starts + last_offset]
        for middle_offset in range(1, last_offset):
            hashes = mix64(
                outer_chars | code_points[starts + middle_offset] << 21
            ) >> np.uint64(64 - _FEATURE_BITS)
            packed_keys.append(
                (word_indices[starts] << _FEATURE_BITS | hashes.view(np.int64)) << 4
                | gaps
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    run_starts = find_run_starts(packed_keys >> 4)
    weights = np.add.reduceat(
        (GAP_DECAY ** np.arange(16))[packed_keys & 15], run_starts
    )
    rows, features = np.divmod(packed_keys[run_starts] >> 4, 1 << _FEATURE_BITS)
    return (
        rows,
        features,
        weights / np.sqrt(np.bincount(rows, np.square(weights)))[rows],
    )


def fit_svm(
    features: np.ndarray, signs: np.ndarray, cost: float, start: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by Newton's method. Return the weights, bias last.

    See Keerthi and DeCoste, "A Modified Finite Newton Method for Fast Solution of Large Scale
    Linear SVMs" (2005).
    """
    signed_features = np.pad(features, [(0, 0), (0, 1)], constant_values=1)
    signed_features *= signs[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-6) / cost
    step_sizes = 0.7 ** np.arange(16)[:, None]

    weights = start
    margins = signed_features @ start.astype(signed_features.dtype)
    loss = np.inf
    for _ in range(50):
        support = signed_features[margins < 1]
        newton_weights = np.linalg.solve(
            support.T @ support + np.diag(penalty), support.sum(0, dtype=float)
        )
        trial_weights = weights + step_sizes * (newton_weights - weights)
        trial_margins = margins + step_sizes * (
            signed_features @ newton_weights.astype(signed_features.dtype) - margins
        )
        losses = np.square(trial_weights) @ penalty + np.square(
            np.maximum(1 - trial_margins, 0)
        ).sum(axis=1)
        if losses.min() > loss * (1 - 1e-3):
            break
        weights, margins, loss = (
            values[losses.argmin()] for values in (trial_weights, trial_margins, losses)
        )
    return weights
