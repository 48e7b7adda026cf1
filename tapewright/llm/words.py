"""Vectorized word splitting and hashing for chunks of texts, avoiding a Python object per word."""

import string
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

from tapewright.llm.arrays import parent_indices, concat_ranges, mix64

# Split modes, as byte-to-class lookup tables. A word is a run of bytes of the same nonzero class.
# Whitespace means the space and the characters from tab to carriage return.
SPLIT_ON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
SPLIT_ON_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
SPLIT_KEEP_PUNCTUATION = bytes(map(sum, zip(SPLIT_ON_WHITESPACE, SPLIT_ON_PUNCTUATION)))

# Bit masks that select the lowest 0 to 8 bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_HASH_BASE = 0x9E3779B97F4A7C15


def to_utf8_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode a binary array, returning the distinct values and each value's index."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


class Words:
    """The words in a batch of texts, in order.

    `starts` and `ends` are byte offsets into `data`, the concatenated texts. Text `i` has
    `counts[i]` words, starting at word index `offsets[i]`.
    """

    def __init__(self, texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE):
        self.data, text_offsets = to_utf8_buffers(texts)
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        in_word = byte_classes != 0
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word. Words up to 16 bytes are hashed by their first and last 8."""
        padded = self.data.tobytes() + bytes(8)
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        masks = LOW_BYTE_MASKS.take(lengths, mode="clip")
        head = uint64_view[self.starts] & masks
        tail = uint64_view[np.maximum(self.starts, self.ends - 8)] & masks
        hashes = mix64(
            mix64(head) + tail + lengths.view(np.uint64) * np.uint64(_HASH_BASE)
        )
        long_indices = np.flatnonzero(lengths > 16)
        byte_ranges = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = [
            xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in byte_ranges
        ]
        return hashes

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of `width` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def fingerprints(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of the `widths` words beginning at each start index."""
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, n_words), out=prefix_sums[1:])
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), n_words)
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )


class WordCache:
    """A bounded cache of expensive per-word results, local to each Python worker.

    The store is a broadcast value only because workers reuse those across tasks. When it is full,
    the newer half is evicted, as frequent words tend to be seen first.
    """

    def __init__(
        self, spark: SparkSession, capacity: int = 1 << 20, max_word_bytes: int = 64
    ):
        self._store = spark.sparkContext.broadcast({})
        self._capacity = capacity
        self._longest_word = max_word_bytes

    def map(
        self, compute: Callable[[list[bytes]], Iterable], words: list[bytes]
    ) -> list:
        """Return a result for each of the distinct `words`, passing cache misses to `compute`."""
        cache = self._store.value
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity // 2):
                cache.popitem()
        results = list(map(cache.get, words))
        misses = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(misses, compute([words[index] for index in misses])):
            results[index] = result
            if len(words[index]) <= self._longest_word:
                cache[words[index]] = result
        return results


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
