"""A token id cache for text pieces, with vectorized lookups that avoid a per-piece Python loop."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tapewright.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from tapewright.llm.words import LOW_BYTE_MASKS, to_utf8_buffers

# The concatenated token ids of a batch of pieces, and the token count of each piece.
Encoded = tuple[np.ndarray, np.ndarray]

_MAX_PIECE_BYTES = 15


class TokenIdCache:
    """A fixed-size, direct-mapped cache in which a new piece evicts the entry in its slot.

    Each slot stores the piece's bytes, so collisions never cause false hits, and the location of
    its ids in a pool. The cache resets when the pool is full. No piece may have more ids than bytes.
    """

    def __init__(self, slot_bits: int = 22, pool_size: int = 1 << 23):
        self._slot_bits = slot_bits
        self._pool_size = pool_size
        self._start_anew(0)

    def encode(
        self, pieces: pa.Array, encode_fn: Callable[[pa.Array], Encoded]
    ) -> Encoded:
        """Encode pieces, passing distinct misses (including oversized pieces) to `encode_fn`."""
        data, offsets = to_utf8_buffers(pieces)
        if self._n_pooled + len(data) > len(self._pool):
            self._start_anew(len(data))
        head, tail = _pack_cache_keys(data, offsets)
        is_cacheable = np.diff(offsets) <= _MAX_PIECE_BYTES
        slots = mix64(head + mix64(tail)).view(np.int64) & len(self._table) - 1
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            ~is_cacheable | (entries[:, 0] != head) | (entries[:, 1] != tail)
        )

        uncached = pieces.take(misses).dictionary_encode()
        spans = self._add_to_pool(*encode_fn(uncached.dictionary))[
            uncached.indices.to_numpy()
        ]
        entries[misses] = np.column_stack([head[misses], tail[misses], spans])
        cacheable_misses = misses[is_cacheable[misses]]
        unique_slots, first_indices = np.unique(
            slots[cacheable_misses], return_index=True
        )
        self._table[unique_slots] = entries[cacheable_misses[first_indices]]

        spans = entries[:, 2].astype(np.int64)
        counts = spans & 0xFFFFFFFF
        return self._pool[concat_ranges(spans >> 32, counts)], counts

    def _start_anew(self, min_capacity: int) -> None:
        self._table = np.zeros((1 << self._slot_bits, 3), np.uint64)
        self._pool = np.empty(max(self._pool_size, min_capacity), np.uint32)
        self._n_pooled = 0

    def _add_to_pool(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Append ids and return each piece's span: offset in the high 32 bits, count in the low."""
        offsets = self._n_pooled + lengths_to_offsets(counts)
        self._pool[offsets[0] : offsets[-1]] = ids
        self._n_pooled = offsets[-1]
        return (offsets[:-1] << 32 | counts).view(np.uint64)


def _pack_cache_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each short piece into two uint64s. The last byte encodes its length and is never 0."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(len(data) + 9, "<u8", data.tobytes() + bytes(16), strides=1)
    head = windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    tail = windows[starts + 8] & LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
    return head, tail | (lengths + 1 << 56).view(np.uint64)
