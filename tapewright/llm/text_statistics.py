"""Text statistics for distinguishing prose from lists, all-caps text, markup and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tapewright.llm.arrays import interval_mask, parent_indices, find_run_starts, mix64
from tapewright.llm.frames import map_chunks, select_texts
from tapewright.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_ON_PUNCTUATION,
    Words,
    to_utf8_buffers,
)

REPEAT_WINDOW = 5

_BYTES = np.arange(256)
_IS_WORD_BYTE = np.frombuffer(SPLIT_ON_WHITESPACE, bool)

# The byte values included in each character count. A code point is counted at its first byte.
_BYTE_MASKS = {
    "word_chars": _IS_WORD_BYTE & (_BYTES >> 6 != 2),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "n_punctuation": _IS_WORD_BYTE & ~np.frombuffer(SPLIT_ON_PUNCTUATION, bool),
}
STATISTICS = (
    "n_words",
    *_BYTE_MASKS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def compute_text_statistics(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return `doc_id`, `extra_cols` and the following counts per row, all 0 for a null text.

    - `n_words`: whitespace-delimited words. `word_chars`: code points in those words.
    - `n_symbols`: characters among `#*$%&|<>`. `n_capitals` and `n_punctuation` count ASCII only.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier one.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `n_stutters`: words identical to the previous word.
    """
    texts = select_texts(docs, *extra_cols)
    passthrough_cols = {name: dtype for name, dtype in texts.dtypes if name != "text"}

    def compute_counts(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        return [
            *(chunk[name] for name in passthrough_cols),
            words.counts,
            *_count_characters(chunk["text"]),
            *zip(*map(_count_lines, chunk["text"].cast(pa.large_binary()).to_pylist())),
            _count_repeated_words(words),
            _count_consecutive_repeats(words),
        ]

    output_cols = passthrough_cols | dict.fromkeys(STATISTICS, "long")
    return map_chunks(
        texts, compute_counts, ", ".join(map(" ".join, output_cols.items()))
    )


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    histograms = np.bincount(
        parent_indices(np.diff(offsets)) << 8 | data, minlength=256 * len(texts)
    )
    return [histograms.reshape(-1, 256) @ mask for mask in _BYTE_MASKS.values()]


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = words.fingerprints(starts, REPEAT_WINDOW) + mix64(
        words.rows[starts]
    )
    order = np.argsort(window_hashes)
    counts = np.diff(find_run_starts(window_hashes[order]), append=len(order))
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    is_repeated = interval_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.rows)
    )
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    bigram_starts = words.window_starts(2)
    repeat_starts = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    return np.bincount(words.rows[repeat_starts], minlength=len(words.counts))
