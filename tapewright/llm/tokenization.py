"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

import json
import os
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapewright.llm.arrays import lengths_to_offsets
from tapewright.llm.id_cache import Encoded, TokenIdCache
from tapewright.llm.words import to_binary_array, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bit flags for the byte classes that may precede a split (first two) or follow it (last two).
_VISIBLE, _LETTER, _BLANK, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _VISIBLE * (32 < byte < 127)
    + _LETTER * bytes([byte]).isalpha()
    + _BLANK * (byte in b" \n")
    + _STOP * (byte in b".,")
    for byte in range(256)
)

# Latin letters up to U+017F, with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"
_WORDS_PER_CALL = 32
# A byte that never occurs in valid UTF-8.
_SEPARATOR = 0xFF

# A byte-level vocabulary maps visible bytes to themselves and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_LEVEL_ALPHABET = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


class TextEncoder:
    """Encode texts with a `tokenizers` file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The file is read on the driver and broadcast. A plain byte-level tokenizer never merges a
    visible character with the following whitespace, or a letter with a period, a comma or a lone
    line feed. For such tokenizers, texts are split at those boundaries and the pieces are cached;
    others encode whole texts. Either way, the ids match `encode(text, add_special_tokens=False)`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._by_words = _preserves_word_boundaries(config)
        self._separator_id = _separator_id(config)
        # Workers reuse a broadcast value across tasks, so any state added to it persists too.
        self._shared = spark.sparkContext.broadcast({"json": config_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_words:
            ids, counts = self._encode_singly(texts)
            return ids, lengths_to_offsets(counts)
        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        ids, counts = self._worker["cache"].encode(
            to_binary_array(data, boundaries), self._encode_pieces
        )
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    @property
    def _worker(self) -> dict:
        state = self._shared.value
        if "cache" not in state:
            tokenizer = Tokenizer.from_str(state["json"])
            state.update(
                whole=tokenizer,
                model_only=Tokenizer(tokenizer.model),
                cache=TokenIdCache(),
            )
        return state

    def _encode_pieces(self, pieces: pa.Array) -> Encoded:
        if self._separator_id is None:
            return self._encode_singly(pieces)
        is_plain = pc.match_substring_regex(
            pieces.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        counts = np.empty(len(pieces), np.int64)
        plain_ids, counts[is_plain] = self._encode_together(pieces.filter(is_plain))
        other_ids, counts[~is_plain] = self._encode_singly(pieces.filter(~is_plain))
        ids = np.empty(counts.sum(), np.uint32)
        is_plain_token = np.repeat(is_plain, counts)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, counts

    def _encode_singly(self, texts: pa.Array) -> Encoded:
        tokenizer = self._worker["whole"]
        ids = array("I")
        offsets = [0]
        for text in texts.cast(pa.large_string()).to_pylist():
            ids.fromlist(tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return np.asarray(ids), np.diff(offsets)

    def _encode_together(self, words: pa.Array) -> Encoded:
        """Encode plain words in separator-delimited batches, as they need no pre-tokenization."""
        (data, offsets), model, ids = (
            to_utf8_buffers(words),
            self._worker["model_only"],
            array("I"),
        )
        byte_level_text = (
            _BYTE_LEVEL_ALPHABET[np.insert(data, offsets[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL]
        for start, end in pairwise([*batch_starts.tolist(), len(byte_level_text)]):
            ids.fromlist(model.encode(byte_level_text[start:end]).ids)
        ids = np.asarray(ids)
        is_separator = ids == self._separator_id
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _separator_id(config: dict) -> int | None:
    """Return the id of `_SEPARATOR` if the model is plain BPE and never merges it, else None."""
    model = config["model"]
    symbol = chr(_BYTE_LEVEL_ALPHABET[_SEPARATOR])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if "merges" not in model or any(map(model.get, unsupported_options)):
        return None
    is_standalone = [token for token in model["vocab"] if symbol in token] == [symbol]
    return model["vocab"][symbol] if is_standalone else None


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
            for token in config.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES), np.uint8
    ).copy()
    # Two-byte characters from U+00C0 upward are never whitespace.
    byte_classes[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[:-1] & (byte_classes[1:] // _BLANK)
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & (byte_classes[1:] & _LETTER > 0)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
