import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapewright.llm import queries
from tapewright.llm.id_cache import TokenIdCache
from tapewright.llm.packing import pack_documents, build_training_sequences
from tapewright.llm.tokenization import DEFAULT_TOKENIZER, TextEncoder
from tapewright.runtime import metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    records,
    snapshot_texts,
)
from tests.support import to_multiset, data_dir


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    for group in groups.values():
        lengths = [piece["length"] for piece in group]
        assert min(lengths) > 0
        assert [piece[sort_key] for piece in group] == [0, *accumulate(lengths[:-1])]
    return groups


def sequence_lengths(pieces, texts, window):
    """Return sequence lengths after asserting that each token is packed once, with no gaps or overflow."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert set(pieces_by_doc) == set(texts)
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert sum(piece["length"] for piece in doc_pieces) == len(ids)
        for piece in doc_pieces:
            expected_crc = zlib.crc32(
                as_bytes(ids[piece["start"] : piece["start"] + piece["length"]])
            )
            actual_crc = (
                zlib.crc32(piece["ids"]) if "ids" in piece else piece["ids_crc32"]
            )
            assert (actual_crc, piece["doc_tokens"]) == (expected_crc, len(ids))
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    lengths = [sum(piece["length"] for piece in sequence) for sequence in sequences]
    assert max(lengths) <= window
    return lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(spark, name):
    rng = random.Random(4)
    parts = [*"ab.,'s1éł×  \n\n\t\r\x85\xa0 　\x1c字😀", "'ll", "...", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    path = tokenizer_path(name)
    encoder = TextEncoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    for batch in texts[:9000], texts[9000:], ["", ""]:
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_batch_encoding_alphabetic_words_preserves_per_word_token_ids(spark):
    rng = random.Random(7)
    letters = [chr(code) for code in range(0x180) if chr(code).isalpha()] + [
        *"etaoin" * 60
    ]
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 25))) for _ in range(5000)]
    texts = [*words, " ".join(words), "a" * 100_000]
    ids, offsets = TextEncoder(spark).encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    "slot_bits, pool_size", [(0, 10**6), (4, 10), (4, 3000), (20, 10**6)]
)
def test_cache_returns_correct_ids_despite_collisions_or_full_pool(
    slot_bits, pool_size
):
    rng = random.Random(8)
    cache = TokenIdCache(slot_bits, pool_size)
    cache_misses = []
    similar_pieces = [
        b"\0" * size + suffix for size in range(20) for suffix in (b"", b"a", b"\x10")
    ]

    def encode_bytes_as_ids(pieces):
        pieces = pieces.to_pylist()
        cache_misses.extend(pieces)
        return np.frombuffer(b"".join(pieces), np.uint8), np.array(
            [*map(len, pieces)], np.int64
        )

    for _ in range(30):
        pieces = rng.choices(similar_pieces, k=rng.randrange(100))
        ids, counts = cache.encode(
            pa.array(pieces, pa.large_binary()), encode_bytes_as_ids
        )
        assert (bytes(ids.tolist()), counts.tolist()) == (
            b"".join(pieces),
            [*map(len, pieces)],
        )
    assert (cache_misses.count(b"a") == 1) == (slot_bits == 20)


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, capsys):
    rng = random.Random(5)
    texts = dict(enumerate([*EDGE_CASE_TEXTS, " a" * 63, *["same text"] * 200]))
    texts |= {n: generate_prose(rng, rng.randrange(60)) for n in range(300, 400)}
    docs = make_corpus(spark, [*texts.items(), (3, "one"), (None, "nameless")])
    pieces = records(pack_documents(docs, window=64, shard_bytes=20_000))
    lengths = sequence_lengths(pieces, texts, 64)
    n_shards = len({piece["sequence_id"] >> 32 for piece in pieces})
    assert n_shards > 3 and sum(length < 64 for length in lengths) <= n_shards
    repartitioned_result = pack_documents(
        docs.repartition(7), window=64, shard_bytes=20_000
    )
    assert to_multiset(repartitioned_result) == to_multiset(
        piece.values() for piece in pieces
    )
    repartitioned_result.explain()
    assert "hashpartitioning(shard" not in capsys.readouterr().out


def test_documents_on_the_same_topic_are_packed_together(spark):
    rng = random.Random(6)
    topics = [[f"{name}{n}" for n in range(12)] for name in "abcdefgh"]
    texts = {n: "the " + " of ".join(rng.sample(topics[n % 8], 6)) for n in range(800)}
    pieces = records(pack_documents(make_corpus(spark, texts), window=128))
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    n_mixed = sum(
        len({piece["doc_id"] % 8 for piece in sequence}) > 1 for sequence in sequences
    )
    assert len(sequences) > 100 and n_mixed <= 10


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [
        (1, 2, 1, as_bytes([7])),
        (1, 0, 2, as_bytes([5, 6])),
        (2, 0, 2, as_bytes([8, 0])),
    ]
    pieces = metadata_table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [(1, 3, as_bytes([5, 6, 7, 300, 300, 300])), (2, 2, as_bytes([8, 0]))]
    assert to_multiset(
        build_training_sequences(pieces, window=6, pad_id=300)
    ) == to_multiset(expected)


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(spark, texts):
    expected = [(doc_id, 0, 1, as_bytes([0]), 1, 0, 0) for doc_id in texts]
    assert to_multiset(pack_documents(make_corpus(spark, texts))) == to_multiset(
        expected
    )


def test_query_packs_every_token_once_with_minimal_padding(spark):
    pieces = records(queries.retrieval_packing(spark, data_dir("sf0.01")))
    assert np.mean(sequence_lengths(pieces, snapshot_texts(), 1024)) > 1020
