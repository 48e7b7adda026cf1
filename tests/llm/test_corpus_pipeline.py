"""Corpus pipeline tests. The low-quality documents and the credential are synthetic test data."""

import random
from collections import Counter
from functools import partial

import corpus_pipeline
from tapewright.llm.frames import store
from tapewright.llm.packing import pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_prose(rng, 120) for doc_id in range(200)}
    texts[150] += " password = made-up-for-the-test"
    low_quality_texts = [
        *EDGE_CASE_TEXTS,
        texts[1].replace(" ", "### "),
        "again and again " * 40,
    ]
    texts |= {300: texts[151], 301: texts[152] + " more"} | dict(
        enumerate(low_quality_texts, 400)
    )
    rows = [
        (n, text, None, "hot" if n < 144 else ["a", None][n % 2])
        for n, text in texts.items()
    ]
    docs_df = make_corpus(spark, [*rows, (None, texts[0])]).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )

    results, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes + (
            [("stream_slot", "bigint")] if name == "packing" else []
        )
        docs_df = store(stage(spark, docs_df, "unused"), name)
        results.append(collect_by_doc_id(docs_df))
    filtered, deduplicated, redacted, mixed, packed = results

    assert set(filtered) == {*range(200), 300, 301}
    assert set(deduplicated) == set(range(200))
    assert [
        doc_id for doc_id in redacted if redacted[doc_id] != deduplicated[doc_id]
    ] == [150]
    assert redacted[150]["text"].endswith("password = [REDACTED]")
    assert redacted[150]["n_chars"] == len(redacted[150]["text"])
    assert Counter(row["source"] for row in mixed.values()) == {
        "hot": 144,
        "a": 28,
        None: 28,
    }
    assert Counter(row.pop("stream_slot") for row in mixed.values()) == dict.fromkeys(
        range(50), 4
    )
    assert mixed == redacted
    assert set(packed) == set(mixed)


def test_packing_preserves_source_mixture(spark, monkeypatch):
    rng = random.Random(2)
    syllables = {"large": "ba ke lo", "small": "zu xi qo"}
    sources = ["large"] * 180 + ["small"] * 60
    rows = [
        (n, generate_prose(rng, 40, syllables[name]), None, name)
        for n, name in enumerate(sources)
    ]
    pack_into_small_shards = partial(pack_documents, shard_bytes=20_000)
    monkeypatch.setattr(corpus_pipeline, "pack_documents", pack_into_small_shards)

    mixed_df = store(
        corpus_pipeline.mix(spark, make_corpus(spark, rows), "unused"), "mixed"
    )
    packed = collect_by_doc_id(corpus_pipeline.pack(spark, mixed_df, "unused"))
    shards = {doc_id: row["sequence_id"] >> 32 for doc_id, row in packed.items()}

    assert len(shards) == 240 and max(shards.values()) >= 4
    for last_shard in set(shards.values()):
        source_counts = Counter(
            sources[doc_id] for doc_id, shard in shards.items() if shard <= last_shard
        )
        assert abs(source_counts["small"] - source_counts.total() / 4) < 4
    mixed_by_id = collect_by_doc_id(mixed_df)
    slot_shard_pairs = sorted(
        (mixed_by_id[doc_id]["stream_slot"], shard) for doc_id, shard in shards.items()
    )
    assert [shard for _, shard in slot_shard_pairs] == sorted(shards.values())


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    make_corpus(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
