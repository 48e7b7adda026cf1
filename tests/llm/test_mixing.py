import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tapewright.llm import mixing, pfair, queries
from tapewright.llm.mixing import sort_in_stream_order, mix_sources
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, records
from tests.support import to_multiset, data_dir, largest_task_share


def assert_proportionate(stream, weights):
    slot_counts = Counter()
    for prefix_length, source in enumerate(stream, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[other] - weights[other] * prefix_length) < 1
            for other in weights
        )


def get_source_sequence(assignments):
    slots = dict(
        sorted({(row["slot"], row["source"]) for row in assignments if row["kept"]})
    )
    assert list(slots) == list(range(len(slots)))
    return slots.values()


def brute_force_schedule(shares):
    """Return the source index for each slot in a period, applying earliest-deadline-first directly."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    slot_counts = Counter()
    stream = []
    for slot in range(sum(shares)):
        ready = [
            n
            for n, weight in enumerate(weights)
            if math.floor(slot_counts[n] / weight) <= slot
        ]
        stream.append(
            min(ready, key=lambda n: math.ceil((slot_counts[n] + 1) / weights[n]))
        )
        slot_counts[stream[-1]] += 1
    return stream


def test_every_source_stays_within_one_block_of_its_share():
    rng = random.Random(1)
    for _ in range(200):
        shares = {n: rng.choice([1, 1, 2, 3, 7, 40]) for n in range(rng.randint(1, 12))}
        period = sum(shares.values())
        stream = [
            assignment.owner
            for assignment in pfair.Period(shares.values()).serve(0, period)
        ]
        assert stream == brute_force_schedule(list(shares.values()))
        assert_proportionate(
            2 * stream, {n: Fraction(shares[n], period) for n in shares}
        )


def test_schedule_can_resume_from_any_slot():
    rng = random.Random(2)
    for _ in range(300):
        period = pfair.Period(
            rng.choices([1, 1, 2, 3, 7, 11, 40], k=rng.randint(1, 12))
        )
        full_schedule = list(period.serve(0, period.length))
        for start_slot in range(1, period.length):
            pending = period.waiting(period.rooms(0, start_slot))
            assert (
                list(period.serve(start_slot, period.length, pending))
                == full_schedule[start_slot:]
            )


@pytest.mark.parametrize("stretch", [1, 7, 64, None])
def test_schedule_is_independent_of_chunk_size(spark, stretch):
    shares = [1, 211, 2, 1, 3, 97, 1, 5, 1, 40, 2, 13, 1]
    rows = records(pfair.build_schedule(spark, shares, stretch).orderBy("slot"))
    assert [(row["slot"], row["owner"]) for row in rows] == list(
        enumerate(brute_force_schedule(shares))
    )


def test_weights_convert_to_integer_shares_and_large_sources_are_capped():
    assert mixing.to_integer_shares({"a": 0.6, "b": 0.3, "c": 0}) == {"a": 2, "b": 1}
    assert mixing.to_integer_shares({"a": 1e9, "b": 1}) == {
        "a": mixing.SHORT_PERIOD,
        "b": 1,
    }
    assert mixing.compute_unimax_weights({"a": 70, "b": 25, "c": 5}, 0.6) == {
        "a": 30,
        "b": 25,
        "c": 5,
    }
    with pytest.raises(ValueError, match="negative"):
        mixing.to_integer_shares({"a": -1})


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    sources = ["hot"] * 900 + ["small"] * 60 + [None] * 200 + ["unwanted"] * 5
    docs = make_corpus(
        spark, [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]
    )
    weights = {"hot": 0.5, "small": 0.3, None: 0.2}
    assignments = records(mix_sources(docs, weights | {"absent": 9}, block_size=2))
    assert_proportionate(get_source_sequence(assignments), weights)
    kept_counts = Counter(row["source"] for row in assignments if row["kept"])
    assert (
        kept_counts["small"] == 60
        and 100 <= kept_counts["hot"] <= 102
        and len(assignments) == len(sources)
    )
    for row in assignments:
        assert (
            row["source"] == "unwanted"
            or row["release"] <= row["slot"] < row["deadline"]
        )
    repartitioned_result = mix_sources(docs.repartition(5), weights, block_size=2)
    assert to_multiset(repartitioned_result) == to_multiset(
        row.values() for row in assignments
    )


def test_blocks_can_be_measured_in_characters(spark):
    rows = [(n, "x" * 10, None, "a") for n in range(50)] + [(99, None, None, "b")]
    rows += [(n, "x" * 50, None, "b") for n in range(50, 90)]
    docs = make_corpus(spark, rows)
    assignments = mix_sources(
        docs, {"a": 1, "b": 1}, block_size=100, size=length("text")
    )
    counts = assignments.filter("kept AND doc_id != 99").groupBy("source").count()
    assert to_multiset(counts) == to_multiset([("a", 50), ("b", 10)])


def test_edge_case_rows_are_sorted_in_stream_order_with_all_columns(spark):
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = make_corpus(spark, [*rows, (None, "nameless"), *[(9, "twice")] * 2])
    stream = records(
        sort_in_stream_order(docs, mix_sources(docs, budget=1, block_size=1))
    )
    assert to_multiset(row.values() for row in stream) == to_multiset(
        docs.dropna(subset="doc_id")
    )
    assert "".join(row["source"] or "" for row in stream) == "ababab"


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_corpus(spark, {})).collect() == []


def test_keeps_no_documents_without_a_weighted_source(spark):
    [row] = records(mix_sources(make_corpus(spark, {1: "text"}), {"absent": 1}))
    assert (row["weight"], row["slot"], row["kept"]) == (0, None, False)


def test_query_assigns_every_document_a_unique_position(spark):
    assignments = records(queries.source_mixing(spark, data_dir("sf0.01")))
    assert (
        len({(row["slot"], row["offset"]) for row in assignments})
        == len(assignments)
        == 1000
    )
    assert_proportionate(
        get_source_sequence(assignments),
        {row["source"]: row["weight"] for row in assignments},
    )


def test_query_keeps_every_document(spark):
    assert (
        queries.source_mixing(spark, data_dir("sf0.01")).filter("kept").count() == 1000
    )


@pytest.mark.parametrize("sizes", [[100], [40, 40, 40], [203, 37, 1]])
def test_mixing_stage_keeps_every_document(spark, sizes):
    sources = [f"source{n}" for n, size in enumerate(sizes) for _ in range(size)]
    docs = make_corpus(
        spark, [(doc_id, "text", None, source) for doc_id, source in enumerate(sources)]
    )
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.dtypes == [*docs.dtypes, ("stream_slot", "bigint")]
    assert to_multiset(
        mixed.filter("stream_slot >= 0").drop("stream_slot")
    ) == to_multiset(docs)


@pytest.mark.parametrize(
    "options, largest", [({}, 199_995), ({"budget": 0.8}, 139_995)]
)
def test_long_stream_has_exact_weights_and_contiguous_slots(spark, options, largest):
    source_expr = "CASE WHEN id = 0 THEN 'lone' WHEN id < 8 THEN 'few' WHEN id % 3 = 0 THEN 'a' END"
    docs = spark.range(300_000).selectExpr("id AS doc_id", f"{source_expr} AS source")
    assignments = mix_sources(docs, block_size=1, **options)
    stream = get_source_sequence(records(assignments.select("source", "slot", "kept")))
    expected_counts = {"lone": 1, "few": 7, "a": 99_997, None: largest}
    assert Counter(stream) == expected_counts
    assert_proportionate(
        stream,
        {source: Fraction(n, len(stream)) for source, n in expected_counts.items()},
    )


def test_schedules_tens_of_thousands_of_sources_within_deadlines(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, -1, id) AS source"
    )
    assignments = mix_sources(docs, budget=1, block_size=1)
    assert sorted(assignments.filter("kept").toArrow()["slot"].to_pylist()) == list(
        range(60_000)
    )
    assert assignments.filter("slot < release OR slot >= deadline").isEmpty()


def test_large_source_with_tiny_weight_does_not_cause_task_skew(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', 'a') AS source"
    )
    assignments = mix_sources(docs, {"hot": 1, "a": 65_535}, block_size=1)
    assert assignments.count() == 30_000 and largest_task_share(assignments) < 0.2
