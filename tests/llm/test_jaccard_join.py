import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tapewright.llm import jaccard_join, queries
from tapewright.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tapewright.llm.shingle_sets import SizeBands, find_spanning_edges
from tapewright.runtime import metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    snapshot_texts,
    words_of,
)
from tests.support import to_multiset, data_dir


def all_pairs_groups(texts, width, percent):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if group_ids[a] != group_ids[b] and (overlap := len(shingles_a & shingles_b)):
            if 100 * overlap >= percent * (len(shingles_a) + len(shingles_b) - overlap):
                low, high = sorted([group_ids[a], group_ids[b]])
                group_ids = {
                    member: low if group_id == high else group_id
                    for member, group_id in group_ids.items()
                }
    return [(doc_id, len(shingle_sets[doc_id]), group_ids[doc_id]) for doc_id in texts]


def apply_random_edits(rng, text, n_edits):
    words = words_of(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = words_of(
            generate_prose(rng, rng.randrange(2))
        )
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(1, 50), (2, 80), (4, 85)])
def test_groups_of_randomly_edited_texts_match_brute_force(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 4)
    rng, texts = random.Random(percent), []
    for length in [2, 5, 9, 14, 22, 40, 63, 95, 140] * 3:
        variants = [generate_prose(rng, length)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 2 + length // width // 6)
                )
            )
        texts += variants
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -100))
    actual = find_near_duplicate_groups(make_corpus(spark, texts), width, percent / 100)
    assert to_multiset(actual) == to_multiset(all_pairs_groups(texts, width, percent))


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = [f"w{n}" for n in range(20)]
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2)) | {20: "ONE", 21: "É", 22: "é"}
    texts |= {30: " ".join(words), 31: " ".join(words[:17]), 32: " ".join(words[4:])}
    rows = [*texts.items(), (21, "É"), (31, texts[31]), (None, "one")]
    expected = all_pairs_groups(texts, 1, 85)
    assert {(31, 17, 30), (32, 16, 32), (20, 1, 3), (22, 1, 22), (7, 0, 7)} <= set(
        expected
    )
    assert to_multiset(
        find_near_duplicate_groups(make_corpus(spark, rows), 1, 0.85)
    ) == to_multiset(expected)


def test_deduplicates_large_group_and_very_long_texts(spark):
    rng = random.Random(3)
    original = generate_prose(rng, 200)
    long_text = generate_prose(rng, 50_000)
    texts = {n: apply_random_edits(rng, original, n % 2) for n in range(5, 2000)}
    docs = make_corpus(
        spark,
        texts
        | {
            1: long_text,
            2: apply_random_edits(rng, long_text, 99),
            3: generate_prose(rng, 200),
            4: None,
        },
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("doc_id IN (1, 3, 4, 5)")
    )


def test_similar_sets_are_grouped_when_their_leader_has_no_candidates(
    spark, monkeypatch
):
    # Set 3 is the leader of posting list 7, which sets 1 and 2 probe. It probes list 8, which is empty.
    rows = [(1, 1.0, 7), (2, 1.0, 7), (3, 9.0, 8)]
    plans = metadata_table(spark, rows, "id long, centrality double, probe long")
    plans = plans.selectExpr(
        "id", "centrality", "array(7L) AS postings", "array(probe) AS probes"
    )
    monkeypatch.setattr(jaccard_join, "_allocate", lambda *_: plans)
    monkeypatch.setattr(jaccard_join, "_loners", lambda df, *_: df.limit(0))
    texts = {1: "a b c d e f g h i", 2: "a b c d e f g h i j", 3: "a b c t u v w x y z"}
    actual = find_near_duplicate_groups(make_corpus(spark, texts), 1, 0.8)
    assert to_multiset(actual) == to_multiset(all_pairs_groups(texts, 1, 80))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, {})).collect() == []


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
def test_similar_sized_sets_share_a_band_with_enough_segments(threshold):
    bands = SizeBands(threshold)
    sizes = np.arange(1, 400)
    small, large = (grid.ravel() for grid in np.meshgrid(sizes, sizes))
    is_candidate = (small <= large) & (
        small * threshold.denominator >= large * threshold.numerator
    )
    (small_first_band, small_n_bands), (large_first_band, large_n_bands) = map(
        bands.entered, (small[is_candidate], large[is_candidate])
    )
    primary_band = small_first_band + small_n_bands - 1
    assert ((large_first_band <= primary_band) & (large_n_bands <= 2)).all()
    assert (
        bands.budgets(large[is_candidate], primary_band)
        <= bands.n_segments[primary_band]
    ).all()


def test_spanning_edges_point_to_minimum_id_of_each_component():
    edges = find_spanning_edges(
        np.array([9, 7, 5, 4, 8, 9]), np.array([7, 5, 2, 8, 8, 2])
    )
    assert list(zip(*edges)) == [(5, 2), (7, 2), (8, 4), (9, 2)]


def test_query_matches_brute_force(spark):
    expected = all_pairs_groups(snapshot_texts(), 4, 85)
    assert to_multiset(queries.jaccard_join(spark, data_dir("sf0.01"))) == to_multiset(
        expected
    )
