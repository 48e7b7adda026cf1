"""Tests for toxicity scoring. The texts and insults defined here are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tapewright.llm import queries
from tapewright.llm.string_kernel import DEGREE, GAP_DECAY, MAX_GAPS, Landmarks, fit_svm
from tapewright.llm.toxicity import score_toxicity, train_toxicity
from tapewright.runtime import metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    records,
    snapshot_labels,
)
from tests.support import data_dir

INSULTS = ["dunderhead", "nitwit", "blockhead", "schwächling"]


def make_labels(spark, rows):
    return metadata_table(spark, rows, "doc_id long, toxic int")


def scores(spark, model, texts):
    scored = collect_by_doc_id(
        score_toxicity(make_corpus(spark, enumerate(texts)), model)
    )
    return [scored[doc_id]["score"] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(600):
        insult = "" if doc_id % 4 else rng.choice(INSULTS)
        texts[doc_id] = (
            f"{generate_prose(rng, rng.randrange(40))} {insult} {generate_prose(rng, 5)}"
        )
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in texts),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return train_toxicity(
        make_corpus(spark, texts | {5: None}), make_labels(spark, labels), max_texts=500
    )


def test_kernel_matches_sum_over_all_gapped_subsequences():
    def compute_features(word):
        weights, padded = Counter(), f" {word} "
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_GAPS:
                weights[padded[i], padded[j], padded[k]] += GAP_DECAY ** (k - i - 2)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    words = ["nitwit", "nixtwit", "a", "wït", "aaaaaaaa", "twit" * 30]
    expected = [
        [
            sum(
                w * other_features.get(key, 0)
                for key, w in compute_features(word).items()
            )
            for word in words
        ]
        for other_features in map(compute_features, words)
    ]
    landmarks = Landmarks([word.encode() for word in words])
    kernel = landmarks.kernel(landmarks.words).dense()
    assert np.allclose(kernel, np.power(expected, DEGREE), atol=1e-3)
    nystrom_features = kernel @ landmarks.nystrom_map()
    assert np.allclose(nystrom_features @ nystrom_features.T, kernel, atol=1e-4)


def test_svm_finds_maximum_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    labels = np.array([-1, -1, 1, 1])
    assert fit_svm(points, labels, 1e4, np.zeros(2)) == pytest.approx([1, -2], abs=0.01)


def test_detects_obfuscated_insults_at_any_position(spark, model):
    rng = random.Random(2)
    obfuscated = [
        "NITWIT!",
        "dunderxhead",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "schwächlling",
    ]
    toxic = [
        f"{generate_prose(rng, 30)} {insult} {generate_prose(rng, 30)}"
        for insult in [*obfuscated, "dunderhed"]
    ]
    toxic.append(f"{generate_prose(rng, 80_000)} blockhead")
    clean = [generate_prose(rng, 80_000), "head block wit", *EDGE_CASE_TEXTS]
    actual = scores(spark, model, toxic + clean)
    assert min(actual[: len(toxic)]) > 0.5 and max(actual[len(toxic) :]) < 0.2
    assert actual[len(toxic) + 2] == actual[len(toxic) + 3] == min(actual) > 0


def test_handles_duplicate_rows_empty_text_and_empty_input(spark, model):
    first, second = records(
        score_toxicity(make_corpus(spark, [(1, ""), (1, ""), (None, "a")]), model)
    )
    assert first == second
    assert score_toxicity(make_corpus(spark, {}), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 0)], 1 / 3)]
)
def test_score_is_constant_when_a_class_has_no_words(spark, labels, score):
    model = train_toxicity(
        make_corpus(spark, {1: "some words", 2: None}), make_labels(spark, labels)
    )
    assert scores(spark, model, ["some words", None]) == pytest.approx(
        [score] * 2, abs=1e-6
    )


def test_conflicting_labels_give_score_near_class_prior(spark):
    docs = make_corpus(spark, {1: "same words", 2: "same words"})
    model = train_toxicity(docs, make_labels(spark, [(1, 1), (2, 0)]))
    assert scores(spark, model, ["same words"]) == pytest.approx([0.45], abs=0.15)


def test_query_is_accurate_on_held_out_labels(spark):
    scored = collect_by_doc_id(queries.toxicity_scores(spark, data_dir("sf0.1")))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = snapshot_labels("toxic", "sf0.1").items()
    confusion = Counter(
        (y, scored[doc]["predicted"]) for doc, y in labels if scored[doc]["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )
