"""Tests for the quality rules. The low-quality texts defined here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tapewright.llm import queries
from tapewright.llm.quality_rules import FEATURES, evaluate_quality, find_mcd_subset
from tapewright.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    snapshot_labels,
    snapshot_texts,
    words_of,
)
from tests.support import to_multiset, data_dir

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng, parts = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "é😀",
        "<#",
        "\n",
        "\r\n",
        " ",
        "\x1c",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n % 90)) for n in range(600)),
    ]
    actual = compute_text_statistics(make_corpus(spark, enumerate(texts))).select(
        "doc_id", *COUNTS
    )
    assert to_multiset(actual) == to_multiset(
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    )


def test_mcd_subset_excludes_outliers_at_one_third_contamination():
    points = np.random.default_rng(2).normal(size=(300, len(FEATURES)))
    points[200:, 2:4] += 12
    assert find_mcd_subset(points, 180).max() < 200


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(3)

    def generate_table_text():
        return generate_prose(rng, rng.randint(40, 200)).replace(" ", " | ")

    inliers = [
        (generate_prose(rng, rng.randint(10, 400)), "en", "web") for _ in range(300)
    ]
    inliers += [(generate_table_text(), "en", "tables") for _ in range(60)] + [
        (generate_table_text(), None, None)
    ] * 60
    inliers += [
        (generate_prose(rng, 40_000), "en", "web"),
        (generate_prose(rng, 99), "en", "rare"),
    ]
    inliers += [(generate_prose(rng, 99), "de", "copies")] * 90 + [
        (generate_prose(rng, 500), "de", "copies")
    ]
    outliers = [(generate_table_text(), "en", "web") for _ in range(70)]
    outliers += [
        (generate_prose(rng, 99).upper(), "en", "web"),
        (generate_table_text(), "en", None),
        (generate_table_text(), "xx", "rare"),
    ]
    docs = make_corpus(
        spark, [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    )
    results = collect_by_doc_id(evaluate_quality(docs, block_rows=200))
    assert not any(row["base_failed"] for row in results.values())
    assert {doc_id for doc_id, row in results.items() if row["kept"]} == set(
        range(len(inliers))
    )


def test_only_base_rule_applies_to_tiny_corpus(spark):
    def make_repetitive_text(n_unique_words):
        return "a b c d e " * 2 + " ".join(map(str, range(n_unique_words)))

    ten_word_text = "# ## ### 4 5 6 7 8 9 10"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, ten_word_text[2:], make_repetitive_text(39)]),
        (None, ten_word_text),
    ]
    expected = [(doc_id, True, None, False) for doc_id, _ in rows[:-1]]
    rows += [(20, make_repetitive_text(40)), (21, ten_word_text), (21, ten_word_text)]
    expected += [(doc_id, False, None, True) for doc_id in (20, 21, 21)]
    results = evaluate_quality(make_corpus(spark, rows))
    assert to_multiset(
        results.select("doc_id", "base_failed", "distance", "kept")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus(spark, {})).collect() == []


def test_query_matches_reference_counts_and_is_accurate_on_unseen_labels(spark):
    results = collect_by_doc_id(queries.quality_rules(spark, data_dir("sf0.01")))
    actual = {doc_id: tuple(map(row.get, COUNTS)) for doc_id, row in results.items()}
    assert actual == {
        doc_id: compute_expected_counts(text)
        for doc_id, text in snapshot_texts().items()
    }
    labels = snapshot_labels("quality").items()
    is_correct = [
        results[doc_id]["kept"] == label
        for doc_id, label in labels
        if results[doc_id]["n_words"] >= 10
    ]
    assert np.mean(is_correct) == pytest.approx(1, abs=0.02)
