import hashlib
import random

import numpy as np
import pytest

from tapewright.llm import queries, substring_dedup
from tapewright.llm.substring_dedup import (
    compact_paths,
    remove_repeated_spans,
    find_repeated_edges,
)
from tapewright.llm.words import Words
from tapewright.runtime import metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    records,
    snapshot_texts,
    words_of,
)
from tests.support import to_multiset, data_dir


def brute_force_dedup(texts, window):
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        kept_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen.update(ngrams)
    return kept_words


def assert_matches_brute_force(spark, texts, window):
    actual = records(remove_repeated_spans(make_corpus(spark, texts), window))
    assert {
        row["doc_id"]: words_of(row["text"]) for row in actual
    } == brute_force_dedup(texts, window)
    for row in actual:
        assert row["n_words"] == len(words_of(texts[row["doc_id"]]))
        assert row["n_removed"] == row["n_words"] - len(words_of(row["text"]))


def generate_overlapping_texts():
    """Generate texts from a two-word vocabulary so that the graph has many branches and cycles."""
    rng = random.Random(1)
    return {
        7 * n - 90: " ".join(rng.choices("ab", k=rng.randrange(60))) for n in range(40)
    }


@pytest.mark.parametrize("window", [1, 10])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, window):
    assert_matches_brute_force(
        spark, generate_overlapping_texts() | {900: "a " * 50, 901: "a " * 70}, window
    )


def test_fingerprint_collisions_do_not_remove_unique_words(spark, monkeypatch):
    class CollidingWords(Words):
        def fingerprints(self, starts, widths):
            return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(substring_dedup, "Words", CollidingWords)
    assert_matches_brute_force(
        spark, {1: "a b c d", 2: "e f g h", 3: "x f g h y", 4: "p q r"}, 3
    )


def test_paths_split_where_the_set_of_occurrences_changes(spark):
    edges_by_doc = {1: [1, 2, 3, 4, 5, 6], 2: [1, 2, 3, 4, 5, 6], 3: [9, 3, 4, 8]}
    occurrences = [
        (edge, doc_id, start, [*edges, 0][start + 1])
        for doc_id, edges in edges_by_doc.items()
        for start, edge in enumerate(edges)
    ]
    occurrences = metadata_table(
        spark, occurrences, "edge long, doc_id long, start int, follower long"
    )
    assert to_multiset(compact_paths(find_repeated_edges(occurrences))) == to_multiset(
        [(1, 2, 2), (3, 3, 2), (5, 2, 2)]
    )


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "x\n\na  b\tc\ny  z "),
        (2, "x\n\na  b\tc\ny  z "),
        (None, "p q r"),
    ]
    rows += [(3, "p q r p q r"), (3, "p q r p q r"), *enumerate(EDGE_CASE_TEXTS, 10)]
    expected = [
        (1, "a b c", 3, 0),
        *[(2, "x\n\ny  z ", 6, 3), (3, "p q r p q r", 6, 0)] * 2,
    ]
    expected += [
        (n, text or "", len(words_of(text)), 0)
        for n, text in enumerate(EDGE_CASE_TEXTS, 10)
    ]
    assert to_multiset(
        remove_repeated_spans(make_corpus(spark, rows), 3)
    ) == to_multiset(expected)


def test_deduplicates_frequent_passage_and_very_long_text(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 55)
    long_text = generate_prose(rng, 60_000)
    texts = {
        n: f"{generate_prose(rng, n % 4)} {passage} {generate_prose(rng, n % 3)}"
        for n in range(700)
    }
    assert_matches_brute_force(
        spark, texts | {1000: long_text, 1001: f"{long_text[9:]} {passage}"}, 50
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_corpus(spark, {})).collect() == []


def test_query_matches_brute_force(spark):
    texts = snapshot_texts()
    expected = []
    for doc_id, kept_words in brute_force_dedup(texts, 50).items():
        n_words = len(words_of(texts[doc_id]))
        digest = hashlib.sha256(" ".join(kept_words).encode())
        expected.append(
            (doc_id, n_words, n_words - len(kept_words), digest.hexdigest())
        )
    assert to_multiset(
        queries.substring_dedup(spark, data_dir("sf0.01"))
    ) == to_multiset(expected)
