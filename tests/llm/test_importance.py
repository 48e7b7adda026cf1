import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tapewright.llm import importance, queries
from tapewright.llm.importance import (
    gumbel_top_k,
    compute_importance_weights,
    resample,
    select_target_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    records,
    snapshot_labels,
)
from tests.support import to_multiset, data_dir


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *pairwise(tokens)]


def test_weights_match_reference_log_likelihood_ratio(spark):
    rng, n_buckets = random.Random(1), 1 << 18
    texts = {
        n: "".join(rng.choices(["a ", "B", "é ", "!! ", "\n"], k=n % 9))
        for n in range(60)
    }
    raw_counts = Counter(gram for text in texts.values() for gram in ngrams(text))
    target_counts = Counter(gram for n in range(20) for gram in ngrams(texts[n]))

    def log_ratio(gram):
        raw_prob = (raw_counts[gram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[gram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    docs = make_corpus(spark, texts)
    for row in records(
        compute_importance_weights(docs, docs.filter("doc_id < 20"), n_buckets)
    ):
        doc_ngrams = ngrams(texts[row["doc_id"]])
        assert row["n_grams"] == len(doc_ngrams)
        assert row["log_weight"] == pytest.approx(sum(map(log_ratio, doc_ngrams)))


def test_rows_are_sampled_in_proportion_to_their_weights(spark):
    weights = spark.range(100_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 3) AS log_weight"
    )
    sampled = gumbel_top_k(weights, 0.02).filter("kept").collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 2001))
    assert np.mean([row.doc_id % 2 for row in sampled]) == pytest.approx(0.8, abs=0.03)
    assert to_multiset(
        gumbel_top_k(weights.repartition(3), 0.02).filter("kept")
    ) == to_multiset(sampled)


@pytest.mark.parametrize("most", [0, 9])
def test_selects_same_targets_with_and_without_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(importance, "MOST_BROADCAST_IDS", most)
    docs = make_corpus(spark, enumerate("abc"))
    target_ids = make_corpus(spark, [(1,), (1,), (7,), (None,)])
    assert to_multiset(select_target_documents(docs, target_ids)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_edge_case_rows_are_sampled_uniformly_when_target_is_empty(spark):
    docs = make_corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(9, "twice")] * 2, (None, "nameless")]
    )
    sampled = records(resample(docs, make_corpus(spark, {}), share=0.5))
    expected = [(rank, rank <= 4, 0) for rank in range(1, 9)]
    assert (
        sorted((row["rank"], row["kept"], row["log_weight"]) for row in sampled)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            make_corpus(spark, {}), make_corpus(spark, {1: "a"}), share=1
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark):
    sampled = collect_by_doc_id(queries.importance_resampling(spark, data_dir("sf0.1")))
    labels = snapshot_labels("quality", "sf0.1").items()
    is_correct = [
        sampled[doc_id]["kept"] == label
        for doc_id, label in labels
        if sampled[doc_id]["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
