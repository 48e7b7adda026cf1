"""Score texts for toxicity with a sentence-level subsequence-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the string kernel between their words, so an insult
still matches after a character insertion or deletion. Nyström landmarks make the SVM linear, so its
margin is a sum of per-word scores. A text's score is the maximum over its sentences.

Labels may be given for sentences or for whole documents. All sentences of a clean text are clean.
For toxic texts, training alternates between selecting the positive sentences and fitting the SVM,
as in Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002).
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from tapewright.llm.arrays import parent_indices, concat_ranges, find_run_starts
from tapewright.llm.frames import map_chunks, select_texts
from tapewright.llm.string_kernel import Landmarks, fit_svm
from tapewright.llm.words import (
    WordCache,
    Words,
    to_binary_array,
    distinct,
    to_utf8_buffers,
)

MAX_SENTENCE_WORDS = 24

_PUNCTUATION = string.punctuation.encode()
_TRAINING_ROUNDS = 4
_TOP_WORDS_PER_TEXT = 3
_NEGATIVES_PER_ROUND = 2000
_MAX_POSITIVES = 4000


class Sentences:
    """The sentences in a batch of texts, as sets of indices into a lowercase `vocabulary`.

    Punctuation is removed, even inside words, and spaced-out letters are joined. Sentence `i` has
    `lengths[i]` entries in `words`, starting at `starts[i]`, and belongs to text `rows[i]`.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        words = Words(
            _join_spaced_letters(
                pa.array(map(_normalize_text, lowercased), pa.large_binary())
            )
        )
        self.vocabulary, word_ids = distinct(words.values())
        line_ends = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_lengths = np.diff(line_ends, prepend=0)
        positions = concat_ranges(np.zeros_like(line_lengths), line_lengths)
        sentence_starts = np.flatnonzero(positions % MAX_SENTENCE_WORDS == 0)
        self.rows = words.rows[sentence_starts]
        self.n_texts = len(texts)

        pairs = np.sort(
            parent_indices(np.diff(sentence_starts, append=len(positions))) << 32
            | word_ids
        )
        pairs = pairs[find_run_starts(pairs)]
        self.words = pairs.astype(np.int32)
        self.starts = find_run_starts(pairs >> 32)
        self.lengths = np.diff(self.starts, append=len(pairs))

    def pick(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word ids and the lengths of the selected sentences."""
        return (
            self.words[concat_ranges(self.starts[indices], self.lengths[indices])],
            self.lengths[indices],
        )

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum the word scores in each sentence, given one score per vocabulary word."""
        return np.add.reduceat(word_scores[self.words], self.starts)

    def worst(self, sentence_scores: np.ndarray) -> np.ndarray:
        """Return each text's maximum sentence score, floored at 0 (an empty sentence's score)."""
        max_scores = np.zeros(self.n_texts)
        np.maximum.at(max_scores, self.rows, sentence_scores)
        return max_scores


class ToxicityModel(NamedTuple):
    """Landmarks, their coefficients, and the logistic calibration of raw sentence scores."""

    landmarks: Landmarks
    coefficients: np.ndarray
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8000,
    max_bytes: int = 16 << 20,
    n_landmarks: int = 384,
    cost: float = 1.0,
) -> ToxicityModel:
    """Fit a model to the documents that `labels` marks as `toxic` 0 or 1; others are ignored.

    Training uses a hash-based sample of at most `max_texts` whole texts and `max_bytes`, with each
    class capped at half. Identical texts are deduplicated. If either class has no words, the model
    always predicts the smoothed fraction of toxic labels, or 0 if there are no labels.
    """
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_labels = labels.agg(count_if(col("toxic") == 1), F.count("*")).first()
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    clean, toxic = (
        labels.filter(f"toxic = {label}").sort(*sort_keys).limit(max_texts // 2)
        for label in (0, 1)
    )
    sample = (
        select_texts(docs)
        .filter(octet_length("text") <= max_bytes // 2)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    sample = sample.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes // 2
    )
    sample = sample.toArrow().sort_by("doc_id")
    is_toxic = sample["toxic"].to_numpy() == 1
    prior = (n_toxic + 1e-9) / (n_labels + 1)
    return fit_toxicity(
        sample["text"].combine_chunks(), is_toxic, prior, n_landmarks, cost
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for each row, based only on that row's text.

    Null and empty texts get the lowest possible score, and duplicate rows are preserved.
    """
    cache = WordCache(docs.sparkSession)

    def score_words(words: list[bytes]) -> list[float]:
        return model.landmarks.kernel(words).times(model.coefficients).tolist()

    def score_chunk(chunk: pa.RecordBatch) -> list:
        sentences = Sentences(chunk["text"])
        max_scores = sentences.worst(
            sentences.sums(np.array(cache.map(score_words, sentences.vocabulary)))
        )
        return [chunk["doc_id"], _sigmoid(model.slope * max_scores + model.intercept)]

    return map_chunks(select_texts(docs), score_chunk, "doc_id long, score double")


def fit_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, prior: float, n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit a model to an in-memory sample. `prior` is the toxic fraction of the full population."""
    sentences = Sentences(texts)
    rng = np.random.default_rng(0)
    in_toxic_text = is_toxic[sentences.rows]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            Landmarks([b"."]), np.zeros(1), 0.0, np.log(prior / (1 - prior))
        )

    word_scores = _score_word_toxicity(sentences, is_toxic)
    landmarks = _choose_landmarks(sentences, word_scores, in_toxic_text, n_landmarks)
    feature_map = landmarks.nystrom_map()
    kernel = landmarks.kernel(sentences.vocabulary)
    clean_indices = np.flatnonzero(~in_toxic_text)
    negatives = rng.permutation(clean_indices)[:_NEGATIVES_PER_ROUND]
    variants, is_toxic_variant = _generate_word_variants(
        sentences.vocabulary, word_scores, is_toxic.sum(), rng
    )
    contexts = sentences.pick(rng.choice(clean_indices, len(variants)))
    synthetic_examples = landmarks.kernel(variants).dense() + kernel.sums(*contexts)
    scores = sentences.sums(word_scores)
    weights = np.zeros(feature_map.shape[1] + 1)
    for _ in range(_TRAINING_ROUNDS):
        is_max = (scores == sentences.worst(scores)[sentences.rows]) & (scores > 0)
        positives = np.flatnonzero(
            in_toxic_text & (is_max | (scores + weights[-1] > 1))
        )
        train_indices = np.append(
            rng.permutation(positives)[:_MAX_POSITIVES], negatives
        )
        examples = np.concatenate(
            [kernel.sums(*sentences.pick(train_indices)), synthetic_examples]
        )
        signs = np.where(
            np.append(in_toxic_text[train_indices], is_toxic_variant), 1, -1
        )
        weights = fit_svm(examples @ feature_map, signs, cost, start=weights)
        coefficients = feature_map @ weights[:-1]
        scores = sentences.sums(kernel.times(coefficients))
        hard_negatives = clean_indices[
            np.argsort(-scores[clean_indices], kind="stable")[:_NEGATIVES_PER_ROUND]
        ]
        negatives = np.union1d(negatives, hard_negatives)

    max_scores = np.append(sentences.worst(scores), synthetic_examples @ coefficients)
    calibration = _calibrate(max_scores, np.append(is_toxic, is_toxic_variant), prior)
    return ToxicityModel(landmarks, coefficients, *calibration)


def _generate_word_variants(
    vocabulary: Sequence[bytes],
    word_scores: np.ndarray,
    count: int,
    rng: np.random.Generator,
) -> tuple[list[bytes], np.ndarray]:
    """Augment likely toxic words by inserting a letter (toxic) or keeping one half (clean).

    Added to clean sentences, the variants teach the SVM how closely a word must match an insult.
    """
    misspellings, halves = [], []
    if word_scores.any():
        for word_id in rng.choice(
            len(vocabulary), count, p=word_scores / word_scores.sum()
        ):
            word = vocabulary[word_id].decode(errors="replace")
            position = rng.integers(len(word)) + 1
            letter = chr(ord("a") + rng.integers(26))
            misspellings.append((word[:position] + letter + word[position:]).encode())
            halves.append(_split_in_half(vocabulary[word_id])[rng.integers(2)])
    return misspellings + halves, np.repeat([True, False], len(halves))


def _split_in_half(word: bytes) -> tuple[bytes, bytes]:
    letters = word.decode(errors="replace")
    return (
        letters[: len(letters) // 2].encode(),
        letters[(len(letters) + 1) // 2 :].encode(),
    )


def _normalize_text(text: bytes) -> bytes:
    for terminator in b". ", b"! ", b"? ":
        text = text.replace(terminator, b"\n")
    return text.translate(None, _PUNCTUATION) + b"\n"


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Remove spaces in runs of three or more single characters. Texts must end in a line feed."""
    data, offsets = to_utf8_buffers(texts)
    is_blank = np.pad(data <= ord(" "), 4, constant_values=True)
    is_single_char = is_blank[:-2] & ~is_blank[1:-1] & is_blank[2:]
    is_letter_gap = (data == ord(" ")) & is_single_char[2:-4] & is_single_char[4:-2]
    drop_indices = np.flatnonzero(
        is_letter_gap & (is_single_char[:-6] | is_single_char[6:])
    )
    return to_binary_array(
        np.delete(data, drop_indices), offsets - np.searchsorted(drop_indices, offsets)
    )


def _score_word_toxicity(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word's association with toxic texts; 0 unless it is a top word in one of them.

    The score is the log-likelihood ratio of the word's own toxic rate against the base rate.
    """
    vocab_size = len(sentences.vocabulary)
    pairs = np.sort(
        np.repeat(sentences.rows, sentences.lengths) * vocab_size + sentences.words
    )
    rows, word_ids = np.divmod(pairs[find_run_starts(pairs)], vocab_size)
    base_rate = is_toxic[rows].mean()
    n_toxic = np.bincount(word_ids, is_toxic[rows], vocab_size)
    n_total = np.bincount(word_ids, minlength=vocab_size)
    toxic_rate = (n_toxic + base_rate) / (n_total + 1)
    scores = n_toxic * np.log(toxic_rate / base_rate)
    scores += (n_total - n_toxic) * np.log((1 - toxic_rate) / (1 - base_rate))
    scores = np.maximum(scores, 0) * (toxic_rate >= (1 + base_rate) / 2)

    rows, word_ids = rows[is_toxic[rows]], word_ids[is_toxic[rows]]
    word_ids = word_ids[np.lexsort((-scores[word_ids], rows))]
    row_starts = np.searchsorted(rows, rows)
    is_top_word = np.arange(len(rows)) - row_starts < _TOP_WORDS_PER_TEXT
    is_top_word &= scores[word_ids] >= scores[word_ids[row_starts]] / 2
    return scores * (np.bincount(word_ids[is_top_word], minlength=vocab_size) > 0)


def _choose_landmarks(
    sentences: Sentences,
    word_scores: np.ndarray,
    in_toxic_text: np.ndarray,
    n_landmarks: int,
) -> Landmarks:
    """Select the most toxic words, halves of the top few, and similar words from clean texts."""

    def get_top_words(scores: np.ndarray, k: int) -> Sequence[bytes]:
        return [
            sentences.vocabulary[word_id]
            for word_id in np.argsort(-scores, kind="stable")[:k]
        ]

    toxic_words = get_top_words(
        word_scores, np.clip(np.count_nonzero(word_scores), 1, n_landmarks // 2)
    )
    similarity = (
        Landmarks(toxic_words)
        .kernel(sentences.vocabulary)
        .times(np.ones(len(toxic_words)))
    )
    clean_word_ids = sentences.words[np.repeat(~in_toxic_text, sentences.lengths)]
    n_clean = np.bincount(clean_word_ids, minlength=len(word_scores))
    selected = [
        *toxic_words,
        *(
            half
            for word in toxic_words[: n_landmarks // 16]
            for half in _split_in_half(word)
        ),
    ]
    return Landmarks(
        [
            *selected,
            *get_top_words(similarity * np.log1p(n_clean), n_landmarks - len(selected)),
        ]
    )


def _calibrate(
    scores: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, reweighting the classes to match `prior`."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = np.where(is_toxic, prior / n_toxic, (1 - prior) / n_clean)
    inputs = np.column_stack([scores, np.ones(len(scores))])
    params = np.zeros(2)
    # Use an upper bound on the Hessian in the Newton update so that no step can overshoot.
    inv_hessian_bound = np.linalg.pinv(inputs.T * weights @ inputs / 4)
    for _ in range(500):
        params += inv_hessian_bound @ (
            weights * (targets - _sigmoid(inputs @ params)) @ inputs
        )
    return max(float(params[0]), 0.0), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
