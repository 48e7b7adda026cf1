"""Detect licence notices with a positional index of rare words, using only DataFrame functions.

1. Compute the inverse document frequency (IDF) of each licence word over the corpus.
2. Index each template's highest-IDF words and its key phrases with their positions.
3. Reduce each text to the positions of those terms. Phrases are compared word for word, but only
   where their rarest word occurs.
4. Subtract each posting's position from the term's position to get the implied start of the notice.
   Postings that agree to within a few words form one match, which must contain all key phrases.

Collected and broadcast data is bounded by the size of the templates. Texts are never shuffled.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_union,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    flatten,
    from_json,
    getbit,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tapewright.llm.frames import store, select_texts
from tapewright.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from tapewright.runtime import metadata_table

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_POSTINGS = 63


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    n_rare_words: int = 12,
    slack: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `base_places`, `notices`, `labels` and `score` for each row.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters, indexed from 0.
    `base_places` lists the `start` and `label` of every base phrase occurrence. A match's score is
    the IDF-weighted fraction of the template's `n_rare_words` rarest words found within `slack`
    words of their expected position. `notices` lists the `label`, `score` and `start` of each
    template's best match, with ties going to the earliest, and `score` is the highest of these, or
    0. `labels` holds the sorted, distinct labels of the base phrases found and of the notices that
    score at least `min_score`.

    Null or empty text yields no words and empty lists. Duplicate rows are preserved.
    """
    base_labels = {
        " ".join(_split_words(phrase)): label for phrase, label in base_phrases.items()
    }
    key_phrases = {
        " ".join(_split_words(phrase))
        for template in templates
        for phrase in template.key_phrases
    }
    vocabulary = {
        word
        for text in [*base_labels, *(t.text for t in templates)]
        for word in _split_words(text)
    }

    words = array_remove(split(lower("text"), _WORD_SEPARATOR_PATTERN), "")
    tokenized = select_texts(docs).select("doc_id", words.alias("words"))
    idf = _compute_idf(tokenized, sorted(vocabulary))
    postings = [
        list(_iter_postings(template, idf, n_rare_words)) for template in templates
    ]
    terms = {term for template_postings in postings for term, _, _ in template_postings}
    term_positions = store(
        _locate_terms(tokenized, sorted({*terms, *key_phrases, *base_labels}), idf),
        "licence-words",
    )

    label_map = _nested_literal(base_labels, "map<string, string>")
    labelled = transform(
        "places",
        lambda hit: struct(
            hit.start.alias("start"), label_map[hit.term].alias("label")
        ),
    )
    accepted_notices = F.filter("notices", lambda notice: notice.score >= min_score)
    return (
        term_positions.join(
            _match_notices(term_positions, templates, postings, slack), "doc_id", "left"
        )
        .select(
            "doc_id",
            "n_words",
            sort_array(F.filter(labelled, lambda hit: hit.label.isNotNull())).alias(
                "base_places"
            ),
            coalesce("notices", array()).alias("notices"),
        )
        .withColumn(
            "labels",
            sort_array(array_union("base_places.label", accepted_notices["label"])),
        )
        .withColumn("score", coalesce(array_max("notices.score"), lit(0.0)))
    )


def _nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal with a single JVM call instead of several per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _split_words(text: str) -> list[str]:
    return [word for word in re.split(_WORD_SEPARATOR_PATTERN, text.lower()) if word]


def _compute_idf(tokenized: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each word's IDF. An empty-string sentinel per document gives the document count."""
    present_words = array_intersect(
        "words", _nested_literal(vocabulary, "array<string>")
    )
    doc_words = tokenized.select(
        explode_outer(array_append(present_words, "")).alias("word")
    )
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _iter_postings(
    template: LicenseTemplate, idf: Mapping[str, float], n_rare_words: int
) -> Iterator[tuple[str, int, float]]:
    """Yield a template's `(term, position, weight)` postings. Key phrases have weight 0."""
    if n_rare_words + len(template.key_phrases) > _MAX_POSTINGS:
        raise ValueError(
            f"A template has at most {_MAX_POSTINGS} rare words and key phrases"
        )
    words = _split_words(template.text)
    for position in sorted(range(len(words)), key=lambda i: -idf[words[i]])[
        :n_rare_words
    ]:
        yield words[position], position, idf[words[position]]
    for phrase in map(_split_words, template.key_phrases):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not starts:
            raise ValueError(
                f"The template for {template.label} lacks its key phrase {phrase}"
            )
        yield " ".join(phrase), starts[0], 0.0


def _locate_terms(
    tokenized: DataFrame, terms: Iterable[str], idf: Mapping[str, float]
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `places`, the start of every term occurrence."""
    terms_by_anchor: dict[str, list[dict]] = {}
    for term in terms:
        words = term.split(" ")
        rarest = max(words, key=idf.get)
        entry = {"term": term, "lead": words.index(rarest), "width": len(words)}
        terms_by_anchor.setdefault(rarest, []).append(entry)
    anchor_map = _nested_literal(
        terms_by_anchor, "map<string, array<struct<term string, lead int, width int>>>"
    )

    def find_hits(anchor: Column) -> Column:
        def is_match(entry: Column) -> Column:
            candidate = array_join(
                F.slice("words", anchor - entry.lead + 1, entry.width), " "
            )
            return when(anchor >= entry.lead, candidate == entry.term)

        def to_hit(entry: Column) -> Column:
            return struct(
                (anchor - entry.lead).alias("start"), entry.term.alias("term")
            )

        return transform(F.filter(anchor_map[col("words")[anchor]], is_match), to_hit)

    anchors = transform("words", lambda word, i: when(word.isin(*terms_by_anchor), i))
    hits = flatten(transform(array_compact(anchors), find_hits))
    n_words = size("words").cast("long")
    return tokenized.select("doc_id", n_words.alias("n_words"), hits.alias("places"))


def _match_notices(
    term_positions: DataFrame,
    templates: Sequence[LicenseTemplate],
    postings: Sequence[list],
    slack: int,
) -> DataFrame:
    """Return `notices` for each document with a match. Matched postings are kept in a bitmask."""
    index = metadata_table(
        term_positions.sparkSession,
        [
            (term, template_id, position, 1 << bit, not weight)
            for template_id, template_postings in enumerate(postings)
            for bit, (term, position, weight) in enumerate(template_postings)
        ],
        "term string, template int, position int, posting long, is_key boolean",
    )
    template_weights = metadata_table(
        term_positions.sparkSession,
        [
            (
                template_id,
                template.label,
                [weight for _, _, weight in postings[template_id]],
            )
            for template_id, template in enumerate(templates)
        ],
        "template int, label string, weights array<double>",
    )
    match_window = (
        Window.partitionBy("doc_id", "template")
        .orderBy("origin")
        .rangeBetween(0, slack)
    )
    missing_weights = F.filter("weights", lambda _, bit: getbit("seen", bit) == 0)
    score = 1 - _sum_weights(missing_weights) / _sum_weights(col("weights"))
    start = expr("greatest(coalesce(key_origin, origin), 0) AS start")
    best_match = F.min(struct((-score).alias("loss"), start))
    notice = struct("label", (-col("best.loss")).alias("score"), "best.start")
    return (
        term_positions.selectExpr("doc_id", "inline(places)")
        .join(broadcast(index), "term")
        .withColumn("origin", col("start") - col("position"))
        .repartition("doc_id")
        .withColumn("seen", bit_or("posting").over(match_window))
        .withColumn(
            "key_origin", expr("min(IF(is_key, origin, NULL))").over(match_window)
        )
        .join(broadcast(template_weights), "template")
        .filter(~array_contains(missing_weights, 0.0))
        .groupBy("doc_id", "template", "label")
        .agg(best_match.alias("best"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(notice)).alias("notices"))
    )


def _sum_weights(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight)
