import re

import pytest

from tapewright.llm import queries
from tapewright.llm.license_scan import scan_licenses
from tapewright.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, records, snapshot_texts
from tests.support import to_multiset, data_dir

MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files"
)
CASES = {
    "reworded": "# "
    + MIT_GRANT_TEXT.replace("any person", "any\n# natural PERSON").replace(
        "copy", "dump"
    ),
    "without a key phrase": MIT_GRANT_TEXT.replace("free of charge", "charge of free"),
    "scattered": MIT_GRANT_TEXT.replace("to any", "so " * 40),
    "several": "cc by cc-BY; MIT_License ... the Apache\nlicense "
    + "word " * 50_000
    + "cc by",
    "lookalikes": "license mit; acc by, cc byte, mit licenses, mït license, cc by, apache",
}
TEXTS = [
    *CASES.values(),
    *EDGE_CASE_TEXTS,
    *(f"See this: {t.text}. More." for t in TEMPLATES),
]


def base_places(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = records(
        scan_licenses(
            make_corpus(
                spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, MIT_GRANT_TEXT)]
            )
        )
    )
    rows.sort(key=lambda row: row["doc_id"])
    assert rows[0] == rows[1] and len(rows) == len(TEXTS) + 1
    return dict(zip(TEXTS, rows[1:]))


def test_finds_base_phrases_at_any_position(scanned):
    for text, row in scanned.items():
        actual = [(match["start"], match["label"]) for match in row["base_places"]]
        assert (row["n_words"], actual) == base_places(text)
    assert scanned[CASES["several"]]["labels"] == ["apache", "cc-by", "mit"]


def test_every_template_matches_its_own_text(scanned):
    for template in TEMPLATES:
        row = scanned[f"See this: {template.text}. More."]
        assert template.label in row["labels"] and row["score"] == 1
        assert {"label": template.label, "score": 1, "start": 2} in row["notices"]


def test_notice_requires_key_phrases_and_most_words_aligned(scanned):
    reworded, missing_key_phrase, scattered = (
        scanned[text] for text in list(CASES.values())[:3]
    )
    assert reworded["labels"] == ["mit"] and 0.7 < reworded["score"] < 1
    assert missing_key_phrase["labels"] == [] and missing_key_phrase["score"] == 0
    assert scattered["labels"] == [] and 0 < scattered["score"] < 0.7


def test_texts_without_a_notice_have_empty_lists(scanned):
    for text in CASES["lookalikes"], *EDGE_CASE_TEXTS:
        assert [scanned[text][column] for column in ("notices", "labels", "score")] == [
            [],
            [],
            0,
        ]


def test_empty_input_returns_no_rows_and_invalid_template_raises(spark):
    assert scan_licenses(make_corpus(spark, {})).collect() == []
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            make_corpus(spark, {}),
            [LicenseTemplate("own", "some words", ["other words"])],
        )


def test_query_matches_brute_force(spark):
    expected = []
    for doc_id, text in snapshot_texts().items():
        n_words, matches = base_places(text)
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, n_words, len(matches), starts[0], starts[-1], labels))
    actual = queries.license_scan(spark, data_dir("sf0.01"))
    assert to_multiset(actual.drop("labels", "score")) == to_multiset(expected)
