"""Exhaustively test short synthetic CSV strings against a character-level reference parser."""

from itertools import product

from tapewright.sources import csv_chunks
from tests.brute_force import read_csv

TEXTS = [
    "".join(chars) for length in range(7) for chars in product('a",\n\r', repeat=length)
]


def parse_texts(parse, texts):
    return parse([text.encode() for text in texts]).to_pylist()


def test_summaries_detect_malformed_quotes_and_count_records_and_fields():
    for text, summary in zip(
        TEXTS, parse_texts(csv_chunks.summaries, TEXTS), strict=True
    ):
        records = read_csv(text)
        assert summary["has_broken_quotes"] == (records is None), text
        if records is not None:
            assert summary["n_records"] == len(records), text
            assert set(summary["widths"]) == set(map(len, records)), text
            assert summary["first_record"] == next(iter(records), None), text


def test_batch_parsing_keeps_records_grouped_by_chunk():
    well_formed_chunks = {
        text: records
        for text in TEXTS
        if (records := read_csv(text)) is not None and len(set(map(len, records))) <= 1
    }
    assert parse_texts(csv_chunks.records, well_formed_chunks) == list(
        well_formed_chunks.values()
    )
    assert parse_texts(csv_chunks.records, []) == []


def test_null_like_strings_and_leading_bom_are_preserved():
    values = ["﻿a", "NULL", "NaN", "#N/A", "", "\x00"]
    assert parse_texts(csv_chunks.records, [",".join(values)]) == [[values]]
