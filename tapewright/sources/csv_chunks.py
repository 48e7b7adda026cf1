"""Executor-side parsing of byte chunks in the CSV dialect that lenders deliver.

Fields are delimited by commas and records by LF or CRLF; empty lines are ignored. A field that
starts with a quote may contain commas, line feeds and doubled quotes. Quotes elsewhere are literal,
and backslashes are always literal. Whitespace is not trimmed.

Each public function returns one Arrow value per chunk. No Python code runs per record, and all
regex repetitions are possessive, so fields of any length use constant stack space.
"""

import re
import sys
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyarrow import compute, csv
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REST_OF_QUOTED = rb'(?:[^"]++|"")*+"'
_QUOTED = re.compile(b'"' + _REST_OF_QUOTED)
# A quoted field that starts right after a delimiter and ends right before one.
_PROPERLY_QUOTED = re.compile(rb'"(?<![^,\n]")%b(?=,|\r?\n|\Z)' % _REST_OF_QUOTED)
# A literal quote in the middle of a field, or a complete quoted string.
_LITERAL_QUOTE_OR_QUOTED = rb'(?<=[^,\n])"|' + _QUOTED.pattern
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|%b)*+' % _LITERAL_QUOTE_OR_QUOTED)
_FIRST_RECORD = re.compile(
    rb'(?:\r?\n)*+((?:[^"\n]++|%b)*+)(\n|\Z)' % _LITERAL_QUOTE_OR_QUOTED
)
_FIELD = re.compile(rb"((?:%b)?+[^,]*+)," % _QUOTED.pattern)

_NON_SEPARATOR_BYTES = bytes(range(256)).translate(None, b",\n")
# Arrow treats a lone CR as a record terminator, so substitute a byte that never occurs in UTF-8.
_LONE_CR = re.compile(rb"\r(?!\n)")
_CR_PLACEHOLDER = b"\xff"

_SUMMARY_TYPE = pa.struct(
    {
        "is_utf8": pa.bool_(),
        "has_broken_quotes": pa.bool_(),
        "n_records": pa.int64(),
        "widths": pa.list_(pa.int32()),
        "first_record": pa.list_(pa.string()),
    }
)
_QUOTE_TRANSITION_TYPE = pa.struct(
    {
        "open_if_closed": pa.bool_(),
        "open_if_open": pa.bool_(),
        "rest_if_open": pa.int64(),
    }
)
_RECORD_TYPE = pa.list_(pa.string())


def summaries(chunks: list[bytes]) -> pa.Array:
    """Return validation statistics for chunks that start at a record boundary.

    `widths` holds the records' distinct field counts. `first_record` is null if the chunk has no
    records or the first one has an unterminated quote.
    """
    return pa.array([_summarize_chunk(chunk) for chunk in chunks], _SUMMARY_TYPE)


def quote_effects(blocks: list[bytes]) -> pa.Array:
    """Return whether each block of lines ends inside a quoted field, for both initial quote states.

    For a block that starts inside a quoted field, `rest_if_open` is the number of bytes left in
    that record, or null if the record does not end within the block.
    """
    return pa.array(
        [_compute_quote_transition(block) for block in blocks], _QUOTE_TRANSITION_TYPE
    )


def records(chunks: list[bytes]) -> pa.Array:
    """Parse record-aligned chunks of valid files into records, each a list of field values.

    Parser startup costs more than parsing a small file, so adjacent chunks with the same field
    count are batched. The output is split back by record count; the last chunk, often the only
    one, takes the remaining records.
    """
    batches = [
        _parse_records(b"\r\n".join(group), n_fields)
        for n_fields, group in groupby(chunks, _width)
        if n_fields
    ]
    parsed = pa.chunked_array(batches, _RECORD_TYPE).combine_chunks()
    record_counts = [
        len(_commas_by_record(_mask_quoted_fields(chunk))) for chunk in chunks[:-1]
    ]
    offsets = accumulate(record_counts, initial=0) if chunks else ()
    return pa.ListArray.from_arrays([*offsets, len(parsed)], parsed)


def _summarize_chunk(chunk: bytes) -> tuple:
    masked_chunk = _mask_quoted_fields(chunk)
    has_broken_quotes = b',"' in masked_chunk or b'\n"' in masked_chunk
    commas = _commas_by_record(masked_chunk)
    field_counts = [len(record) + 1 for record in set(commas)]
    return (
        _is_utf8(chunk),
        has_broken_quotes,
        len(commas),
        field_counts,
        _parse_first_record(chunk),
    )


def _mask_quoted_fields(chunk: bytes) -> bytes:
    """Replace each properly quoted field with `_` and surround every record with LFs."""
    return b"\n" + _PROPERLY_QUOTED.sub(b"_", chunk).replace(b"\r\n", b"\n") + b"\n"


def _commas_by_record(masked_chunk: bytes) -> list[bytes]:
    without_empty_lines = re.sub(rb"\n\n++", b"\n", masked_chunk)
    return without_empty_lines.translate(None, _NON_SEPARATOR_BYTES).split(b"\n")[1:-1]


def _width(chunk: bytes) -> int:
    return len(_parse_first_record(chunk) or ())


def _is_utf8(chunk: bytes) -> bool:
    try:
        chunk.decode()
    except UnicodeDecodeError:
        return False
    return True


def _parse_first_record(chunk: bytes) -> list[str] | None:
    match = _FIRST_RECORD.match(chunk)
    if not match or not match[1]:
        return None
    record = match[1].removesuffix(b"\r") if match[2] else match[1]
    values = [
        field[1:-1].replace(b'""', b'"') if _QUOTED.fullmatch(field) else field
        for field in _FIELD.findall(record + b",")
    ]
    return [value.decode(errors="replace") for value in values]


def _compute_quote_transition(block: bytes) -> tuple:
    with_open_quote = b'"' + block
    match = _FIRST_RECORD.match(with_open_quote)
    record_end = match.end() - 1 if match and match[2] else None
    return (
        not _BALANCED_QUOTES.fullmatch(block),
        not _BALANCED_QUOTES.fullmatch(with_open_quote),
        record_end,
    )


def _parse_records(chunk: bytes, n_fields: int) -> pa.Array:
    column_names = [str(i) for i in range(n_fields)]
    # Prepend an empty line so that Arrow does not treat a leading character as a byte-order mark.
    text, n_lone_crs = _LONE_CR.subn(_CR_PLACEHOLDER, b"\n" + chunk)
    table = csv.read_csv(
        pa.BufferReader(text),
        csv.ReadOptions(
            column_names=column_names, block_size=len(text), use_threads=False
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(column_types=dict.fromkeys(column_names, pa.binary())),
    )
    column_major = pa.concat_arrays(
        [array for column in table.columns for array in column.chunks]
    )
    values = column_major.take(
        np.arange(len(column_major)).reshape(n_fields, -1).T.ravel()
    )
    if n_lone_crs:
        values = compute.replace_substring(values, _CR_PLACEHOLDER, b"\r")
    offsets = np.arange(0, len(values) + 1, n_fields)
    return pa.ListArray.from_arrays(offsets, values.cast(pa.string()))
