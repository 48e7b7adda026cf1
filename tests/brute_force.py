"""Naive pure-Python reference implementations that tests compare the Spark results against."""

import decimal
import re
import string
from datetime import date

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def typed(text, type_name):
    """Cast text to the given type, returning None if it is invalid."""
    if text is None or type_name == "STRING":
        return text
    text = text.strip(" \t\r\n")
    if type_name == "INT":
        is_integer = (
            re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_integer else None
    if type_name == "DOUBLE":
        is_special = re.fullmatch(
            r"nan|[+-]?(inf|infinity)", text, re.IGNORECASE | re.ASCII
        )
        return float(text) if is_special or _NUMBER.fullmatch(text) else None
    if type_name == "UUID":
        groups = text.split("-")
        is_hex = set("".join(groups)) <= set(string.hexdigits)
        return (
            text.lower()
            if is_hex and list(map(len, groups)) == [8, 4, 4, 4, 12]
            else None
        )
    if type_name == "DATE":
        return _parse_date(text)
    return _parse_decimal(text, *map(int, re.findall(r"\d+", type_name)))


def _parse_date(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)", re.split("[ T]", text)[0], re.ASCII
    )
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def _parse_decimal(text, precision, scale):
    if not _NUMBER.fullmatch(text):
        return None
    number = decimal.Decimal(text)
    if number.copy_abs() >= 10 ** (precision - scale):
        return None
    return number.quantize(
        decimal.Decimal(10) ** -scale, decimal.ROUND_DOWN, decimal.Context(50)
    )


def read_csv(text):
    """Parse CSV text into records, or return None if a quote is misplaced or unterminated."""
    remaining = text.removeprefix("\ufeff")
    records, fields = [], []
    while remaining or fields:
        if not fields and _line_ending_length(remaining):
            remaining = remaining[_line_ending_length(remaining) :]
            continue
        value, remaining = (
            _parse_quoted_field(remaining[1:])
            if remaining.startswith('"')
            else _parse_unquoted_field(remaining)
        )
        if value is None:
            return None
        fields.append(value)
        if remaining.startswith(","):
            remaining = remaining[1:]
        elif _line_ending_length(remaining) or not remaining:
            records.append(fields)
            fields = []
        else:
            return None
    return records


def parse_valid_csv(text):
    """Return the header and records of a CSV file, or None if it is invalid."""
    records = read_csv(text)
    if not records or len(set(map(len, records))) > 1:
        return None
    names = [name.lower() for name in records[0]] + ["", "ingestion_timestamp"]
    return records if len(set(names)) == len(names) else None


def _line_ending_length(text):
    return 2 if text.startswith("\r\n") else int(text.startswith("\n"))


def _parse_unquoted_field(text):
    end = 0
    while (
        end < len(text)
        and text[end] != ","
        and not _line_ending_length(text[end : end + 2])
    ):
        end += 1
    return text[:end], text[end:]


def _parse_quoted_field(text):
    value = ""
    while '"' in text:
        part, _, text = text.partition('"')
        if not text.startswith('"'):
            return value + part, text
        value, text = value + part + '"', text[1:]
    return None, text


def groups(edges):
    """Find connected components of `(member, link)` edges as `(member, min member, size)` tuples."""
    components = {member: {member} for member, _ in edges if member is not None}
    first_member_by_link = {}
    for member, link in edges:
        if member is not None and link is not None:
            merged = (
                components[member]
                | components[first_member_by_link.setdefault(link, member)]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (member, min(component), len(component))
        for member, component in components.items()
    ]
