"""Validated casts from strings to typed values.

Spark's built-in casts are too lenient for financial data: they round `1.239` up and accept `2024`
as a date. Each cast is therefore guarded by a format check. Surrounding whitespace is ignored.
Malformed or empty strings are invalid and cast to null, regardless of ANSI mode.

The functions take and return Spark SQL expressions, to be used with `expr` or `selectExpr`.
"""

import re

from tapewright.functions.names import sql_string

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# The valid format for each type, as a Java regex (digits match ASCII only). A date may be
# followed by a time, which is ignored.
_TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "DOUBLE": rf"{_NUMBER_PATTERN}|(?i:nan|[+-]?inf(?:inity)?)",
    "DATE": r"(?!0000)\d{4}-\d\d?-\d\d?(?s:[ T].*)?",
    "UUID": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
}
_DECIMAL_TYPE_RE = re.compile(r"DECIMAL\((\d+),(\d+)\)")


def canonical_type(type_name: str) -> str:
    """Normalize a type name; raise unless it is STRING, INT, DOUBLE, DATE, UUID or DECIMAL(p,s)."""
    dtype = "".join(type_name.split()).upper()
    if (
        dtype != "STRING"
        and dtype not in _TYPE_PATTERNS
        and not _DECIMAL_TYPE_RE.fullmatch(dtype)
    ):
        raise ValueError(f"Unsupported column type: {type_name!r}")
    return dtype


def storage_type(type_name: str) -> str:
    """Return the Spark type used to store `type_name`. UUIDs are stored as lowercase strings."""
    dtype = canonical_type(type_name)
    return "STRING" if dtype == "UUID" else dtype


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return rf"btrim({text}, ' \t\r\n')"


def typed(text: str, type_name: str) -> str:
    """Cast `text` to `type_name`, returning null if invalid. Casting to STRING is a no-op."""
    dtype = canonical_type(type_name)
    if dtype == "STRING":
        return text
    if decimal_match := _DECIMAL_TYPE_RE.fullmatch(dtype):
        return _truncate_decimal(text, int(decimal_match[1]), int(decimal_match[2]))
    value = (
        f"lower({trim_whitespace(text)})"
        if dtype == "UUID"
        else f"try_cast({text} AS {dtype})"
    )
    return f"CASE WHEN {_matches_pattern(text, _TYPE_PATTERNS[dtype])} THEN {value} END"


def cast_strict(text: str, type_name: str, column: str) -> str:
    """Cast like `typed`, but fail the job on invalid input with an error that names `column`."""
    message = sql_string(f"Invalid {type_name} in {column}: ")
    error_expr = f"raise_error(concat({message}, '[', {text}, ']'))"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({typed(text, type_name)}, {error_expr}) END"


def is_valid(text: str, type_name: str) -> str:
    """Check that `text` is non-null and castable, skipping the cast if a format check suffices."""
    dtype = canonical_type(type_name)
    if dtype == "STRING":
        return f"isnotnull({text})"
    if decimal_match := _DECIMAL_TYPE_RE.fullmatch(dtype):
        n_integer_digits = int(decimal_match[1]) - int(decimal_match[2])
        fits_precision = (
            rf"{text} RLIKE r'^-?(?=\d)\d{{0,{n_integer_digits}}}(?:\.\d*)?\z'"
        )
        check = f"{fits_precision} OR isnotnull({typed(text, dtype)})"
    elif dtype == "DOUBLE":
        check = _matches_pattern(text, _TYPE_PATTERNS[dtype])
    elif dtype == "UUID":
        check = f"octet_length({text}) >= 36 AND {_matches_pattern(text, _TYPE_PATTERNS[dtype])}"
    else:
        check = f"isnotnull({typed(text, dtype)})"
    return f"({text} IS NOT NULL AND ({check}))"


def is_invalid(text: str, type_name: str) -> str:
    """Check whether `text` fails to cast. Nulls count as missing rather than invalid."""
    return f"({text} IS NOT NULL AND NOT {is_valid(text, type_name)})"


def integer_as_uuid(key: str) -> str:
    """Build a UUID from the low 32 bits of an integer key."""
    hex_digits = f"lower(hex(pmod(CAST({key} AS BIGINT), {2**32})))"
    return f"concat('00000000-0000-0000-0000-', lpad({hex_digits}, 12, '0'))"


def money_total(amount: str) -> str:
    """Sum amounts as exact decimals, ignoring nulls and returning 0 if there are no values."""
    return f"coalesce(sum(CAST({amount} AS DECIMAL(38,2))), 0.00)"


def _matches_pattern(text: str, pattern: str) -> str:
    return (
        rf"{text} RLIKE r'^{_WHITESPACE_PATTERN}(?:{pattern}){_WHITESPACE_PATTERN}\z'"
    )


def _truncate_decimal(text: str, precision: int, scale: int) -> str:
    """Truncate a number toward zero to `scale` places, returning null if it overflows `precision`.

    Most values already fit the scale. The rest are truncated as digit strings, which is exact for
    any length and exponent. Keeping `precision + 1` digits is enough for the cast to detect overflow.
    """
    target_type = f"DECIMAL({precision},{scale})"
    fits_scale = rf"{text} RLIKE r'^-?\d+(?:\.\d{{0,{scale}}})?\z'"

    sign = f"IF(startswith({trim_whitespace(text)}, '-'), '-0', '0')"
    digits = rf"regexp_replace({text}, r'^[^1-9eE]+|[eE][+-]?\d+|\D', '')"
    n_decimals = rf"length(regexp_extract({text}, r'\.(\d*)'))"
    exponent = rf"CAST(regexp_extract({text}, r'[eE]([+-]?\d+)') || '.0' AS DOUBLE)"
    n_digits = f"length({digits}) - {n_decimals} + {exponent} + {scale}"
    unscaled = f"rpad({digits}, CAST(greatest(0, least({n_digits}, {precision + 1})) AS INT), '0')"
    truncated = f"concat({sign}, {unscaled}, 'e-{scale}')"

    normalized = f"CASE WHEN {fits_scale} THEN {text} WHEN {_matches_pattern(text, _NUMBER_PATTERN)} THEN {truncated} END"
    return f"try_cast({normalized} AS {target_type})"
