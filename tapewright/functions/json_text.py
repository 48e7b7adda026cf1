"""Strict parsing of JSON arrays of column renames: `[{"source": ..., "target": ...}]`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    transform,
    when,
)

# Parse names as VARIANT because a STRING field would also accept numbers and objects.
_RENAMES_SCHEMA = "ARRAY<STRUCT<source: VARIANT, target: VARIANT>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_renames(json_col: Column, member: str | None = None) -> Column:
    """Parse JSON into an array of `(source, target)` structs, or null if any part is invalid.

    The input is either the array itself or an object containing it under `member`. Every entry
    must be an object with string `source` and `target` fields. Other fields are ignored.
    """
    if member is None:
        entries = _parse_json_strict(json_col, _RENAMES_SCHEMA)
    else:
        entries = _parse_json_strict(json_col, f"STRUCT<{member}: {_RENAMES_SCHEMA}>")[
            member
        ]
    # The one-element array binds the result to a lambda variable so the JSON is parsed only once.
    return transform(array(entries), _to_rename_pairs)[0]


def _parse_json_strict(json_col: Column, schema: str) -> Column:
    """Parse like `from_json`, but reject partial schema matches and trailing content.

    Spark stops parsing after the first value. The input is therefore wrapped both in an object and
    in an array: only a single JSON value is well-formed in both.
    """
    json_object = concat(lit('{"value":'), json_col, lit("}"))
    json_array = concat(lit("["), json_col, lit("]"))
    parsed = from_json(
        json_object, f"value {schema}, broken STRING", _STRICT_JSON_OPTIONS
    )
    is_valid = parsed["broken"].isNull() & (json_array_length(json_array) == 1)
    return when(is_valid, parsed["value"])


def _to_rename_pairs(entries: Column) -> Column:
    def has_string_names(entry: Column) -> Column:
        source_type = schema_of_variant(entry["source"])
        target_type = schema_of_variant(entry["target"])
        return (source_type == "STRING") & (target_type == "STRING")

    pairs = entries.cast("ARRAY<STRUCT<source: STRING, target: STRING>>")
    return when(forall(entries, has_string_names), pairs)
