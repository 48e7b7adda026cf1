"""Helpers for table and column names.

Lenders choose their own file names and headers, which must be matched exactly. Spark's catalog is
case-insensitive and restricts characters, so unsupported names are stored under an alias. Metadata
Spark cannot represent (a column's original name or UUID type) is kept as JSON in the column comment.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Sequence
from itertools import starmap, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

_MAX_CATALOG_NAME_LENGTH = 100
_GIVEN_NAME = "given_name"
_GIVEN_TYPE = "given_type"


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def to_catalog_name(table: str) -> str:
    """Return the name unchanged if the catalog allows it, else sanitize it and append a hash."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", table.lower())[:_MAX_CATALOG_NAME_LENGTH]
    if table and sanitized == table:
        return table
    return f"{sanitized}_{hashlib.sha256(table.encode()).hexdigest()[:12]}"


def given_name(field: StructField) -> str:
    """Return a column's original name, even if it is stored under an alias."""
    return _read_field_metadata(field).get(_GIVEN_NAME, field.name)


def get_declared_type(field: StructField) -> str:
    """Return a column's declared type, which may differ from its storage type."""
    return _read_field_metadata(field).get(_GIVEN_TYPE, field.dataType.simpleString())


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the original names of the string columns, in schema order."""
    return [given_name(field) for field in df.schema if field.dataType == StringType()]


def build_schema(columns: Sequence[tuple[str, str]]) -> StructType:
    """Build a schema from `(name, Spark type or UUID)` pairs, aliased as in `with_column_names`."""
    names, dtypes = zip(*columns)
    storage_types = ["STRING" if dtype == "UUID" else dtype for dtype in dtypes]
    schema = StructType.fromDDL(
        ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(storage_types))
    )
    return StructType(
        [
            StructField(
                alias,
                field.dataType,
                metadata=_build_field_metadata(alias, name, dtype),
            )
            for name, dtype, alias, field in zip(
                names, dtypes, _disambiguate_names(names), schema
            )
        ]
    )


def with_column_names(
    df: DataFrame, names: Sequence[str], types: Iterable[str] = ()
) -> DataFrame:
    """Rename columns by position, appending `_` to later names that collide case-insensitively.

    `types` optionally specifies the declared types of the leading columns.
    """
    aliases = _disambiguate_names(names)
    df, metadata = df.toDF(*aliases), list(
        starmap(_build_field_metadata, zip_longest(aliases, names, types))
    )
    if [field.metadata for field in df.schema] == metadata:
        return df
    # Spark keeps a column's existing metadata if the new metadata is empty, so always set a value.
    metadata = [meta or {_GIVEN_NAME: name} for name, meta in zip(aliases, metadata)]
    return df.select(
        [
            df[quoted(name)].alias(name, metadata=meta)
            for name, meta in zip(aliases, metadata)
        ]
    )


def by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns to `c0`, `c1`, ... and also return the original-to-positional name mapping.

    This allows exact lookups of names that come from data, without interpolating them into SQL.
    """
    positional_names = [f"c{i}" for i in range(len(df.schema))]
    name_mapping: dict[str, str] = {}
    for field, name in zip(df.schema, positional_names):
        name_mapping.setdefault(given_name(field), name)
    return df.toDF(*positional_names), name_mapping


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    aliases = {}
    for name in names:
        while name.upper().casefold() in aliases:
            name += "_"
        aliases[name.upper().casefold()] = name
    return list(aliases.values())


def _build_field_metadata(
    alias: str, name: str, type_name: str | None
) -> dict[str, str]:
    metadata = {} if alias == name else {_GIVEN_NAME: name}
    metadata |= {_GIVEN_TYPE: type_name} if type_name == "UUID" else {}
    return {"comment": json.dumps(metadata)} if metadata else {}


def _read_field_metadata(field: StructField) -> dict[str, str]:
    comment = field.metadata.get("comment", "")
    return json.loads(comment) if comment.startswith('{"given_') else field.metadata
