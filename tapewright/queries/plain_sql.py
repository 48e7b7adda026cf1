"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each query's SQL is in a `.sql` file of the same name next to its code and reads the snapshot's
tables. It can also select from another query, a file in `shared_sql`, the typed tables defined
here, or `early_<name>`, which is any of those computed from rows ingested before `EARLIER_RUN`.
"""

import re
from pathlib import Path
from string import Template

from tapewright import schemas
from tapewright.queries.workspace import EARLIER_RUN

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_TYPED_TABLES = {
    "loans": schemas.LOANS,
    "borrowers": schemas.BORROWERS,
    "co_borrowers": schemas.CO_BORROWERS,
    "collateral": schemas.COLLATERAL,
    "reports": schemas.DELINQUENCY,
    "payments": schemas.PAYMENTS,
    "papers": schemas.DOCUMENTS,
}

# A raw table's typed rows, with a UTC `load_day` and `is_current` flagging each loan's latest row.
TYPED_ROWS_SQL = """
    SELECT {columns}, ingestion_timestamp,
        CAST(make_timestamp(epoch_us(ingestion_timestamp)) AS DATE) AS load_day,
        row_number() OVER (PARTITION BY typed(r.loan_id AS INT) ORDER BY {order}) = 1 AS is_current
    FROM {table} r
"""
EARLY_ROWS_SQL = "SELECT * FROM {table} WHERE epoch(ingestion_timestamp) < {cutoff}"

# Each template is rendered for every string column of every raw table and combined with UNION ALL.
PER_COLUMN_SQL = {
    "raw_columns": "SELECT '{table}' AS table_name, '{column}' AS column_name, {n} AS column_no",
    "raw_cells": """
        SELECT '{table}' AS table_name, '{column}' AS column_name, {n} AS column_no,
            {column} AS value, '{kind}' AS own_type, ingestion_timestamp
        FROM {table}
    """,
}

# The `typed(text AS type)` macro trims the text and casts it if it matches the type's pattern.
TYPED_VALUE_SQL = "CASE WHEN regexp_full_match($text, '$shape') THEN $value END"
TRIMMED_TEXT_SQL = "trim({column}, ' ' || chr(9) || chr(10) || chr(13))"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PATTERN_AND_CAST_SQL = {
    "INT": ("[+-]?[0-9]+", "TRY_CAST($text AS INT)"),
    "DOUBLE": (f"{_NUMBER}|(?i:nan|[+-]?inf(inity)?)", "TRY_CAST($text AS DOUBLE)"),
    "DECIMAL": (
        _NUMBER,
        "TRY_CAST(trunc(TRY_CAST($text AS DECIMAL(38,20)), 2) AS $type)",
    ),
    "DATE": (
        "(?s)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?",
        "IF($text LIKE '0000%', NULL, TRY_CAST(regexp_extract($text, '[0-9-]+') AS DATE))",
    ),
    "UUID": ("(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "lower($text)"),
}

_TABLE_REFERENCE = re.compile(r"\b(FROM|JOIN)(\s+)(\w+)")
_TYPED_MACRO = re.compile(r"\btyped\(([\w.]+) AS (\w+(?:\(\d+,\d+\))?)\)")


def has_plain_sql(name: str) -> bool:
    """Return whether the query has reference SQL for its exact result."""
    return name in _FILES


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and _is_defined(cte_name):
            cte_sql = _get_cte_sql(cte_name)
            for _, _, dependency in _TABLE_REFERENCE.findall(cte_sql):
                add_cte(dependency)
            ctes[cte_name] = _TYPED_MACRO.sub(
                lambda match: _build_typed_value_sql(*match.groups()), cte_sql
            )

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _is_defined(name: str) -> bool:
    return name.removeprefix("early_") in {*_FILES, *_TYPED_TABLES, *PER_COLUMN_SQL}


def _get_cte_sql(name: str) -> str:
    if name in _FILES:
        return _FILES[name].read_text(encoding="utf-8").strip()
    if name in _TYPED_TABLES:
        return _build_typed_rows_sql(_TYPED_TABLES[name])
    if name in PER_COLUMN_SQL:
        return "\nUNION ALL ".join(
            PER_COLUMN_SQL[name].format(
                table=table, column=column, n=position, kind=type_name
            )
            for table, schema in schemas.RAW_TABLES.items()
            for position, (column, type_name) in enumerate(schema.items(), 1)
        )
    return _build_earlier_run_sql(name.removeprefix("early_"))


def _build_earlier_run_sql(name: str) -> str:
    if name in _TYPED_TABLES:
        return EARLY_ROWS_SQL.format(table=name, cutoff=EARLIER_RUN.timestamp())
    return _TABLE_REFERENCE.sub(
        lambda match: (
            match.expand(r"\1\2early_\3") if _is_defined(match[3]) else match[0]
        ),
        _get_cte_sql(name),
    )


def _build_typed_rows_sql(table: str) -> str:
    schema = schemas.RAW_TABLES[table]
    return TYPED_ROWS_SQL.format(
        table=table,
        columns=", ".join(
            f"typed(r.{name} AS {type_name}) AS {name}"
            for name, type_name in schema.items()
        ),
        order=", ".join(
            f"r.{name} DESC NULLS LAST" for name in [schemas.LOAD_TIME, *schema]
        ),
    )


def _build_typed_value_sql(column: str, type_name: str) -> str:
    if type_name == "STRING":
        return column
    pattern, cast_sql = PATTERN_AND_CAST_SQL[type_name.partition("(")[0]]
    trimmed_sql = TRIMMED_TEXT_SQL.format(column=column)
    cast_sql = Template(cast_sql).substitute(text=trimmed_sql, type=type_name)
    return Template(TYPED_VALUE_SQL).substitute(
        text=trimmed_sql, shape=pattern, value=cast_sql
    )
