"""Conform string-typed tables to the columns and types of a target schema.

A target schema maps column names, in order, to type names such as `INT` or `DECIMAL(18,2)`.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewright.functions import casts
from tapewright.functions.names import quoted, sql_string

TargetSchema = Mapping[str, str]


def conform(
    df: DataFrame,
    schema: TargetSchema,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, order and cast columns to match the schema, then append the `keep` columns unchanged.

    Invalid values become null. With `strict`, they fail the job that evaluates them instead.
    """

    def build_cast_expr(column: str, type_name: str) -> str:
        if strict and type_name != "STRING":
            return casts.cast_strict(quoted(column), type_name, column)
        return casts.typed(quoted(column), type_name)

    cast_exprs = [
        f"{build_cast_expr(column, dtype)} AS {quoted(column)}"
        for column, dtype in schema.items()
    ]
    return df.selectExpr(*cast_exprs, *map(quoted, keep))


def conform_valid_rows(
    df: DataFrame,
    schema: TargetSchema,
    may_be_empty: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like `conform`, but drop rows that match any condition from `build_invalid_conditions`."""
    cast_exprs, checks = [], []
    for column, type_name in schema.items():
        cast_exprs.append(
            f"{casts.typed(quoted(column), type_name)} AS {quoted(column)}"
        )
        is_missing = f"{_null_if_empty(column, may_be_empty)} IS NULL"
        checks.append(f"({is_missing} OR _row.{quoted(column)} IS NOT NULL)")
    # Spark would push the filter below a plain projection and cast every value twice.
    typed_df = df.selectExpr(
        "*", f"explode(array(struct({', '.join(cast_exprs)}))) AS _row"
    )
    return typed_df.filter(" AND ".join(checks)).select("_row.*", *map(quoted, keep))


def build_invalid_conditions(
    schema: TargetSchema, may_be_empty: Collection[str] = ()
) -> dict[str, str]:
    """Map each non-string target column to a SQL condition that is true if its value can't be cast.

    In the `may_be_empty` columns, an empty string is treated as null rather than invalid.
    """
    return {
        column: casts.is_invalid(_null_if_empty(column, may_be_empty), type_name)
        for column, type_name in schema.items()
        if type_name != "STRING"
    }


def has_invalid_value(
    schema: TargetSchema, may_be_empty: Collection[str] = ()
) -> Column:
    """Return a boolean column that is true if any value in the row is invalid for its type."""
    return F.expr(
        " OR ".join(build_invalid_conditions(schema, may_be_empty).values()) or "false"
    )


def invalid_values(schema: TargetSchema, may_be_empty: Collection[str] = ()) -> Column:
    """Return an array column of `(column_name, raw_value)` structs for the row's invalid values."""
    entries = ["CAST(NULL AS STRUCT<column_name: STRING, raw_value: STRING>)"]
    for column, condition in build_invalid_conditions(schema, may_be_empty).items():
        entry = f"struct({sql_string(column)} AS column_name, {quoted(column)} AS raw_value)"
        entries.append(f"IF({condition}, {entry}, NULL)")
    return F.expr(f"array_compact(array({', '.join(entries)}))")


def align_keys(
    tables: Mapping[str, DataFrame], key_types: TargetSchema
) -> dict[str, DataFrame]:
    """Cast each join key to the same type in every table that has it, so that `007` matches `7`."""
    key_casts = {
        key: F.expr(casts.typed(quoted(key), dtype)) for key, dtype in key_types.items()
    }
    return {
        name: df.withColumns(
            {key: expr for key, expr in key_casts.items() if key in df.columns}
        )
        for name, df in tables.items()
    }


def _null_if_empty(column: str, may_be_empty: Collection[str]) -> str:
    return f"nullif({quoted(column)}, '')" if column in may_be_empty else quoted(column)
