"""Unpivot multiple tables into one long table, so that all columns are profiled in one pass."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DoubleType

from tapewright.functions.names import by_position, given_name, get_string_columns
from tapewright.runtime import metadata_table, union_all


class TableColumn(NamedTuple):
    """A table column and its 1-based position among that table's selected columns."""

    table_name: str
    column_name: str
    column_no: int


class Cells:
    """The unpivoted values of the selected columns, by default all string columns.

    `rows` holds each `value` as a string, with its `column_id`, which is an index into `columns`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        columns_by_table: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.columns: list[TableColumn] = []
        unpivoted_dfs = []
        for table in tables if columns_by_table is None else columns_by_table:
            df = tables[table]
            column_names = (
                get_string_columns(df)
                if columns_by_table is None
                else columns_by_table[table]
            )
            if column_names:
                unpivoted_dfs.append(
                    _unpivot(df, column_names, first_id=len(self.columns))
                )
                self.columns += [
                    TableColumn(table, name, position)
                    for position, name in enumerate(column_names, 1)
                ]
        schema = "column_id INT, value STRING"
        self.rows = (
            union_all(unpivoted_dfs)
            if unpivoted_dfs
            else metadata_table(spark, [], schema)
        )

    def names(self) -> DataFrame:
        """Return `columns` as a DataFrame keyed by `column_id`."""
        return metadata_table(
            self.spark,
            [(column_id, *column) for column_id, column in enumerate(self.columns)],
            "column_id INT, table_name STRING, column_name STRING, column_no INT",
        )

    def measure(self, *aggregates: str, of: DataFrame | None = None) -> DataFrame:
        """Return one row per column, with its names and the given SQL aggregates.

        Aggregates run over `rows`, or over the derived DataFrame `of` if provided. They are null
        for a column with no rows.
        """
        df = self.rows if of is None else of
        metrics = df.groupBy("column_id").agg(*map(expr, aggregates))
        # The broadcast side has one row per column, regardless of table size.
        return self.names().join(broadcast(metrics), "column_id", "left")


def _unpivot(df: DataFrame, column_names: Sequence[str], first_id: int) -> DataFrame:
    double_cols = {
        given_name(field) for field in df.schema if field.dataType == DoubleType()
    }
    df, aliases = by_position(df)
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers cast to the same string.
    value_exprs = [
        f"string({aliases[name]}{' + 0D' if name in double_cols else ''})"
        for name in column_names
    ]
    cells = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (place, value)"
    )
    return cells.selectExpr(f"place + {first_id} AS column_id", "value")
