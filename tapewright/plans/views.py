"""The loan models as catalog views, which store no data and always reflect the raw tables.

A persistent view must be defined in SQL, so the join logic is duplicated here. It works as in the
materialized models: join matches are counted, and the duplicate rows are distributed in chunks and
exploded in the final step.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tapewright.functions import casts
from tapewright.operators.joins import COPIES_PER_RUN
from tapewright.runtime import task_count
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    COLLATERAL,
    DELINQUENCY,
    DOCUMENTS,
    LOAN_ID,
    LOANS,
    PAYMENTS,
    RAW_TABLES,
)
from tapewright.sources.database import Database


@dataclass(frozen=True)
class ViewInputs:
    """The raw tables and upstream models that a view's query can reference."""

    raw: Database
    cleansed: Database
    keep_grain: bool = False

    def typed(self, table: str, *columns: str) -> str:
        """Return a subquery that casts the given raw columns (default: all) to their types."""
        types = RAW_TABLES[table]
        exprs = [
            f"{casts.typed(name, types[name])} AS {name}" for name in columns or types
        ]
        return f"(SELECT {', '.join(exprs)} FROM {self.raw.identifier(table)})"

    def loan_ids(self, *tables: str) -> list[str]:
        """Return a subquery selecting the typed loan IDs for each given raw table."""
        return [self.typed(table, LOAN_ID) for table in tables]

    def star(self, base: str, left: Sequence[str]) -> str:
        """Return SQL that left joins a typed raw table on loan ID, keeping only its own columns."""
        if self.keep_grain:
            return f"SELECT * FROM {self.typed(base)}"
        keys = [
            f"SELECT {LOAN_ID}, {n} AS _table FROM {source}"
            for n, source in enumerate(left)
        ]
        fanout = " * ".join(
            f"greatest(count_if(_table = {n}), 1)" for n in range(len(left))
        )
        join_sql = f"""
            {self.typed(base)} LEFT JOIN (
                SELECT {LOAN_ID} AS _key, {fanout} AS _copies
                FROM ({" UNION ALL ".join(keys)})
                GROUP BY {LOAN_ID}
            ) ON bigint({LOAN_ID}) = bigint(_key)
        """
        return self.repeated(RAW_TABLES[base], join_sql)

    def repeated(self, columns: Iterable[str], join_sql: str) -> str:
        """Return SQL selecting `columns`, repeating each row `_copies` times (once if null)."""
        return f"""
            SELECT * EXCEPT (_left, _copy)
            FROM (
                SELECT /*+ REPARTITION({task_count(self.raw.spark)}) */ {", ".join(columns)},
                    explode(sequence(coalesce(_copies, 1L), 1L, -{COPIES_PER_RUN}L)) AS _left
                FROM {join_sql}
            )
            LATERAL VIEW explode(array_repeat(true, int(least(_left, {COPIES_PER_RUN})))) AS _copy
        """


def borrowers(inputs: ViewInputs) -> str:
    """Return SQL for typed borrowers with their co-borrower's relationship (empty if none)."""
    relationship = "relationship_to_borrower"
    columns = [column for column in RAW_TABLES[BORROWERS] if column != relationship]
    sql = f"""
        {inputs.typed(BORROWERS, *columns)} LEFT JOIN (
            SELECT co_borrower_id AS _key, {relationship}, count(*) AS _copies
            FROM {inputs.typed(CO_BORROWERS, "co_borrower_id", relationship)}
            GROUP BY ALL
        ) ON co_borrower_id = _key
    """
    return inputs.repeated(
        [*columns, f"coalesce({relationship}, '') AS {relationship}"], sql
    )


def documents(inputs: ViewInputs) -> str:
    """Return SQL for typed documents, adding the loan ID in UUID format."""
    key_queries = inputs.loan_ids(
        BORROWERS, CO_BORROWERS, COLLATERAL, DELINQUENCY, LOANS
    )
    return f"""
        SELECT {LOAN_ID}, {casts.integer_as_uuid(LOAN_ID)} AS loan_uuid, * EXCEPT ({LOAN_ID})
        FROM ({inputs.star(DOCUMENTS, key_queries)})
    """


def loan_master(inputs: ViewInputs, collateral: str) -> str:
    """Return SQL joining typed loan terms to the current collateral model and other raw tables."""
    key_queries = inputs.loan_ids(
        BORROWERS, CO_BORROWERS, DELINQUENCY, PAYMENTS, DOCUMENTS
    )
    return inputs.star(LOANS, [inputs.cleansed.identifier(collateral), *key_queries])
