"""The six cleansed loan models.

Each model casts its raw base table and joins it to other tables. Only the borrowers model selects a
column from a join. In the other five, joins only drop unmatched rows and fan out rows with multiple
matches, which inflates totals. `keep_grain` preserves the filtering but avoids the fan-out.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from tapewright.functions import casts
from tapewright.operators import joins
from tapewright.operators.data_tests import NOT_NULL, UNIQUE, DataTest
from tapewright.operators.incremental import LoadRule
from tapewright.operators.skew import estimate_hot_keys
from tapewright.plans import views
from tapewright.plans.raw_rows import RawRows
from tapewright.schemas import (
    BORROWERS,
    CO_BORROWERS,
    COLLATERAL,
    DELINQUENCY,
    DOCUMENTS,
    LOAN_ID,
    LOANS,
    PAYMENTS,
)

BORROWERS_CLEANSED = "borrowers_cleansed"
COLLATERAL_CLEANSED = "collateral_cleansed"
DELINQUENCY_CLEANSED = "delinquency_cleansed"
DOCUMENTS_CLEANSED = "documents_cleansed"
LOAN_MASTER_CLEANSED = "loan_master_cleansed"
PAYMENTS_CLEANSED = "payments_cleansed"


@dataclass(frozen=True)
class ModelInputs:
    """Inputs available to a model: the raw tables and the materialized upstream models."""

    raw: RawRows
    cleansed: Mapping[str, DataFrame] = field(default_factory=dict)
    keep_grain: bool = False

    def star(
        self,
        base_table: str,
        inner: Sequence[joins.MatchSource] = (),
        left: Sequence[joins.MatchSource] = (),
    ) -> DataFrame:
        """Cast a raw table and star join it on loan id, without adding any columns."""
        base_df = self.raw.typed(base_table)
        if not self.keep_grain:
            return joins.star_join(
                base_df, LOAN_ID, inner, left, self.raw.hot_loans(base_table)
            )
        if inner:
            matched_keys = joins.intersect_keys(inner, LOAN_ID)
            return joins.lookup(
                base_df,
                matched_keys,
                LOAN_ID,
                "left_semi",
                self.raw.hot_loans(base_table),
            )
        return base_df


@dataclass(frozen=True)
class Model:
    """A named table and the function that builds its rows, which may carry a copy count.

    Updates load the model incrementally using `rule`, or fully refresh it if there is no rule.
    `base` is its raw source table, `amount_column` is the column totaled in summaries, and
    `upstream` lists the models it depends on. A model with a `view` is not materialized and does
    not need `rows`: every run publishes the query returned by `view` under the model's name.
    """

    name: str
    rows: Callable[[ModelInputs], DataFrame] | None = None
    rule: LoadRule | None = None
    base: str | None = None
    amount_column: str | None = None
    upstream: Sequence[str] = ()
    view: Callable[[views.ViewInputs], str] | None = None


def borrowers(inputs: ModelInputs) -> DataFrame:
    """Return typed borrowers with their co-borrower's relationship, or an empty string if none."""
    relationship_col = "relationship_to_borrower"
    borrowers_df = inputs.raw.typed(BORROWERS).drop(relationship_col)
    co_borrowers_df = inputs.raw.typed(CO_BORROWERS, "co_borrower_id", relationship_col)
    left_hot_keys, right_hot_keys = (
        estimate_hot_keys(df, "co_borrower_id")
        for df in (borrowers_df, co_borrowers_df)
    )
    return joins.left_join(
        borrowers_df, co_borrowers_df, "co_borrower_id", left_hot_keys, right_hot_keys
    ).fillna({relationship_col: ""})


def collateral(inputs: ModelInputs) -> DataFrame:
    """Return typed collateral joined in sequence to loans, borrowers and co-borrowers."""
    collateral_df = inputs.raw.typed(COLLATERAL)
    if inputs.keep_grain:
        return collateral_df
    join_sources = inputs.raw.matches(LOANS, BORROWERS, CO_BORROWERS)
    return joins.chain_join(
        collateral_df, LOAN_ID, join_sources, inputs.raw.hot_loans(COLLATERAL)
    )


def delinquency(inputs: ModelInputs) -> DataFrame:
    """Return typed delinquency reports for loans that have terms and a borrower."""
    raw = inputs.raw
    return inputs.star(
        DELINQUENCY,
        inner=raw.matches(LOANS, BORROWERS),
        left=raw.matches(CO_BORROWERS, COLLATERAL),
    )


def documents(inputs: ModelInputs) -> DataFrame:
    """Return typed documents, adding the loan id as a UUID for systems that key on that format."""
    join_sources = inputs.raw.matches(
        BORROWERS, CO_BORROWERS, COLLATERAL, DELINQUENCY, LOANS
    )
    loan_uuid = f"{casts.integer_as_uuid(LOAN_ID)} AS loan_uuid"
    joined_df = inputs.star(DOCUMENTS, left=join_sources)
    return joined_df.selectExpr(LOAN_ID, loan_uuid, f"* EXCEPT ({LOAN_ID})")


def loan_master(inputs: ModelInputs) -> DataFrame:
    """Return typed loan terms joined to the cleansed collateral table and the other raw tables."""
    raw = inputs.raw
    child_sources = raw.matches(
        BORROWERS, CO_BORROWERS, DELINQUENCY, PAYMENTS, DOCUMENTS
    )
    return inputs.star(
        LOANS, left=[inputs.cleansed[COLLATERAL_CLEANSED], *child_sources]
    )


def payments(inputs: ModelInputs) -> DataFrame:
    """Return typed payments for loans that have terms and a borrower."""
    raw = inputs.raw
    left_join_tables = (
        () if inputs.keep_grain else (CO_BORROWERS, COLLATERAL, DELINQUENCY)
    )
    return inputs.star(
        PAYMENTS,
        inner=raw.matches(LOANS, BORROWERS),
        left=raw.matches(*left_join_tables),
    )


MODELS = {
    model.name: model
    for model in (
        Model(
            BORROWERS_CLEANSED, borrowers, LoadRule.REPLACE_BY_KEY, BORROWERS, "income"
        ),
        Model(
            COLLATERAL_CLEANSED,
            collateral,
            LoadRule.ABOVE_HIGHEST_KEY,
            COLLATERAL,
            "collateral_value",
        ),
        Model(DELINQUENCY_CLEANSED, delinquency, LoadRule.KNOWN_KEYS_ONLY, DELINQUENCY),
        Model(DOCUMENTS_CLEANSED, documents, LoadRule.NEW_KEYS_ONLY, DOCUMENTS),
        Model(
            LOAN_MASTER_CLEANSED,
            loan_master,
            LoadRule.NEW_KEYS_ONLY,
            LOANS,
            "loan_amount",
            upstream=[COLLATERAL_CLEANSED],
        ),
        Model(
            PAYMENTS_CLEANSED,
            payments,
            LoadRule.REPLACE_BY_KEY,
            PAYMENTS,
            "payment_amount",
        ),
    )
}

MODEL_TESTS = [
    DataTest(model, LOAN_ID, test_type)
    for model in MODELS
    for test_type in (UNIQUE, NOT_NULL)
]

VIEWS = {
    BORROWERS_CLEANSED: views.borrowers,
    DOCUMENTS_CLEANSED: views.documents,
    LOAN_MASTER_CLEANSED: partial(views.loan_master, collateral=COLLATERAL_CLEANSED),
}


def with_views(view_names: Collection[str] = tuple(VIEWS)) -> list[Model]:
    """Return all six models, declaring those in `view_names` (default: all of `VIEWS`) as views."""
    return [
        replace(model, view=VIEWS[name], rule=None) if name in view_names else model
        for name, model in MODELS.items()
    ]
