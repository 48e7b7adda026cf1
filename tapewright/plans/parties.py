"""Entity resolution: group loans with shared parties, and ids that refer to the same person."""

from pyspark.sql import DataFrame

from tapewright.functions.casts import trim_whitespace
from tapewright.operators.components import find_connected_components
from tapewright.plans.portfolio import loan_parties
from tapewright.plans.raw_rows import RawRows
from tapewright.schemas import BORROWERS, LOAN_ID


def linked_loans(raw: RawRows) -> DataFrame:
    """Group loans into connected components linked by shared borrowers and co-borrowers."""
    edges_df = loan_parties(raw).selectExpr(f"{LOAN_ID} AS member", "person_id AS link")
    return find_connected_components(edges_df).toDF(LOAN_ID, "group_id", "group_size")


def identities(raw: RawRows) -> DataFrame:
    """Resolve each borrower id to an identity using shared SSNs and email addresses.

    Masked or all-zero SSNs, and emails without an `@`, are placeholders and never match.
    """
    link_expr = r"""
        stack(
            2,
            IF(tax_number RLIKE r'^(?!0{9})[0-9]{9}\z', tax_number, NULL),
            IF(contains(mailbox, '@'), mailbox, NULL)
        ) AS link
    """
    borrowers_df = raw.typed(BORROWERS, "borrower_id", "ssn", "email").selectExpr(
        "borrower_id AS member",
        f"replace({trim_whitespace('ssn')}, '-', '') AS tax_number",
        f"lower({trim_whitespace('email')}) AS mailbox",
    )
    components_df = find_connected_components(
        borrowers_df.selectExpr("member", link_expr)
    )
    return components_df.toDF("borrower_id", "identity_id", "n_ids")
