"""Score each loan's probability of becoming seriously delinquent."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tapewright.plans.portfolio import SERIOUS_DAYS_PAST_DUE, label
from tapewright.plans.raw_rows import RawRows
from tapewright.runtime import materialize
from tapewright.schemas import BORROWERS, DELINQUENCY, LOAN_ID, LOANS

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

_LOAN_TYPE_BUCKETS = 32

# (SQL expression, min, max) for each feature. Out-of-range values are treated as missing.
_NUMERIC_FEATURES = (
    ("log10(loan_amount)", 1, 10),
    ("interest_rate", 0, 60),
    ("unix_date(origination_date) / 365.25 + 1970", 1950, 2100),
    ("log2(datediff(maturity_date, origination_date))", 0, 16),
    ("log10(income)", 2, 7),
    ("credit_score", 250, 950),
)


@dataclass(frozen=True)
class RiskScores:
    """Each loan's `label`, `held_out` flag and `risk` score, plus the ROC AUC on the holdout set.

    The AUC is None unless the holdout set contains both classes.
    """

    loans: DataFrame
    held_out_auc: float | None


def score_loans(raw: RawRows) -> RiskScores:
    """Fit a logistic regression on the labelled loans outside the holdout set and score all loans.

    Features use only data known at origination: loan terms, borrower income and credit score.
    """
    examples = materialize(_build_features_and_labels(raw), "risk-examples")
    count_rows = examples.groupBy("held_out", "label").count().collect()
    class_counts = {
        (held_out, is_positive): n for held_out, is_positive, n in count_rows
    }
    n_pos = class_counts.get((False, True), 0)
    n_neg = class_counts.get((False, False), 0)

    examples = examples.withColumns(
        {"features": array_to_vector("features"), "target": col("label").cast("double")}
    )
    if n_pos and n_neg:
        estimator = LogisticRegression(labelCol="target", regParam=0.01, tol=1e-4)
        model = estimator.fit(examples.filter("label IS NOT NULL AND NOT held_out"))
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = examples.withColumn("risk", lit((n_pos + 1) / (n_pos + n_neg + 2)))

    auc = None
    if (True, True) in class_counts and (True, False) in class_counts:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", labelCol="target"
        )
        auc = evaluator.evaluate(scored.filter("label IS NOT NULL AND held_out"))
        logger.info("Area under the held-out ROC curve: %.3f", auc)
    return RiskScores(scored.select(LOAN_ID, "label", "held_out", "risk"), auc)


def _build_features_and_labels(raw: RawRows) -> DataFrame:
    is_seriously_delinquent = F.max("delinquency_status") >= SERIOUS_DAYS_PAST_DUE
    labels = (
        raw.typed(DELINQUENCY)
        .groupBy(LOAN_ID)
        .agg(is_seriously_delinquent.alias("label"))
    )
    term_cols = [
        "loan_type",
        "loan_amount",
        "interest_rate",
        "origination_date",
        "maturity_date",
    ]
    return (
        raw.current(LOANS, *term_cols)
        .join(raw.current(BORROWERS, "income", "credit_score"), LOAN_ID, "left")
        .join(labels, LOAN_ID, "left")
        .withColumn(
            "type_bucket", pmod(F.hash(label("loan_type")), lit(_LOAN_TYPE_BUCKETS))
        )
        .select(
            LOAN_ID,
            "label",
            (col(LOAN_ID) % HOLDOUT_MODULUS == 0).alias("held_out"),
            _features().alias("features"),
        )
    )


def _features() -> Column:
    """Build the feature array from the one-hot encoded loan type bucket and numeric features.

    Each numeric feature is centered on the midpoint of its range and has a missing-value indicator.
    """
    one_hot = f"transform(sequence(0, {_LOAN_TYPE_BUCKETS - 1}), n -> IF(type_bucket = n, 1D, 0D))"
    features = []
    for expr, low, high in _NUMERIC_FEATURES:
        in_range = f"{expr} BETWEEN {low} AND {high}"
        features.append(f"IF({in_range}, double({expr}) - {(low + high) / 2}D, 0D)")
        features.append(f"IF({in_range}, 0D, 1D)")
    return F.expr(f"concat({one_hot}, array({', '.join(features)}))")
