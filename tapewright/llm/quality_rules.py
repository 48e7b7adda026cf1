"""Reject documents whose text statistics are outliers for their language and source.

Each population's mean and covariance are minimum covariance determinant (MCD) estimates, computed
from its most concentrated subset so that they are robust to outliers. Each population is
hash-partitioned into blocks, each block finds its own MCD subset, and Spark sums their moments,
following De Ketelaere et al., "Real-time outlier detection for large datasets by RT-DetMCD" (2020).
No sampling is needed, no task holds more than one block, and the estimates stay in a DataFrame.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pandas_udf,
    pmod,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from tapewright.llm.frames import store
from tapewright.llm.text_statistics import STATISTICS, compute_text_statistics
from tapewright.operators.joins import counted_lookup

BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Maps each feature expression to its minimum standard deviation. Most prose has no symbols or
# duplicate lines, and a population may be mostly duplicates, so without this floor the covariance
# would be singular. The constants in the ratios smooth the values for very short texts.
FEATURES = {
    "ln(n_words + 1)": 1.0,
    "ln((word_chars + 100) / (n_words + 20))": 0.08,
    "sqrt(n_symbols / (n_words + 20))": 0.06,
    "sqrt(n_capitals / (word_chars + 100))": 0.06,
    "sqrt(n_punctuation / (word_chars + 100))": 0.05,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.15,
    "sqrt(n_repeat_words / (n_words + 20))": 0.12,
    "sqrt(n_stutters / (n_words + 20))": 0.07,
}
_COVARIANCE_FLOOR = np.diag(np.square(list(FEATURES.values())))
_N_FEATURES = len(FEATURES)
_REWEIGHTING_LEVEL = 0.975


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    quantile: float = 0.9999,
    support_fraction: float = 0.6,
    min_population: int = 50,
    block_rows: int = 2048,
) -> DataFrame:
    """Return `doc_id`, the text statistics, `base_failed`, `distance` and `kept` for each row.

    `base_failed` flags texts that are null, have fewer than ten words, or have over 20% repeated
    words. These are always rejected and are excluded from fitting. Other documents are kept unless
    their Mahalanobis `distance` exceeds the given `quantile` for a normally distributed population.

    A population is the set of documents with equal `group_by` values, using null-safe equality. If
    it has fewer than `min_population` documents, trailing columns are dropped until it is large
    enough. If even the whole table is too small, the distance is null and the document is kept. The
    MCD subset covers `support_fraction` of each block, with ties going to the smaller `doc_id`.
    Duplicate rows are each counted and returned.
    """
    scopes = array(
        *(_population_key(group_by[:depth]) for depth in range(len(group_by), -1, -1))
    )
    doc_stats = store(
        compute_text_statistics(docs, scopes.alias("scopes")), "statistics"
    ).withColumns(
        {
            "group": col("scopes")[0],
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "point": array(*map(expr, FEATURES)),
        }
    )
    groups = doc_stats.groupBy("group", "scopes").agg(
        count("*").alias("n_rows"), count_if(~col("base_failed")).alias("n_sound")
    )
    groups = store(
        _assign_populations(store(groups, "groups"), min_population), "populations"
    )
    estimates = _fit_robust_estimates(
        doc_stats.where("NOT base_failed"), groups, support_fraction, block_rows
    )
    models = groups.join(estimates, "population").select(
        "group", "n_rows", "centre", "whitening"
    )

    with_models = counted_lookup(
        doc_stats, store(models, "estimates"), "group", "n_rows", "left"
    )
    is_outlier = col("distance") > _chi_square_quantile(quantile) ** 0.5
    return with_models.select(
        "doc_id", *STATISTICS, "base_failed", _mahalanobis_distance().alias("distance")
    ).withColumn("kept", ~col("base_failed") & ~coalesce(is_outlier, lit(False)))


def find_mcd_subset(points: np.ndarray, subset_size: int) -> np.ndarray:
    """Return the indices of the `subset_size` points with the lowest covariance determinant found.

    Each concentration step (C-step) selects the points nearest to the current subset, which never
    increases the determinant. The search runs from several initial subsets: around the median, and
    at the low and high end of each feature.
    """
    min_std = np.sqrt(np.diag(_COVARIANCE_FLOOR))
    distances_to_median = np.square((points - np.median(points, axis=0)) / min_std).sum(
        axis=1
    )
    best_subset, best_logdet = None, np.inf
    for distances in (distances_to_median, *points.T, *-points.T):
        prev_logdet = np.inf
        while True:
            subset = np.argsort(distances, kind="stable")[:subset_size]
            mean, covariance = _mean_and_covariance(_compute_moments(points[subset]))
            logdet = np.linalg.slogdet(covariance)[1]
            if logdet < best_logdet:
                best_subset, best_logdet = subset, logdet
            if logdet > prev_logdet - 1e-4:
                break
            prev_logdet = logdet
            distances = _squared_distances(points, mean, covariance)
    return best_subset


def _population_key(columns: Sequence[str]) -> Column:
    values = array(*(col(column).cast("string") for column in columns))
    return to_json(values.cast("array<string>"))


def _assign_populations(groups: DataFrame, min_population: int) -> DataFrame:
    """Assign each group its most specific `population` that is large enough, with its `size`."""
    candidates = groups.selectExpr("*", "posexplode(scopes) AS (breadth, population)")
    sizes = candidates.groupBy("population").agg(F.sum("n_sound").alias("size"))
    return (
        candidates.join(sizes.where(col("size") >= min_population), "population")
        .groupBy("group", "n_rows")
        .agg(min_by(struct("population", "size"), "breadth").alias("narrowest"))
        .select("group", "n_rows", "narrowest.*")
    )


def _fit_robust_estimates(
    valid_docs: DataFrame, groups: DataFrame, support_fraction: float, block_rows: int
) -> DataFrame:
    """Estimate the `centre` and `whitening` matrix of each population assigned to a group."""

    def fit_block(block: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(block.sort_values("doc_id")["point"])
        subset = find_mcd_subset(points, int(np.ceil(support_fraction * len(points))))
        distances = _squared_distances(
            points, *_mean_and_covariance(_compute_moments(points[subset]))
        )
        is_inlier = distances <= max(
            _chi_square_quantile(_REWEIGHTING_LEVEL), distances.min()
        )
        moments = _compute_moments(points[is_inlier]).ravel()
        return pd.DataFrame(
            {"population": [block["population"].iloc[0]], "moments": [moments]}
        )

    @pandas_udf("centre array<double>, whitening array<double>")
    def estimate_from_moments(moments: pd.Series) -> pd.DataFrame:
        estimates = [
            _mean_and_covariance(sums.reshape(_N_FEATURES + 1, -1)) for sums in moments
        ]
        rows = [
            (mean, _whitening_matrix(covariance).ravel())
            for mean, covariance in estimates
        ]
        return pd.DataFrame(rows, columns=["centre", "whitening"])

    populations = groups.select("population", "size").distinct()
    populations = populations.withColumn("n_blocks", ceil(col("size") / block_rows))
    members = valid_docs.select(
        "doc_id", "point", explode("scopes").alias("population")
    )
    pooled_moments = array(
        *(F.sum(col("moments")[i]) for i in range((_N_FEATURES + 1) ** 2))
    )
    return (
        counted_lookup(members, populations, "population", "size")
        .withColumn("block", pmod(xxhash64("doc_id"), "n_blocks"))
        .groupBy("population", "block")
        .applyInPandas(fit_block, "population string, moments array<double>")
        .groupBy("population")
        .agg(pooled_moments.alias("moments"))
        .select("population", estimate_from_moments("moments").alias("fit"))
        .select("population", "fit.*")
    )


def _mahalanobis_distance() -> Column:
    """Return the norm of `whitening @ (point - centre)`, where `whitening` is lower triangular."""
    term = "whitening[{0}] * (point[{1}] - centre[{1}])".format
    components = [
        " + ".join(term(i * _N_FEATURES + j, j) for j in range(i + 1))
        for i in range(_N_FEATURES)
    ]
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))


def _compute_moments(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-products as one matrix, additive across disjoint sets."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return (
        mean,
        moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean) + _COVARIANCE_FLOOR,
    )


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance))


def _squared_distances(
    points: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.square((points - mean) @ _whitening_matrix(covariance).T).sum(axis=1)


def _chi_square_quantile(probability: float) -> float:
    """Return the Wilson-Hilferty approximation, with one degree of freedom per feature."""
    variance = 2 / (9 * _N_FEATURES)
    return (
        _N_FEATURES
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    )
