"""Declarative data quality tests for stored tables. A test passes when it finds no failures."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tapewright.functions.names import quoted
from tapewright.runtime import run_concurrently, metadata_table

logger = logging.getLogger(__name__)

UNIQUE = "unique"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class DataTest:
    """A `UNIQUE` or `NOT_NULL` test on a single column."""

    table: str
    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in (UNIQUE, NOT_NULL):
            raise ValueError(f"Unknown kind of test: {self.kind!r}")

    def failures(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return duplicate values with their counts (`UNIQUE`) or rows with a null (`NOT_NULL`)."""
        find_failures = repeated_values if self.kind == UNIQUE else null_rows
        return find_failures(tables[self.table], self.column)


@dataclass(frozen=True)
class DataTestReport:
    """The failure count for each test that ran."""

    n_failures: dict[DataTest, int]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not any(self.n_failures.values())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per test."""
        return metadata_table(
            spark,
            [(*astuple(test), n, n == 0) for test, n in self.n_failures.items()],
            "table_name STRING, column_name STRING, test_name STRING, "
            "n_failures BIGINT, passed BOOLEAN",
        )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value as `failing_value`, with its count as `n_rows`."""
    values_df = df.select(col(quoted(column)).alias("failing_value"))
    counts_df = values_df.groupBy("failing_value").agg(count("*").alias("n_rows"))
    return counts_df.filter("failing_value IS NOT NULL AND n_rows > 1")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(col(quoted(column)).isNull())


def run_tests(
    spark: SparkSession, tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataTestReport:
    """Run all tests, even if some fail, and log any failures."""
    failure_counts = run_concurrently(
        spark, lambda test: test.failures(tables).count(), tests
    )
    report = DataTestReport(dict(zip(tests, failure_counts)))
    failed = [
        f"{test.kind} of {test.table}.{test.column} ({n})"
        for test, n in report.n_failures.items()
        if n
    ]
    if failed:
        logger.warning(
            "%d of %d data tests failed: %s", len(failed), len(tests), ", ".join(failed)
        )
    return report
