"""The warehouse: a raw database, a cleansed database and the pipelines between them."""

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from tapewright.operators.data_tests import DataTest, DataTestReport, run_tests
from tapewright.operators.incremental import load_incrementally
from tapewright.operators.joins import COPIES_COLUMN, as_counted, expand_rows
from tapewright.plans.ingest import (
    IngestReport,
    ingest,
    ingest_once,
    build_landing_schema,
)
from tapewright.plans.models import MODEL_TESTS, MODELS, Model, ModelInputs
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.views import ViewInputs
from tapewright.runtime import (
    run_in_dependency_order,
    materialize,
    metadata_table,
    session_defaults,
    union_all,
)
from tapewright.schemas import LOAN_ID, RAW_TABLES
from tapewright.sources.bucket import Bucket
from tapewright.sources.csv_files import CsvFiles
from tapewright.sources.database import Database
from tapewright.sources.folders import Folder

# Use small input splits: a row takes a few bytes on disk but about 100 in memory when aggregated.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8m"}


@dataclass(frozen=True)
class RunReport:
    """The ingestion and data test results of a pipeline run."""

    ingest: IngestReport
    tests: DataTestReport


class Warehouse:
    """A raw and a cleansed database. If `root` is set, each is stored under `<root>/<name>`.

    `models` and `tests` default to the built-in models and data tests.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str = "raw",
        cleansed: str = "cleansed",
        root: str | None = None,
        *,
        models: Iterable[Model] = tuple(MODELS.values()),
        tests: Iterable[DataTest] = tuple(MODEL_TESTS),
    ):
        self.spark = spark
        self.models = {model.name: model for model in models}
        self.tests = list(tests)
        self._root = root
        self.raw = self._open(raw)
        self.cleansed = self.database(cleansed)

    def database(self, name: str) -> Database:
        """Open an output database.

        It cannot be the raw database, because many output tables share their input table's name.
        """
        database = self._open(name)
        if database.location == self.raw.location:
            raise ValueError(
                "Results must not be written to the database of their raw inputs"
            )
        return database

    def existing_database(self, name: str) -> Database:
        """Open a database that already exists in the catalog or the root folder."""
        exists_in_root = self._root and name in Folder(self.spark, self._root).names()
        if not exists_in_root and not self.spark.catalog.databaseExists(name):
            raise ValueError(f"There is no database {name!r}")
        return self._open(name)

    def build(
        self,
        models: Iterable[str] | None = None,
        *,
        keep_grain: bool = False,
        strict: bool = False,
        landed_before: datetime | None = None,
    ) -> None:
        """Fully rebuild the given models (default: all), starting with their upstream models.

        Views are also created in dependency order. They always expose all raw rows, with invalid
        values as null, but a `strict` run validates the inputs of the built-in views too.
        """
        names = list(self.models if models is None else models)
        inputs = self._inputs(names, keep_grain, strict, landed_before)
        self._write_each(names, inputs, lambda model: self._rebuild(model, inputs))

    def update(
        self,
        models: Iterable[str] | None = None,
        *,
        full_refresh: bool = False,
        keep_grain: bool = False,
        strict: bool = False,
        landed_before: datetime | None = None,
    ) -> dict[str, DataFrame]:
        """Like `build`, but apply each model's incremental load rule, which requires a loan ID.

        Returns a DataFrame, possibly with copy counts, for each incremental model built in full.
        """
        names = list(self.models if models is None else models)
        inputs = self._inputs(names, keep_grain, strict, landed_before)
        rebuilt = {}

        def load_model(model: Model) -> None:
            if model.rule is None:
                self._rebuild(model, inputs)
                return
            df = load_incrementally(
                self.cleansed,
                model.name,
                model.rows(inputs),
                LOAN_ID,
                model.rule,
                full_refresh=full_refresh,
                hot=inputs.raw.hot_loans(model.base) if model.base else (),
            )
            if df is not None:
                rebuilt[model.name] = df

        self._write_each(names, inputs, load_model)
        return rebuilt

    def test(self) -> DataTestReport:
        """Run the configured data tests on the cleansed tables."""
        return run_tests(self.spark, self.cleansed, self.tests)

    def run(
        self,
        bucket_folder: str,
        *,
        prefix: str = "",
        inventory: DataFrame | None = None,
        keep_grain: bool = False,
        audit: Database | None = None,
    ) -> RunReport:
        """Ingest the bucket's files into the raw tables, update every model and run the data tests.

        Rejected files and failed tests are reported but do not abort or roll back the load. If all
        runs use the same `audit` database, each file is ingested only once.
        """
        track_files = audit is not None
        for table, columns in RAW_TABLES.items():
            self.raw.create_if_absent(
                table, build_landing_schema(columns, with_origin=track_files)
            )
        bucket = Bucket(self.spark, bucket_folder)
        files = CsvFiles(bucket, bucket.list_files(prefix, inventory)).routed_to(
            *RAW_TABLES
        )
        report = (
            ingest_once(files, self.raw, audit)
            if track_files
            else ingest(files, self.raw)
        )
        self.update(keep_grain=keep_grain)
        return RunReport(report, self.test())

    def refresh_and_compare(self, *, keep_grain: bool = False) -> DataFrame:
        """Fully refresh every model and return the drift left by incremental loads."""
        # Replacing a table does not delete its old files, so the previous version stays readable.
        before = {
            name: self.cleansed[name]
            for name, model in self.models.items()
            if model.rule
        }
        rebuilt = self.update(full_refresh=True, keep_grain=keep_grain)
        drift = model_drift(self.spark, before, ChainMap(rebuilt, self.cleansed))
        with session_defaults(self.spark, _SMALL_SPLITS):
            return materialize(drift, "drift")

    def _open(self, name: str) -> Database:
        return Database(
            self.spark, name, f"{self._root}/{name}" if self._root else None
        )

    def _inputs(
        self,
        names: list[str],
        keep_grain: bool,
        strict: bool,
        landed_before: datetime | None,
    ) -> ModelInputs:
        """Build the model inputs.

        Counting all raw tables together is only worthwhile when all six models have join fan-out.
        """
        builds_all = MODELS.keys() <= set(names) and all(
            table in self.raw for table in RAW_TABLES
        )
        raw = RawRows(
            self.raw, landed_before, strict, share_counts=builds_all and not keep_grain
        )
        return ModelInputs(raw, self.cleansed, keep_grain)

    def _rebuild(self, model: Model, inputs: ModelInputs) -> None:
        self.cleansed.replace(model.name, expand_rows(model.rows(inputs)))

    def _write_each(
        self,
        names: Iterable[str],
        inputs: ModelInputs,
        write_table: Callable[[Model], None],
    ) -> None:
        def publish(model: Model) -> None:
            if not model.view:
                write_table(model)
                return
            if inputs.raw.strict and model.rows:
                model.rows(inputs)
            query = model.view(ViewInputs(self.raw, self.cleansed, inputs.keep_grain))
            self.cleansed.create_view(model.name, query)

        run_in_dependency_order(
            self.spark,
            lambda name: publish(self.models[name]),
            names,
            needs=lambda name: self.models[name].upstream,
        )


def model_summary(spark: SparkSession, cleansed: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's row, loan, duplicate-loan and null-key counts, and its total amount."""
    loan_stats = union_all(
        cleansed[model.name]
        .groupBy(lit(model.name).alias("model"), LOAN_ID)
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"sum({model.amount_column or 'CAST(NULL AS DECIMAL(8,2))'}) AS amount"
            ),
        )
        for model in MODELS.values()
    )
    return _aggregate_by_model(
        spark,
        MODELS,
        loan_stats,
        n_rows="sum(n_rows)",
        n_loans="count(loan_id)",
        n_repeated_loans="count_if(loan_id IS NOT NULL AND n_rows > 1)",
        n_null_keys="sum(n_rows) FILTER (WHERE loan_id IS NULL)",
        amount_total="CAST(sum(amount) AS DECIMAL(38,2))",
    ).fillna(0, ["n_rows", "n_loans", "n_repeated_loans", "n_null_keys"])


def model_drift(
    spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two versions of each model and return drift metrics.

    `missing_loans` counts loans found only in `after`. `stale_loans` counts loans in both versions
    that differ in a value or in a row's number of copies. `after` may include copy counts.
    """

    def diff_by_loan(model: str) -> DataFrame:
        before_df = before[model].selectExpr(
            "*", "1L AS _was", f"0L AS {COPIES_COLUMN}"
        )
        after_df = as_counted(after[model]).selectExpr("*", "0L AS _was")
        row_counts = (
            before_df.unionByName(after_df)
            .groupBy(before[model].columns)
            .agg(expr("sum(_was) AS was"), expr(f"sum({COPIES_COLUMN}) AS now"))
        )
        return row_counts.groupBy(lit(model).alias("model"), LOAN_ID).agg(
            expr("sum(was) AS rows_before"),
            expr("sum(now) AS rows_after"),
            expr("bool_or(was != now) AS differs"),
        )

    return _aggregate_by_model(
        spark,
        before,
        union_all(map(diff_by_loan, before)),
        rows_before="sum(rows_before)",
        rows_after="sum(rows_after)",
        missing_loans="count_if(rows_before = 0)",
        stale_loans="count_if(differs AND rows_before > 0 AND rows_after > 0)",
    ).fillna(0)


def _aggregate_by_model(
    spark: SparkSession, names: Iterable[str], df: DataFrame, **aggregates: str
) -> DataFrame:
    """Aggregate by `model`, returning null metrics for any model with no rows."""
    models = metadata_table(spark, [(name,) for name in names], "model STRING")
    metrics = df.groupBy("model").agg(
        *(expr(sql).alias(n) for n, sql in aggregates.items())
    )
    # Safe to broadcast: there is at most one row per model.
    return models.join(broadcast(metrics), "model", "left")
