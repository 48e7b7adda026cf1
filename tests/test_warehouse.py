import uuid
from dataclasses import replace
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tapewright.operators.data_tests import NOT_NULL, UNIQUE, DataTest, run_tests
from tapewright.operators.joins import expand_rows
from tapewright.plans import inventory
from tapewright.plans.models import (
    COLLATERAL_CLEANSED,
    LOAN_MASTER_CLEANSED,
    MODELS,
    PAYMENTS_CLEANSED,
    VIEWS,
    Model,
    ModelInputs,
    with_views,
)
from tapewright.plans.raw_rows import RawRows
from tapewright.plans.warehouse import Warehouse, model_summary
from tapewright.queries.workspace import Workspace
from tapewright.runtime import union_all
from tapewright.schemas import RAW_TABLES
from tests.support import (
    assert_same_table,
    to_multiset,
    data_dir,
    inject_task_failure,
    raw_tables,
)


@pytest.fixture
def warehouse_of(spark, tmp_path):
    def make_warehouse(**rows_by_table):
        db_names = (f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "cleansed"))
        warehouse = Warehouse(spark, *db_names, root=str(tmp_path))
        for table, raw_df in raw_tables(spark, **rows_by_table).items():
            warehouse.raw.append(table, raw_df)
        return warehouse

    return make_warehouse


def test_rejects_same_database_for_raw_and_cleansed_layers(spark, database):
    for cleansed_name in (database.name, database.name.upper()):
        with pytest.raises(ValueError, match="raw inputs"):
            Warehouse(spark, database.name, cleansed_name)


def test_builds_upstream_collateral_model_before_loan_master(warehouse_of):
    warehouse = warehouse_of(
        loan_master_data=[{"loan_id": "7"}],
        borrowers_data=[{"loan_id": "007"}] * 2,
        collateral_details=[{"loan_id": "+7"}] * 3,
    )
    for _ in range(2):
        warehouse.build([LOAN_MASTER_CLEANSED])
        row_counts = {table: df.count() for table, df in warehouse.cleansed.items()}
        assert row_counts == {COLLATERAL_CLEANSED: 6, LOAN_MASTER_CLEANSED: 12}


def test_custom_models_are_built_once_in_dependency_order(spark, new_database):
    built_models = []

    def make_model(name, *upstream):
        def build_df(inputs):
            built_models.append(name)
            return union_all(
                [spark.range(1), *(inputs.cleansed[parent] for parent in upstream)]
            )

        return Model(name, build_df, upstream=upstream)

    diamond_dag = [
        make_model("last", "a", "b"),
        make_model("a", "first"),
        make_model("b", "first"),
        make_model("first"),
    ]
    tests = [DataTest("last", "id", NOT_NULL)]
    db_names = new_database().name, new_database().name
    warehouse = Warehouse(spark, *db_names, models=diamond_dag, tests=tests)
    warehouse.update()
    assert sorted(built_models) == ["a", "b", "first", "last"]
    assert warehouse.cleansed["last"].count() == 5
    assert warehouse.test().passed


def test_model_is_not_written_when_upstream_fails(spark, new_database):
    failing_model = Model("broken", lambda inputs: inject_task_failure(spark.range(1)))
    downstream_model = Model(
        "after", lambda inputs: spark.range(1), upstream=["broken"]
    )
    warehouse = Warehouse(
        spark,
        new_database().name,
        new_database().name,
        models=[failing_model, downstream_model],
    )
    with pytest.raises(PySparkException):
        warehouse.build(["after"])
    assert list(warehouse.cleansed) == []


def test_failed_strict_build_preserves_existing_table(warehouse_of):
    warehouse = warehouse_of(
        loan_master_data=[{"loan_id": "7"}],
        borrowers_data=[{"loan_id": "7"}],
        payment_history=[{"loan_id": "7", "payment_amount": "$5"}],
    )
    warehouse.build([PAYMENTS_CLEANSED])
    with pytest.raises(PySparkException, match=r"payment_amount: \[\$5\]"):
        warehouse.build([PAYMENTS_CLEANSED], strict=True)
    assert to_multiset(warehouse.cleansed[PAYMENTS_CLEANSED]) == to_multiset(
        [(7, None, None)]
    )


def test_strict_mode_validates_matched_and_unmatched_rows_for_any_join_strategy(
    warehouse_of, settings
):
    warehouse = warehouse_of(**dict.fromkeys(RAW_TABLES, [{"loan_id": "7"}]))
    warehouse.build(strict=True)
    warehouse.models = {
        name: replace(model, upstream=()) for name, model in MODELS.items()
    }
    for name, model in MODELS.items():
        valid_df = warehouse.raw[model.base]
        original_files = warehouse.cleansed[name].inputFiles()
        column = [
            column
            for column, data_type in RAW_TABLES[model.base].items()
            if data_type != "STRING"
        ][-1]
        for loan_id in "78":
            row = {"loan_id": loan_id, column: "$5"}
            invalid_tables = raw_tables(warehouse.spark, **{model.base: [row]})
            warehouse.raw.replace(
                model.base, valid_df.union(invalid_tables[model.base])
            )
            for threshold, run in product(
                ["10m", "-1"], [warehouse.build, warehouse.update]
            ):
                settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
                with pytest.raises(PySparkException, match=rf"{column}: \[\$5\]"):
                    run([name], strict=True)
        assert warehouse.cleansed[name].inputFiles() == original_files
        warehouse.raw.replace(model.base, valid_df)


@pytest.mark.parametrize("keep_grain", [False, True])
def test_view_matches_materialized_model(spark, keep_grain):
    warehouse = Workspace(spark, data_dir("sf0.001")).warehouse(models=with_views())
    warehouse.cleansed.replace(LOAN_MASTER_CLEANSED, spark.range(1))
    warehouse.build(VIEWS, keep_grain=keep_grain)
    inputs = ModelInputs(RawRows(warehouse.raw), warehouse.cleansed, keep_grain)
    for name in VIEWS:
        assert not warehouse.cleansed.stores(name)
        expected_df = expand_rows(MODELS[name].rows(inputs))
        assert_same_table(warehouse.cleansed[name].toArrow(), expected_df.toArrow())


def test_empty_models_are_summarized_and_pass_data_tests(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.build(strict=True)
    assert warehouse.test().passed
    summary_df = model_summary(spark, warehouse.cleansed)
    assert to_multiset(summary_df) == to_multiset(
        (model, 0, 0, 0, 0, None) for model in MODELS
    )


def test_nulls_fail_only_not_null_test_on_affected_table(spark, database):
    ids_df = spark.sql("SELECT 1 AS id UNION ALL SELECT NULL UNION ALL SELECT NULL")
    database.replace("first", ids_df)
    database.create_view(
        "second", f"SELECT * FROM {database.identifier('first')} WHERE id = 1"
    )
    tests = [
        DataTest(table, "id", test_type)
        for table in database
        for test_type in (UNIQUE, NOT_NULL)
    ]
    report = run_tests(spark, database, tests)
    assert not report.passed
    assert list(report.n_failures.values()) == [0, 2, 0, 0]


def test_describe_tables_lists_columns_in_schema_order(spark, database):
    database.replace("t", spark.sql("SELECT 1.50 AS b, 'x' AS id"))
    database.replace(
        "field_mappings", spark.sql("SELECT 'x' AS id, 'y' AS source_column")
    )
    metadata_df = inventory.describe_tables(spark, database.name).filter("name = 't'")
    assert to_multiset(metadata_df) == to_multiset(
        [("t", [("b", "decimal(3,2)"), ("id", "string")])]
    )
    assert to_multiset(
        inventory.list_source_columns(spark, database.name)
    ) == to_multiset([("b",), ("id",)])
    with pytest.raises(ValueError, match="no database"):
        inventory.describe_tables(spark, "absent")
