"""Pre-build checks of how well the raw tables cover the target schemas."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapewright.operators.cells import Cells
from tapewright.operators.conform import TargetSchema
from tapewright.operators.profiling import profile_type_validity
from tapewright.plans.renaming import MappedTables
from tapewright.runtime import metadata_table


def compute_column_coverage(
    spark: SparkSession, mapped: MappedTables, schemas: Mapping[str, TargetSchema]
) -> DataFrame:
    """Return each target column's candidate sources, with validity counts for the target type.

    An unmapped target column gets a single row with a null source.
    """
    rows, target_types = [], defaultdict(set)
    for target, schema in schemas.items():
        for column, type_name in schema.items():
            sources = [
                (table, column_map[column])
                for table, column_map in mapped.suppliers.items()
                if column in column_map
            ]
            rows += [
                (target, column, *source, type_name)
                for source in sources or [(None, None)]
            ]
            for source in sources:
                target_types[source].add(type_name)

    columns_by_table = defaultdict(list)
    for table, column in target_types:
        columns_by_table[table].append(column)
    cells = Cells(spark, mapped.tables, columns_by_table)
    validity = profile_type_validity(
        cells, [target_types[table, name] for table, name, _ in cells.columns]
    )
    candidates = metadata_table(
        spark,
        rows,
        "target_table STRING, target_column STRING, "
        "table_name STRING, column_name STRING, type_name STRING",
    )
    return candidates.join(
        validity, ["table_name", "column_name", "type_name"], "left"
    ).selectExpr(
        "target_table",
        "target_column",
        "table_name AS source_table",
        "column_name AS source_column",
        "n_valid",
        "n_invalid",
        "n_null",
    )
