"""The column rename registry and the table-level mappings stored alongside it.

The registry is an append-only table of `(id, source_column, target_column)` that applies to all
tables. It accepts any submitted pair, so renames are validated on read.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tapewright.functions.json_text import parse_renames
from tapewright.functions.names import get_string_columns
from tapewright.operators.joins import lookup
from tapewright.runtime import materialize, metadata_table
from tapewright.sources.database import Database
from tapewright.sources.snapshot import SCHEMAS

logger = logging.getLogger(__name__)

FIELD_MAPPINGS = "field_mappings"
SCHEMA_MAPPINGS = "schema_mappings"

_IS_VALID_RENAME = (
    "source_column != '' AND target_column != '' AND source_column != target_column"
)


def open_registry(database: Database) -> DataFrame:
    """Return the database's registry, creating an empty one if it does not exist."""
    database.create_if_absent(
        FIELD_MAPPINGS, StructType.fromDDL(SCHEMAS[FIELD_MAPPINGS])
    )
    return database[FIELD_MAPPINGS]


def store_requests(database: Database, requests: DataFrame) -> DataFrame:
    """Append the renames in each request's `payload` with new UUIDs and return rejected requests.

    A payload must have the form `{"mappings": [{"source": ..., "target": ...}]}`. A malformed
    request is rejected in full, including any valid entries.
    """
    parsed = requests.withColumn(
        "renames", parse_renames(col("payload"), member="mappings")
    )
    entries = parsed.selectExpr("inline(renames) AS (source_column, target_column)")
    database.append(FIELD_MAPPINGS, entries.selectExpr("uuid() AS id", "*"))
    rejected = parsed.filter("renames IS NULL").drop("renames")
    if n_rejected := rejected.count():
        logger.warning("Refused %d malformed mapping request(s)", n_rejected)
    return rejected


def read_renames(registry: DataFrame) -> DataFrame:
    """Return every registry row as `(id, source, target)`, including duplicates."""
    return registry.withColumnsRenamed(
        {"source_column": "source", "target_column": "target"}
    )


def classify_renames(registry: DataFrame) -> DataFrame:
    """Return each distinct pair with its `n_rows` and `verdict`. Only `usable` pairs are applied.

    The other verdicts are `incomplete` if a name is missing, `self` if both names are equal,
    `conflict` if the source has multiple targets, and `chain` if the result would depend on the
    order of the renames.
    """
    pairs = registry.groupBy("source_column", "target_column").agg(
        count("*").alias("n_rows")
    )
    endpoints = pairs.filter(_IS_VALID_RENAME).selectExpr(
        "stack(2, source_column, true, target_column, false) AS (name, is_source)"
    )
    degrees = endpoints.groupBy("name").agg(
        expr("count_if(is_source) AS n_targets"),
        expr("count_if(!is_source) AS n_sources"),
    )
    source_stats = degrees.withColumnRenamed("name", "source_column")
    target_stats = degrees.selectExpr(
        "name AS target_column", "n_targets > 0 AS goes_on"
    )
    verdict = """
        CASE
            WHEN coalesce(source_column, '') = '' OR coalesce(target_column, '') = ''
                THEN 'incomplete'
            WHEN source_column = target_column THEN 'self'
            WHEN n_targets > 1 THEN 'conflict'
            WHEN n_sources > 0 OR goes_on THEN 'chain'
            ELSE 'usable'
        END AS verdict
    """
    joined = lookup(
        lookup(pairs, source_stats, "source_column"), target_stats, "target_column"
    )
    return joined.selectExpr(*pairs.columns, verdict)


def resolve_rename_chains(registry: DataFrame) -> DataFrame:
    """Resolve each source column's renames transitively.

    The outcome is `resolved` (with a `final_name`), `conflict` or `ring` (a cycle). Uses pointer
    jumping: each iteration extends an unresolved path by the path that starts at its endpoint.
    Path lengths double, so a chain of n renames takes about log n iterations.
    """
    edges_by_source = registry.filter(_IS_VALID_RENAME).groupBy("source_column")
    paths = edges_by_source.agg(
        expr("min(target_column) AS reached"),
        expr("1L AS n_steps"),
        expr(
            "IF(min(target_column) < max(target_column), 'conflict', NULL) AS outcome"
        ),
    )
    n_unresolved = None
    while n_unresolved != 0:
        suffixes = paths.selectExpr(
            "source_column", "struct(reached, n_steps, outcome) AS onward"
        )
        extended = lookup(
            paths, suffixes.withColumnRenamed("source_column", "reached"), "reached"
        )
        paths = materialize(
            extended.selectExpr(
                "source_column",
                "coalesce(onward.reached, reached) AS reached",
                "n_steps + coalesce(onward.n_steps, 0) AS n_steps",
                "coalesce(outcome, IF(onward IS NULL, 'resolved', onward.outcome)) AS outcome",
            ),
            "rename-walks",
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("outcome IS NULL").count()
        # Each iteration completes at least one path unless all remaining paths lead into cycles.
        if n_unresolved == prev_n_unresolved:
            break
    return paths.selectExpr(
        "source_column",
        "coalesce(outcome, 'ring') AS outcome",
        "IF(outcome = 'resolved', reached, NULL) AS final_name",
        "CAST(IF(outcome = 'resolved', n_steps, NULL) AS INT) AS n_steps",
    )


def infer_table_renames(
    registry: DataFrame, raw: Mapping[str, DataFrame], target_columns: DataFrame
) -> DataFrame:
    """Return the usable renames that map a raw table column to a target table column.

    The output columns are `raw_table`, `internal_table`, `source` and `target`.
    """
    sources = metadata_table(
        registry.sparkSession,
        [
            (table, column)
            for table, df in raw.items()
            for column in get_string_columns(df)
        ],
        "raw_table STRING, source_column STRING",
    )
    usable = classify_renames(registry).filter("verdict = 'usable'")
    targets = target_columns.selectExpr(
        "target_table AS internal_table", "target_column"
    )
    matched = usable.join(sources, "source_column").join(targets, "target_column")
    return read_renames(matched).select(
        "raw_table", "internal_table", "source", "target"
    )


def store_table_mappings(database: Database, renames: DataFrame) -> None:
    """Append one mapping per `(raw_table, internal_table)` pair in `renames`.

    The `mappings` column is a JSON array of distinct `(source, target)` pairs, sorted by source.
    Its size depends on the column counts of the two tables, not their row counts.
    """
    entries = sort_array(collect_set(struct("source", "target")))
    grouped = renames.groupBy("raw_table", "internal_table")
    database.append(SCHEMA_MAPPINGS, grouped.agg(to_json(entries).alias("mappings")))


def unpack_table_mappings(table_mappings: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode table-level mappings into one row per entry, marked `registered` or `unregistered`.

    A mapping that cannot be parsed as a JSON array of renames yields a single `unreadable` row.
    """
    entries = (
        table_mappings.withColumn("renames", parse_renames(col("mappings")))
        .selectExpr("*", "posexplode_outer(renames) AS (place, entry)")
        .filter("renames IS NULL OR place IS NOT NULL")
        .selectExpr("raw_table", "internal_table", "place + 1 AS entry_no", "entry.*")
    )
    pairs = read_renames(registry).select("source", "target").distinct()
    known = pairs.withColumn("found", lit("registered"))
    verdict = (
        "coalesce(found, IF(entry_no IS NULL, 'unreadable', 'unregistered')) AS verdict"
    )
    return entries.join(known, ["source", "target"], "left").selectExpr(
        *entries.columns, verdict
    )
