"""Access to a bucket of delivered files, each routed to a table by its object key."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    lower,
    substring_index,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tapewright.runtime import materialize, metadata_table, task_count, union_all
from tapewright.sources import object_store
from tapewright.sources.folders import Folder

LISTING_SCHEMA = (
    "object_key STRING, n_bytes BIGINT, last_modified TIMESTAMP, table_name STRING"
)

# Estimated cost of opening a file, in equivalent bytes read. Used to size read tasks.
_OPEN_COST_BYTES = 64 * 2**10
_MIN_TASK_BYTES = 16 * 2**20
_MAX_TASK_BYTES = 128 * 2**20


def route_to_table(object_key: Column) -> Column:
    """Derive a table name: the lowercased key up to the first dot, with `_` for ` `, `-`, `/`."""
    return translate(lower(substring_index(object_key, ".", 1)), " -/", "___")


@dataclass(frozen=True)
class Volume:
    """Size statistics for a set of files."""

    n_files: int
    n_bytes: int
    largest: int

    @staticmethod
    def aggregate() -> Column:
        """Return an expression that aggregates a file listing into the three `Volume` fields."""
        return expr(
            "struct(count(*), coalesce(sum(n_bytes), 0), coalesce(max(n_bytes), 0))"
        )

    @classmethod
    def of(cls, files: DataFrame) -> "Volume":
        """Compute size statistics for a file listing."""
        return cls(*files.agg(cls.aggregate()).collect()[0][0])

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the task count: a multiple of the core count, unless tasks would be too small."""
        cost_bytes = self.n_bytes + self.n_files * _OPEN_COST_BYTES
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = math.ceil(cost_bytes / (n_cores * _MAX_TASK_BYTES))
        return max(1, min(n_waves * n_cores, math.ceil(cost_bytes / _MIN_TASK_BYTES)))


class Bucket:
    """A directory accessible to all executors. A file's `object_key` is its relative path."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self.location = self._folder.location

    def list_files(
        self, prefix: str = "", inventory: DataFrame | None = None
    ) -> DataFrame:
        """List `object_key`, `n_bytes`, `last_modified` and `table_name` for each non-empty file.

        Directories at each depth are listed in parallel, but an object store lists any single
        directory sequentially. For a very large flat bucket, skip listing by passing the store's
        `inventory` report with the first three of these columns. The result is materialized so
        that all steps of a run see the same files, even if new ones arrive.
        """
        if inventory is None:
            entries = union_all(self._levels(prefix))
        else:
            metadata = expr("struct(timestamp(last_modified), bigint(n_bytes))")
            latest = inventory.groupBy("object_key").agg(inline(array(F.max(metadata))))
            entries = materialize(
                latest.toDF("object_key", "last_modified", "n_bytes"), "listing"
            )
        key = col("object_key")
        return entries.where((col("n_bytes") > 0) & key.startswith(prefix)).select(
            "object_key",
            "n_bytes",
            "last_modified",
            route_to_table(key).alias("table_name"),
        )

    def read_lines(
        self, byte_ranges: DataFrame, volume: Volume, parse: object_store.Parser
    ) -> DataFrame:
        """Read each `(object_key, start, stop)` range, adding `first_byte` and `parsed` columns.

        Only the range metadata is shuffled. Other input columns are passed through, so file
        metadata never has to be joined back to the records.
        """
        parsed_type = from_arrow_type(parse([]).type)
        schema = (
            StructType([*byte_ranges.schema])
            .add("first_byte", "long")
            .add("parsed", parsed_type)
        )
        read_ranges = partial(
            object_store.read_lines, location=self.location, parse=parse
        )
        return byte_ranges.repartition(volume.n_tasks(self.spark)).mapInArrow(
            read_ranges, schema
        )

    def restore(self, archive: DataFrame) -> None:
        """Write archived objects, `(object_key, csv_text)`, back into the bucket as UTF-8 files."""
        self._folder.create()
        contents = archive.selectExpr(
            "object_key", "CAST(csv_text AS BINARY) AS content"
        )
        write = partial(object_store.write_files, location=self.location)
        contents.mapInArrow(write, "object_key STRING").write.format("noop").mode(
            "append"
        ).save()

    def _levels(self, prefix: str) -> Iterator[DataFrame]:
        """Yield a materialized file listing per depth, breadth-first, pruning paths by `prefix`."""
        list_folders = partial(object_store.list_folders, location=self.location)
        key = col("object_key")
        folders = metadata_table(
            self.spark, [("", None, None, True)], object_store.ENTRY_SCHEMA
        )
        while True:
            entries = folders.mapInArrow(list_folders, object_store.ENTRY_SCHEMA)
            entries = entries.where(
                key.startswith(prefix) | lit(prefix).startswith(key)
            )
            entries = materialize(entries, "listing")
            yield entries.where("NOT is_folder")
            folders = entries.where("is_folder")
            if not (n_folders := folders.count()):
                return
            folders = folders.repartition(min(n_folders, task_count(self.spark)))
