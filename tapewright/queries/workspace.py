"""An isolated workspace in the cluster's shared directory for a single run over a snapshot."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapewright.plans.raw_rows import RawRows
from tapewright.plans.warehouse import Warehouse
from tapewright.runtime import run_concurrently, scratch_folder
from tapewright.schemas import LOAD_TIME, RAW_TABLES
from tapewright.sources.bucket import Bucket
from tapewright.sources.csv_files import CsvFiles
from tapewright.sources.database import Database
from tapewright.sources.snapshot import SCHEMAS, Snapshot


def utc_date(year: int, month: int = 1) -> datetime:
    """Return midnight UTC on the first day of the given month."""
    return datetime(year, month, 1, tzinfo=timezone.utc)


# Queries that demonstrate an update build their initial table from rows ingested before this time.
EARLIER_RUN = utc_date(2024)
# A later cutoff for queries that demonstrate refreshing only the affected keys.
LAST_REFRESH = utc_date(2024, 12)


def split_at(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split raw tables into rows ingested before `cutoff` and rows ingested at or after it."""
    is_before_cutoff = col(LOAD_TIME) < lit(cutoff)
    return (
        {name: df.filter(is_before_cutoff) for name, df in tables.items()},
        {name: df.filter(~is_before_cutoff) for name, df in tables.items()},
    )


def raw_rows(spark: SparkSession, data_dir: str) -> RawRows:
    """Return a snapshot's raw tables for a read-only run."""
    return RawRows(Snapshot(spark, data_dir))


class Workspace:
    """An input snapshot with fresh databases and directories for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self.raw = RawRows(self.snapshot)
        self.folder = scratch_folder(spark, "workspace")

    def database(self, layer: str, **options) -> Database:
        """Return the workspace's database for a layer such as `raw`. It is initially empty."""
        name = self._database_name(layer)
        return Database(self.spark, name, f"{self.folder}/{name}", **options)

    def database_with(self, layer: str, tables: Iterable[str]) -> Database:
        """Return a database with copies of snapshot tables, for jobs that append to them."""
        database = self.database(layer)
        run_concurrently(
            self.spark, lambda name: database.replace(name, self.snapshot[name]), tables
        )
        return database

    def database_over(self, layer: str, tables: Iterable[str]) -> Database:
        """Return a database that reads snapshot tables in place, using their files' schemas."""
        database = self.database(layer)
        get_path = self.snapshot.path
        run_concurrently(
            self.spark, lambda name: database.attach(name, get_path(name)), tables
        )
        return database

    def warehouse(
        self, attached: Iterable[str] = tuple(RAW_TABLES), **options
    ) -> Warehouse:
        """Return a warehouse whose raw database reads the `attached` snapshot tables in place."""
        database_names = map(self._database_name, ("raw", "cleansed"))
        warehouse = Warehouse(self.spark, *database_names, root=self.folder, **options)
        for table in attached:
            warehouse.raw.attach(table, self.snapshot.path(table), SCHEMAS[table])
        return warehouse

    def bucket(self, objects: DataFrame | None = None) -> Bucket:
        """Restore archived objects (all by default) into the workspace's bucket and return it."""
        bucket = Bucket(self.spark, f"{self.folder}/bucket")
        bucket.restore(self.snapshot["bucket_objects"] if objects is None else objects)
        return bucket

    def delivery(self) -> CsvFiles:
        """Return a CSV reader over all files in the restored bucket."""
        return CsvFiles(self.bucket())

    def dated_delivery(self) -> CsvFiles:
        """Like `delivery`, but use the archived modification times instead of the restore times."""
        bucket = self.bucket()
        mtimes = self.snapshot["bucket_objects"].select("object_key", "last_modified")
        return CsvFiles(
            bucket, bucket.list_files().drop("last_modified").join(mtimes, "object_key")
        )

    def _database_name(self, layer: str) -> str:
        return f"{layer}_{self.folder.rpartition('-')[2]}"
