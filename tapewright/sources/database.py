"""A catalog database of plain Parquet tables with atomic table replacement.

Spark cannot overwrite a Parquet table while reading it, and an interrupted overwrite loses the
table. Each replacement is therefore written to a new folder, `<database>/<table>/v000002`, and the
catalog is updated once the write completes. A definition file in that folder lets a session without
a metastore rediscover the table.

The catalog can relocate only one partition at a time, and cannot change a schema and a location
together. A version that needs either gets its own backing table in the database `<name>__versions`,
and the public name is a view that is switched to it with a single `ALTER VIEW`.

Each table supports one writer at a time. No files are ever deleted: `unused_folders` lists what a
retention job may remove once no reader needs it.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tapewright.functions.names import to_catalog_name, quoted, sql_string
from tapewright.sources.folders import Folder

_DEFINITION_FILE = "_definition.json"
# Number of versions retained in the catalog, since a slow-starting reader may still use an old one.
_VERSIONS_IN_CATALOG = 16
# Row groups are not splittable, and a byte limit alone would allow unlimited duplicate rows in one.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 2**22}


@dataclass(frozen=True)
class _Version:
    """Metadata for a table version, or a view's `query`. Folders are relative to the database."""

    table: str
    folder: str
    schema: dict
    partition_column: str | None = None
    partition_folders: dict[str, str] = field(default_factory=dict)
    layout: dict | None = None
    query: str | None = None

    def only_adds_to(self, earlier: "_Version") -> bool:
        return (
            self.schema == earlier.schema
            and (self.partition_column, self.layout)
            == (earlier.partition_column, earlier.layout)
            and self.partition_folders.items() >= earlier.partition_folders.items()
        )


class Database(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. The database is created if it does not exist.

    `before_publish` is called with the table name and the folder of each new version before it
    becomes visible to readers. If it raises, the table is left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        before_publish: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._before_publish = before_publish
        self._holders = quoted(f"{name}__versions".lower())
        location_clause = (
            f"LOCATION {sql_string(Folder(spark, location).location)}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")
        self._root = Folder(spark, spark.catalog.getDatabase(name).locationUri)
        self._register_stored_tables()

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> "Database":
        """Open an existing catalog database, raising ValueError if it is not found."""
        if not spark.catalog.databaseExists(name):
            raise ValueError(f"There is no database {name!r}")
        return cls(spark, name)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"{self.name} has no table {table!r}")
        return self.spark.table(self.identifier(table))

    def __contains__(self, table: object) -> bool:
        return self.spark.catalog.tableExists(self.identifier(str(table)))

    def __iter__(self) -> Iterator[str]:
        for name in self._catalog_names():
            version = self._newest_version(name)
            yield version.table if version else name

    def __len__(self) -> int:
        return len(self._catalog_names())

    @property
    def location(self) -> str:
        """The root folder of the database's tables."""
        return self._root.location

    def identifier(self, table: str) -> str:
        """Return the quoted, database-qualified SQL identifier of a table."""
        return f"{quoted(self.name)}.{quoted(to_catalog_name(table))}"

    def stores(self, table: str) -> bool:
        """Return whether the table exists and is not a view defined by `create_view`."""
        version = self._newest_version(to_catalog_name(table))
        return table in self and not (version and version.query)

    def attach(self, table: str, path: str, schema: str | None = None) -> None:
        """Register Parquet files in place as an external table, inferring the schema by default."""
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} {f'({schema})' if schema else ''} "
            f"USING parquet LOCATION {sql_string(path)}"
        )

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table. An existing table keeps its schema and data."""
        if table not in self:
            self._commit(
                _Version(table, self._new_folder(table), _serialize_schema(schema)),
                earlier=None,
            )

    def create_view(self, view: str, query: str) -> None:
        """Create or update a view. It references tables by name, so it sees their replacements."""
        earlier = self._current_version(view)
        if not earlier or earlier.query != query:
            schema = {"view_of": self.spark.sql(query).columns}
            self._commit(
                _Version(view, self._new_folder(view), schema, query=query), earlier
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist.

        This is only as atomic as Spark's output committer. `append_run` is atomic on any file system.
        """
        if table not in self:
            self.replace(table, df)
            return
        backing_table = self._holder(table)
        df = _align_columns(self.spark.table(backing_table), df, table)
        df.write.insertInto(backing_table)
        self.spark.catalog.refreshTable(backing_table)

    def append_run(self, table: str, df: DataFrame, run_no: int) -> None:
        """Append rows atomically by writing them to a new folder and then publishing it.

        Runs are numbered from 1. Repeating a run overwrites its partition.
        """
        df = _align_columns(self[table], df, table) if table in self else df
        column = "run"
        while column in map(str.lower, df.columns):
            column += "_"
        df = df.selectExpr("*", f"{run_no} AS {column}")
        self.replace_partitions(table, df, column, [run_no], layout={"by": "run"})

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it. `df` may be derived from the same table."""
        earlier = self._current_version(table)
        folder = self._new_folder(table)
        df.write.options(**_ROW_GROUP_OPTIONS).parquet(self._root.path(folder))
        self._commit(_Version(table, folder, _serialize_schema(df.schema)), earlier)
        return self[table]

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        column: str,
        values: Collection[int] | None = None,
        layout: dict | None = None,
    ) -> None:
        """Atomically overwrite the partitions in `values` (all by default) with `df`.

        The table is partitioned by `column`, a non-null integer. Files in other partitions are
        neither read nor rewritten. A partition in `values` that receives no rows ends up empty.

        `layout` records how the partition column is derived and hides that column from readers. If
        it is given, the rows of a previously unpartitioned table become partition 0.
        """
        earlier = self._current_version(table)
        partitions = {}
        if earlier and values is not None:
            if earlier.partition_column == column:
                partitions = dict(earlier.partition_folders)
            elif layout and not earlier.partition_column and not earlier.query:
                partitions = {"0": earlier.folder}
            else:
                raise ValueError(f"{table} is not partitioned by {column}")
            for value in values:
                partitions.pop(str(value), None)

        folder = self._new_folder(table)
        df.write.partitionBy(column).parquet(self._root.path(folder))
        for name in self._root.names(folder):
            if name.startswith(f"{column}="):
                partitions[name.removeprefix(f"{column}=")] = f"{folder}/{name}"
        version = _Version(
            table, folder, _serialize_schema(df.schema), column, partitions, layout
        )
        self._commit(version, earlier)

    def read_partitions(self, table: str, values: Collection[int]) -> DataFrame:
        """Read the given partitions, including the partition column."""
        df = self.spark.table(self._holder(table))
        return df.filter(df[df.columns[-1]].isin(*values))

    def partition_values(self, table: str) -> list[int]:
        """Return the values of non-empty partitions, or an empty list if the table is missing."""
        current = self._current_version(table)
        return sorted(map(int, current.partition_folders)) if current else []

    def layout(self, table: str) -> dict | None:
        """Return the layout metadata recorded by the last partition write, if any."""
        version = self._newest_version(
            to_catalog_name(table)
        ) and self._current_version(table)
        return version and version.layout

    def unused_folders(self, table: str) -> list[str]:
        """List the folders of old or abandoned versions that the table no longer references."""
        folders = self._version_folders(to_catalog_name(table))
        current = self._current_version(table) if folders else None
        if current is None:
            return []
        used_folders = {
            "/".join(folder.split("/")[:2])
            for folder in current.partition_folders.values()
        }
        older_folders = folders[: folders.index(current.folder)]
        return [
            self._root.path(folder)
            for folder in older_folders
            if folder not in used_folders
        ]

    def _catalog_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def _version_folders(self, name: str) -> list[str]:
        versions = [
            entry for entry in self._root.names(name) if re.fullmatch(r"v\d+", entry)
        ]
        return [
            f"{name}/{entry}"
            for entry in sorted(versions, key=lambda entry: int(entry[1:]))
        ]

    def _new_folder(self, table: str) -> str:
        name = to_catalog_name(table)
        folders = self._version_folders(name)
        return f"{name}/v{_parse_version(folders[-1]) + 1 if folders else 1:06d}"

    def _read_version(self, folder: str) -> _Version | None:
        text = self._root.read_text(f"{folder}/{_DEFINITION_FILE}")
        return _Version(**json.loads(text)) if text else None

    def _newest_version(self, name: str) -> _Version | None:
        versions = map(self._read_version, reversed(self._version_folders(name)))
        return next(filter(None, versions), None)

    def _details(self, identifier: str) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {identifier}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _holder(self, table: str) -> str:
        """Return the backing table's identifier: the table itself, or the one its view reads."""
        source = (
            self._details(self.identifier(table))
            .get("View Text", "")
            .rpartition(" ")[2]
        )
        return source if source.startswith(self._holders) else self.identifier(table)

    def _current_version(self, table: str) -> _Version | None:
        """Return the registered version. Tables this library did not write must not be replaced."""
        if table not in self:
            return None
        if not self.stores(table):
            return self._newest_version(to_catalog_name(table))
        location = self._details(self._holder(table)).get("Location", "")
        root_prefix = self._root.path("")
        version = location.startswith(root_prefix) and self._read_version(
            location.removeprefix(root_prefix)
        )
        if not version:
            raise ValueError(f"{self.name}.{table} was not written by this library")
        return version

    def _register_stored_tables(self) -> None:
        """Register stored tables, then views. Views with missing dependencies stay unregistered."""
        versions = filter(None, map(self._newest_version, self._root.names()))
        unregistered = [version for version in versions if version.table not in self]
        views = [version for version in unregistered if version.query]
        for version in unregistered:
            if not version.query:
                self._register(version, earlier=None)
        for view in views * len(views):
            with suppress(AnalysisException):
                if view.table not in self:
                    self._register(view, earlier=None)

    def _commit(self, version: _Version, earlier: _Version | None) -> None:
        if self._before_publish:
            self._before_publish(version.table, self._root.path(version.folder))
        self._root.write_text(
            f"{version.folder}/{_DEFINITION_FILE}", json.dumps(asdict(version))
        )
        self._register(version, earlier)

    def _register(self, version: _Version, earlier: _Version | None) -> None:
        """Register a version in the catalog. Tables are external, so dropping one keeps its files."""
        if version.query:
            self._define_view(version.table, version.query)
        elif earlier and version.only_adds_to(earlier):
            backing_table = self._holder(version.table)
            self._add_partitions(
                backing_table, version, known=earlier.partition_folders
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table} SET {self._location_clause(version.folder)}"
            )
            self.spark.catalog.refreshTable(backing_table)
        elif earlier or version.partition_column:
            table_prefix = f"{self._holders}.t_{to_catalog_name(version.table)}"
            version_no = _parse_version(version.folder)
            location_clause = self._location_clause(".versions")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._holders} {location_clause}"
            )
            for stale_version_no in range(version_no, 0, -_VERSIONS_IN_CATALOG)[:2]:
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {table_prefix}_{stale_version_no}"
                )
            self._create(f"{table_prefix}_{version_no}", version)
            except_clause = (
                f"EXCEPT ({version.partition_column})" if version.layout else ""
            )
            self._define_view(
                version.table,
                f"SELECT * {except_clause} FROM {table_prefix}_{version_no}",
            )
        else:
            self._create(self.identifier(version.table), version)

    def _define_view(self, name: str, query: str) -> None:
        """Create or alter a view. Only the one-time table-to-view conversion briefly drops the name.

        If the job fails in that window, reopening the database restores the name.
        """
        view = self.identifier(name)
        if name in self and self._details(view)["Type"] != "VIEW":
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(
            f"{'ALTER' if name in self else 'CREATE'} VIEW {view} AS {query}"
        )

    def _create(self, identifier: str, version: _Version) -> None:
        schema = StructType.fromJson(version.schema)
        if version.partition_column is None:
            path = self._root.path(version.folder)
            self.spark.catalog.createTable(identifier, path, "parquet", schema)
            return
        self.spark.sql(
            f"CREATE TABLE {identifier} ({', '.join(map(_column_clause, schema))}) USING parquet "
            f"PARTITIONED BY ({version.partition_column}) {self._location_clause(version.folder)}"
        )
        self._add_partitions(identifier, version, known=())

    def _add_partitions(
        self, identifier: str, version: _Version, known: Collection[str]
    ) -> None:
        clauses = [
            f"PARTITION ({version.partition_column} = {value}) {self._location_clause(folder)}"
            for value, folder in version.partition_folders.items()
            if value not in known
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {identifier} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _location_clause(self, folder: str) -> str:
        return f"LOCATION {sql_string(self._root.path(folder))}"


def _serialize_schema(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


def _column_clause(column: StructField) -> str:
    clause = f"{quoted(column.name)} {column.dataType.simpleString()}"
    comment = column.metadata.get("comment")
    return f"{clause} COMMENT {sql_string(comment)}" if comment else clause


def _align_columns(target_df: DataFrame, df: DataFrame, table: str) -> DataFrame:
    if sorted(target_df.columns) != sorted(df.columns):
        raise ValueError(
            f"{table} has the columns {target_df.columns}, not {df.columns}"
        )
    return df.select([quoted(column) for column in target_df.columns])
