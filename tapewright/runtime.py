"""Spark session setup and execution helpers shared by all jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

# The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings improve performance or file portability; they do not affect results.
RECOMMENDED_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which `settings` can override."""
    builder = SparkSession.builder.appName("tapewright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    Only local sessions may leave it unset. They get a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tapewright-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory.

    A Spark application's scratch paths share one parent, which can be deleted after it ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tapewright/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back, so it is computed once.

    The result survives executor loss, and downstream joins are planned from its actual size.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from the shuffle size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that jobs on small tables don't queue up."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def thread_safe_cache(func: Callable[..., Result]) -> Callable[..., Result]:
    """Like `functools.cache`, but concurrent calls with equal arguments share one computation."""
    cached_func, locks = cache(func), {}

    def wrapper(*args: object) -> Result:
        with locks.setdefault(args, threading.Lock()):
            return cached_func(*args)

    return wrapper


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[str], None],
    names: Iterable[str],
    needs: Callable[[str], Iterable[str]],
) -> None:
    """Run `action` concurrently, once per name and transitive dependency, in dependency order."""

    def run(name: str, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        action(name)

    @cache
    def submit(name: str) -> Future:
        upstream_futures = [submit(dependency) for dependency in needs(name)]
        return pool.submit(
            inheritable_thread_target(spark)(run), name, upstream_futures
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for future in [submit(name) for name in names]:
            future.result()


def metadata_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local metadata rows, using Arrow to avoid a Python worker job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates; missing columns are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
