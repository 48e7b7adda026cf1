"""Read delivered CSV files as strings, using each file's own header.

A file is accepted or rejected as a whole, so it is read twice: once to validate it, and again if
its records are needed. Large files are split into record-aligned chunks for parallel reads, even
when quoted fields contain line feeds.

Spark's CSV source is unsuitable here. It applies one header to all files, repairs malformed quotes
instead of reporting them, and reads a file with multiline fields in a single task.
"""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    sort_array,
    transform,
    when,
)

from tapewright.runtime import materialize
from tapewright.schemas import LOAD_TIME
from tapewright.sources import csv_chunks
from tapewright.sources.bucket import Bucket, Volume

logger = logging.getLogger(__name__)

CHUNK_BYTES = 4 * 2**20
_HEAD_BYTES = 64 * 2**10

# The reason a file fails validation, or null if it is valid.
_REJECTION_REASON_SQL = f"""
    CASE
        WHEN NOT is_utf8 THEN 'not_utf8'
        WHEN n_records = 0 THEN 'no_header'
        WHEN has_broken_quotes THEN 'broken_quotes'
        WHEN array_contains(header, '') THEN 'empty_name'
        WHEN size(array_union(transform(header, name -> lower(name)), array('{LOAD_TIME}')))
            <= size(header) THEN 'repeated_name'
        WHEN fewest_fields < most_fields THEN 'ragged_record'
    END
"""


class CsvFiles:
    """A CSV reader over a set of files in a bucket (all files by default).

    `files` has the columns of `Bucket.list_files`. For a bucket that is too large to list, it can
    be built from the object store's inventory report.
    """

    def __init__(
        self,
        bucket: Bucket,
        files: DataFrame | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        self.bucket = bucket
        self.files = bucket.list_files() if files is None else files
        self._chunk_bytes = chunk_bytes

    def narrowed_to(self, files: DataFrame) -> "CsvFiles":
        """Return a reader with the same settings, restricted to `files`."""
        return CsvFiles(self.bucket, files, self._chunk_bytes)

    def routed_to(self, *tables: str) -> "CsvFiles":
        """Return a reader that opens only the files routed to the given tables."""
        return self.narrowed_to(self.files.filter(col("table_name").isin(*tables)))

    @cached_property
    def inspected(self) -> DataFrame:
        """Full-scan validation results per file: `header`, `n_records` (data rows) and `defect`.

        A file is valid (`defect` is null) if it is UTF-8, its column names are non-empty and
        distinct from each other and from `LOAD_TIME` (ignoring case), its quotes close at field
        boundaries, and every record has the header's field count. Otherwise `n_records` is null.
        """
        return materialize(self._inspect(), "inspection")

    def sound(self) -> DataFrame:
        """Return the inspected files that passed validation."""
        return self.inspected.filter("defect IS NULL")

    def header_names(self) -> list[str]:
        """Return the sorted, distinct column names across the headers of all valid files."""
        names = self.sound().select(explode("header").alias("name")).distinct()
        return sorted(row.name for row in names.collect())

    def headers(self) -> DataFrame:
        """Return `object_key` and `header` for every file, including invalid ones.

        `header` is null if the file has no complete record. Data after the header is ignored, so
        a file is read in full only if its header is very long.
        """
        head_bytes = min(_HEAD_BYTES, self._chunk_bytes)
        byte_ranges = self.files.selectExpr(
            "*", "0L AS start", f"{head_bytes}L AS stop"
        )
        n_files = self._volume.n_files
        n_bytes = self._volume.n_bytes
        volume = Volume(n_files, min(n_bytes, n_files * head_bytes), head_bytes)
        head_stats = self.bucket.read_lines(byte_ranges, volume, csv_chunks.summaries)
        headers = head_stats.selectExpr(
            *self.files.columns, "parsed.first_record AS header"
        )
        if self._volume.largest > head_bytes:
            headers = materialize(headers, "headers")
            needs_full_scan = expr(f"header IS NULL AND n_bytes > {head_bytes}")
            if not headers.filter(needs_full_scan).isEmpty():
                rescanned = self.narrowed_to(
                    headers.filter(needs_full_scan).drop("header")
                ).inspected
                headers = headers.filter(~needs_full_scan).union(
                    rescanned.select(headers.columns)
                )
        return headers.select("object_key", "header")

    def records(self, files: DataFrame, volume: Volume | None = None) -> DataFrame:
        """Read valid, inspected files into one row per record, with file metadata and `fields`.

        Pass the files' `volume`, if already known, to avoid recomputing it.
        """
        volume = volume or Volume.of(files)
        return (
            self.bucket.read_lines(self._chunks(files), volume, csv_chunks.records)
            .selectExpr(
                *files.columns, "start", "posexplode(parsed) AS (record_no, fields)"
            )
            .filter("record_no > 0 OR start != header_start")
            .drop("start", "record_no")
        )

    def scan(self, columns: Sequence[str]) -> DataFrame:
        """Read `object_key` and `columns` from every valid file that has exactly those columns.

        Fields are matched by name. All other files are skipped, and `refused_by` lists them.
        """
        log_rejected_files(self.refused_by(columns))
        names = lit(list(columns))
        matching_files = (
            self.sound()
            .filter(header_matches(names))
            .withColumn("places", get_header_indices(names))
        )
        field_exprs = build_field_exprs(len(columns))
        return (
            self.records(matching_files)
            .selectExpr("object_key", *field_exprs)
            .toDF("object_key", *columns)
        )

    def refused_by(self, columns: Sequence[str]) -> DataFrame:
        """Return `object_key` and `reason` for each file that `scan` rejects."""
        is_rejected = col("defect").isNotNull() | ~header_matches(lit(list(columns)))
        reason_expr = "coalesce(defect, 'other_columns') AS reason"
        return self.inspected.filter(is_rejected).selectExpr("object_key", reason_expr)

    def _inspect(self) -> DataFrame:
        byte_ranges = self._chunks(self.files)
        chunk_stats = self.bucket.read_lines(
            byte_ranges, self._volume, csv_chunks.summaries
        ).selectExpr(
            *self.files.columns,
            "parsed.*",
            "IF(parsed.n_records > 0, struct(start, parsed.first_record), NULL) AS head",
        )
        file_stats = chunk_stats.groupBy(*self.files.columns).agg(
            expr("bool_and(is_utf8) AS is_utf8"),
            expr("bool_or(has_broken_quotes) AS has_broken_quotes"),
            expr("sum(n_records) AS n_records"),
            expr("min(array_min(widths)) AS fewest_fields"),
            expr("max(array_max(widths)) AS most_fields"),
            expr("min(head).start AS header_start"),
            expr("min(head).first_record AS header"),
        )
        return file_stats.selectExpr(
            *self.files.columns,
            "header",
            "header_start",
            f"{_REJECTION_REASON_SQL} AS defect",
            "IF(defect IS NULL, n_records - 1, NULL) AS n_records",
        )

    @cached_property
    def _volume(self) -> Volume:
        return Volume.of(self.files)

    def _chunks(self, files: DataFrame) -> DataFrame:
        """Expand each file into one row per record-aligned `(start, stop)` byte range."""
        if self._volume.largest <= self._chunk_bytes:
            return files.selectExpr("*", "0L AS start", "n_bytes AS stop")
        return files.join(self._large_file_chunks, "object_key", "left").selectExpr(
            *files.columns,
            "coalesce(start, 0L) AS start",
            "coalesce(stop, n_bytes) AS stop",
        )

    @cached_property
    def _large_file_chunks(self) -> DataFrame:
        block_bytes = self._chunk_bytes
        large_files = self.files.filter(f"n_bytes > {block_bytes}")
        blocks = large_files.selectExpr(
            "object_key",
            "n_bytes",
            f"explode(sequence(0L, n_bytes - 1, {block_bytes}L)) AS start",
        ).selectExpr("*", f"start + {block_bytes} AS stop")
        transitions = self.bucket.read_lines(
            blocks, Volume.of(large_files), csv_chunks.quote_effects
        )
        return materialize(
            _split_at_record_boundaries(transitions, block_bytes), "chunks"
        )


def header_matches(names: Column) -> Column:
    """Check whether a valid file's header has exactly the given column names, in any order."""
    return sort_array("header") == sort_array(names)


def get_header_indices(names: Column, header: str = "header") -> Column:
    """Return the index of each name's first occurrence in the header, or -1 if it is missing."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))


def build_field_exprs(n_columns: int) -> list[str]:
    """Build expressions `c0`, `c1`, ... for the fields at the indices in `places` (null for -1)."""
    return [f"get(fields, get(places, {i})) AS c{i}" for i in range(n_columns)]


def log_rejected_files(rejected_files: DataFrame) -> None:
    """Log a file count and an example key per reason, given `(object_key, reason)` rows."""
    for reason, n_files, example_key in (
        rejected_files.groupBy("reason").agg(count("*"), F.min("object_key")).collect()
    ):
        logger.warning(
            "Refused %d file(s) for %s, such as %r", n_files, reason, example_key
        )


def _split_at_record_boundaries(blocks: DataFrame, block_bytes: int) -> DataFrame:
    """Convert line-aligned blocks into record-aligned `(object_key, start, stop)` byte ranges.

    A line starts either at a record boundary or inside a quoted field, so each block is parsed for
    both initial states. A block either resets the quote state to a constant, preserves it or flips
    it. Running aggregates over these per-block flags give the actual state at each block boundary.
    """
    transitions = blocks.selectExpr(
        "object_key",
        "n_bytes",
        "start",
        "parsed.open_if_closed",
        "parsed.open_if_open",
        "first_byte + parsed.rest_if_open AS cut_if_open",
    )

    block_window = Window.partitionBy("object_key").orderBy("start")
    is_flipped = (
        expr("count_if(open_if_closed AND NOT open_if_open)").over(block_window) % 2
        == 1
    )
    reset_state = expr(
        "IF(open_if_closed = open_if_open, open_if_closed != flipped, NULL)"
    )
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(block_window), lit(False)
    )
    states = transitions.withColumn("flipped", is_flipped)
    states = states.withColumn("ends_open", last_reset != col("flipped"))

    starts_in_quotes = lag("ends_open", default=False).over(block_window)
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = states.select(
        "object_key",
        "n_bytes",
        when(starts_in_quotes, col("cut_if_open")).otherwise(col("start")).alias("cut"),
        last("ends_open").over(file_window).alias("never_closes"),
    ).withColumnRenamed("cut", "start")

    # One block is enough to detect an unterminated quote; avoid reading the rest as one record.
    last_stop = expr(f"IF(never_closes, start + {block_bytes}, n_bytes)")
    stop = coalesce(lead("start").over(block_window), last_stop)
    return boundaries.filter("start IS NOT NULL").select(
        "object_key", "start", stop.alias("stop")
    )
