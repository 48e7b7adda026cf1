"""Tests for reading CSV files. All inputs are synthetic, and many are intentionally malformed."""

import random

import pytest
from pyspark.errors import PythonException

from tapewright.runtime import metadata_table
from tapewright.sources.bucket import Bucket, Volume
from tapewright.sources.csv_files import CHUNK_BYTES, CsvFiles
from tests import brute_force
from tests.support import to_multiset, write_files

EDGE_CASE_KEYS = {
    "Co-Borrowers Data.7.csv": "co_borrowers_data",
    "east/deep/er/loans.csv": "east_deep_er_loans",
    "_underscore.csv": "_underscore",
    ".hidden": "",
    "_tmp/no extension": "_tmp_no_extension",
    "plain.csv.gz": "plain",
    "at 10:30 [a]{b}*?#%20+.txt": "at_10:30_[a]{b}*?#%20+",
    "Prêts.CSV": "prêts",
}


def open_files(spark, directory, files, chunk_bytes=CHUNK_BYTES):
    return CsvFiles(
        Bucket(spark, write_files(directory, files)), chunk_bytes=chunk_bytes
    )


def random_file(rng):
    """Generate random, usually valid CSV text covering field and line-ending edge cases."""

    def generate_field():
        text = "".join(rng.choices('aé \\",\n\r', k=rng.randint(0, 4)))
        if text.startswith('"') or {",", "\n"} & set(text) or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    n_columns = rng.randint(1, 3)
    lines = [",".join(f"h{i}" for i in range(n_columns))]
    lines += [
        ",".join(generate_field() for _ in range(n_columns))
        for _ in range(rng.randint(0, 12))
    ]
    text = rng.choice(["", "", "\ufeff", "\n\r\n" * 4])
    text += "".join(line + rng.choice(["\n", "\n", "\r\n", "\n\n"]) for line in lines)
    offset = rng.randrange(len(text))
    corrupted = [text[: offset + 1], text[:offset] + rng.choice('",\n') + text[offset:]]
    return rng.choice([text, text, text[:-1], *corrupted])


def test_files_are_listed_recursively_regardless_of_name(spark, tmp_path):
    files = {**dict.fromkeys(EDGE_CASE_KEYS, "é\n1"), "empty.csv": ""}
    bucket_dir = write_files(tmp_path / "a b%20", files)
    csv_files = CsvFiles(Bucket(spark, bucket_dir))
    listing_df = csv_files.files.select("object_key", "n_bytes", "table_name")
    assert to_multiset(listing_df) == to_multiset(
        (key, 4, table) for key, table in EDGE_CASE_KEYS.items()
    )
    assert to_multiset(csv_files.scan(["é"])) == to_multiset(
        (key, "1") for key in EDGE_CASE_KEYS
    )


def test_list_files_filters_by_prefix(spark, tmp_path):
    keys = [
        "north/a.csv",
        "north/b/a.csv",
        "north/ba.csv",
        "northern.csv",
        "n",
        "south/b.csv",
    ]
    bucket = Bucket(spark, write_files(tmp_path, dict.fromkeys(keys, "x")))
    assert to_multiset(
        bucket.list_files("north/b").select("object_key")
    ) == to_multiset(zip(keys[1:3]))
    assert to_multiset(bucket.list_files("nor").select("object_key")) == to_multiset(
        zip(keys[:4])
    )


def test_restore_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    objects = [(key, "\ufeffa\r\né") for key in EDGE_CASE_KEYS]
    schema = "object_key STRING, csv_text STRING"
    bucket = Bucket(spark, str(tmp_path / "bucket"))
    bucket.restore(metadata_table(spark, objects, schema))
    assert all(
        (tmp_path / "bucket" / key).read_bytes() == text.encode()
        for key, text in objects
    )
    with pytest.raises(PythonException, match="Not a path inside the bucket"):
        bucket.restore(metadata_table(spark, [("../outside.csv", "a")], schema))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 40, CHUNK_BYTES])
def test_random_files_match_brute_force_for_any_chunk_size(
    spark, tmp_path, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    files = {f"t.{i}.csv": random_file(rng) for i in range(300)}
    valid_files = {
        key: rows
        for key, text in files.items()
        if (rows := brute_force.parse_valid_csv(text))
    }
    assert 100 < len(valid_files) < len(files)

    csv_files = open_files(spark, tmp_path, files, chunk_bytes)
    valid_files_df = csv_files.sound().select("object_key", "header", "n_records")
    assert to_multiset(valid_files_df) == to_multiset(
        (key, rows[0], len(rows) - 1) for key, rows in valid_files.items()
    )
    records_df = csv_files.records(csv_files.sound()).select("object_key", "fields")
    assert to_multiset(records_df) == to_multiset(
        (key, row) for key, rows in valid_files.items() for row in rows[1:]
    )


def test_inspection_reports_each_defect_type(spark, tmp_path):
    files = {
        "no_header": "\ufeff\n\r\n",
        "broken_quotes.open": 'a,b\n1,"2\n',
        "broken_quotes.stray": 'a,b\n"1"x,2\n',
        "empty_name": "a,,b\n1,2,3\n",
        "repeated_name.case": "a,A\n1,2\n",
        "repeated_name.time": "a,Ingestion_Timestamp\n",
        "ragged_record.short": "a,b\n1,2\n3\n",
        "ragged_record.long": "a,b\n1,2,3\n",
        "not_utf8": b"a\n\xe9\n",
    }
    inspected_df = open_files(spark, tmp_path, files).inspected
    defects_df = inspected_df.select("object_key", "defect", "n_records")
    assert to_multiset(defects_df) == to_multiset(
        (key, key.partition(".")[0], None) for key in files
    )


@pytest.mark.parametrize("chunk_bytes", [4, CHUNK_BYTES])
def test_headers_are_parsed_independently_of_data_rows(spark, tmp_path, chunk_bytes):
    cases = {
        "repeats": ("\ufeffa,a,, B\r\n1", ["a", "a", "", " B"]),
        "quoted": ('\n\n\n\n\n"x,y","line\nfeed","q""q"', ["x,y", "line\nfeed", 'q"q']),
        "broken_later": ('a,b\n"never closes', ["a", "b"]),
        "never_closes": ('a,"b\n1,2\n', None),
        "blank": ("\n\n", None),
    }
    files = {key: text for key, (text, _) in cases.items()}
    headers_df = open_files(spark, tmp_path, files, chunk_bytes).headers()
    assert to_multiset(headers_df) == to_multiset(
        (key, header) for key, (_, header) in cases.items()
    )


def test_scan_matches_columns_by_name_and_reports_rejected_files(spark, tmp_path):
    files = {
        "one": 'a,b\n007,""\n',
        "two": "b,a\n\\, x\n",
        "wider": "a,b,c\n1,2,3",
        "cut": "a,b\n1",
    }
    csv_files = open_files(spark, tmp_path, files)
    assert to_multiset(csv_files.scan(["a", "b"])) == to_multiset(
        [("one", "007", ""), ("two", " x", "\\")]
    )
    rejected = [("wider", "other_columns"), ("cut", "ragged_record")]
    assert to_multiset(csv_files.refused_by(["a", "b"])) == to_multiset(rejected)


def test_very_long_fields_are_read_intact(spark, tmp_path):
    quoted = 'a"b,\n' * 100_000
    unquoted = "c\r" * 100_000 + "."
    text = 'x,y\n"' + quoted.replace('"', '""') + '",' + unquoted
    for chunk_bytes in (50_000, CHUNK_BYTES):
        csv_files = open_files(spark, tmp_path, {"long": text}, chunk_bytes)
        assert to_multiset(csv_files.scan(["x", "y"])) == to_multiset(
            [("long", quoted, unquoted)]
        )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    csv_files = open_files(
        spark, tmp_path, {"big": "a,b\n" + '1,"x\ny"\n' * 8000}, chunk_bytes=1000
    )
    records_df = csv_files.records(csv_files.sound(), Volume(1, 2**30, 2**30))
    partition_sizes = to_multiset(records_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 8000 / 4
