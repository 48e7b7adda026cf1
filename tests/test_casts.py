import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tapewright.functions import casts
from tapewright.functions.times import utc_day, utc_month
from tapewright.operators.cells import Cells
from tapewright.operators.conform import align_keys, conform, invalid_values
from tapewright.operators.profiling import CANDIDATE_TYPES, castability
from tapewright.runtime import metadata_table
from tests import brute_force
from tests.support import utc_datetime, to_multiset

TYPES = [
    "INT",
    "DOUBLE",
    "DATE",
    "UUID",
    "DECIMAL(9,2)",
    "DECIMAL(2,2)",
    "DECIMAL(38,2)",
]
SAMPLE_UUID = "0ea0d0fc-e625-434f-88fa-df97df4012d7"

# Synthetic test data: unusual formats and intentionally malformed values.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\t\r\n",
        "#N/A",
        "NULL",
        "+",
        "-",
        ".",
        "e5",
        "1e",
        "1e+",
        "--1",
        "1 2",
    ],
    *[
        "007",
        "+7",
        "-0",
        "\t12\n",
        "12\x0b",
        "\x0012",
        " 12",
        "١٢",
        "12.0",
        "0x1F",
        "1_000",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 60 + "5",
        "9" * 60,
    ],
    *[
        "5.",
        ".5",
        "-.999",
        "1.239",
        "-1.239",
        "-0.001",
        "9999999.999",
        "10000000",
        "1,000.00",
    ],
    *[
        "1e3",
        "2.5E+04",
        "1.239e0",
        "123456e-5",
        "0." + "9" * 70,
        "9" * 50 + "e-48",
        "1d",
        "1f",
    ],
    *[
        "1e999",
        "1e-999",
        "0e99999999999",
        "1e99999999999",
        "1e-99999999999",
        "0.0001e4",
        "0.e1",
    ],
    *["NaN", "-nan", " inf", "-Infinity\n", "+INF", "infinit", "ınf", "$5.00", "5%"],
    *[
        "2024-1-5",
        "2024-02-29",
        "2023-02-29",
        "2024-02-30",
        "2024",
        "2024-02",
        "20240105",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1955-03-04",
        "9999-12-31",
        "12024-01-05",
    ],
    *[
        "2024-01-05 junk",
        "2024-01-05T",
        "2024-01-05Tx\ny",
        "2024-01-05\tx",
        "2024-01-05t1",
    ],
    *["2024-001-05", "2024-00-05", "+2024-01-05", "01/05/2024", "\n2024-01-05\r\n"],
    *[
        SAMPLE_UUID,
        SAMPLE_UUID.upper(),
        f" {SAMPLE_UUID}\n",
        SAMPLE_UUID[:-1],
        f"{{{SAMPLE_UUID}}}",
        SAMPLE_UUID.replace("-", ""),
    ],
]


def make_text_df(spark, *values):
    return metadata_table(spark, [(value,) for value in values], "text STRING")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_match_brute_force_for_every_type(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)
    fuzzed_numbers = [
        "".join(rng.choices("0019..e-+ ", k=rng.randint(1, 9))) for _ in range(4000)
    ]
    values = EDGE_CASE_TEXTS + fuzzed_numbers
    df = make_text_df(spark, *values).repartition(2)
    cast_df = df.selectExpr("text", *(casts.typed("text", dtype) for dtype in TYPES))
    expected = [
        (text, *(brute_force.typed(text, dtype) for dtype in TYPES)) for text in values
    ]
    assert to_multiset(cast_df) == to_multiset(expected)
    validity_df = df.selectExpr(
        "text", *(casts.is_valid("text", dtype) for dtype in TYPES)
    )
    assert to_multiset(validity_df) == to_multiset(
        (row[0], *(v is not None for v in row[1:])) for row in expected
    )


def test_castability_profile_matches_brute_force(spark):
    profile_df = castability(Cells(spark, {"t": make_text_df(spark, *EDGE_CASE_TEXTS)}))
    expected = [
        (
            dtype,
            sum(brute_force.typed(text, dtype) is not None for text in EDGE_CASE_TEXTS),
            1,
        )
        for dtype in CANDIDATE_TYPES
    ]
    assert to_multiset(
        profile_df.select("type_name", "n_valid", "n_null")
    ) == to_multiset(expected)


def test_decimals_are_truncated_toward_zero(spark):
    df = make_text_df(spark, "1.239", "-1.239", "1.999e0", "9999999.999")
    expected = [(Decimal(text),) for text in ("1.23", "-1.23", "1.99", "9999999.99")]
    assert to_multiset(conform(df, {"text": "decimal(9, 2)"})) == to_multiset(expected)


def test_very_long_strings_are_validated_in_full(spark):
    length = 300_000
    df = make_text_df(
        spark, "0" * length + "7", " " * length + "7" + " " * length, "7" * length + "x"
    )
    cast_df = df.selectExpr(
        *(casts.typed("text", dtype) for dtype in ("INT", "DECIMAL(9,2)", "DATE"))
    )
    assert to_multiset(cast_df) == to_multiset(
        [(7, 7, None), (7, 7, None), (None, None, None)]
    )


def test_unknown_types_are_rejected():
    with pytest.raises(ValueError, match="BLOB"):
        casts.typed("text", "BLOB")


def test_integer_keys_are_converted_to_uuids(spark):
    keys_df = metadata_table(spark, [(255,), (0,), (-1,), (None,)], "id INT")
    suffixes = ["0000000000ff", "000000000000", "0000ffffffff"]
    expected = [(f"00000000-0000-0000-0000-{suffix}",) for suffix in suffixes] + [
        (None,)
    ]
    assert to_multiset(keys_df.selectExpr(casts.integer_as_uuid("id"))) == to_multiset(
        expected
    )


def test_conform_selects_reorders_and_casts_columns(spark):
    schema = "a STRING, `b.c` STRING, d STRING, e STRING"
    df = metadata_table(spark, [("x", " 7", "y", "z")], schema)
    conformed_df = conform(df, {"b.c": "INT", "a": "STRING"}, keep=["e"])
    assert conformed_df.dtypes == [("b.c", "int"), ("a", "string"), ("e", "string")]
    assert to_multiset(conformed_df) == to_multiset([(7, "x", "z")])


def test_strict_mode_reports_invalid_value_and_allows_nulls(spark):
    valid_df = conform(make_text_df(spark, "7", None), {"text": "INT"}, strict=True)
    assert to_multiset(valid_df) == to_multiset([(7,), (None,)])
    with pytest.raises(SparkRuntimeException, match=r"Invalid INT in text: \[12.0\]"):
        conform(
            make_text_df(spark, "7", "12.0"), {"text": "INT"}, strict=True
        ).collect()


def test_invalid_values_are_listed_in_column_order(spark):
    df = metadata_table(
        spark, [("x", ""), ("1", None), ("", "y")], "n STRING, id STRING"
    )
    violations_df = df.select(
        invalid_values({"n": "INT", "id": "UUID"}, may_be_empty=["id"])
    )
    assert to_multiset(violations_df) == to_multiset(
        [([("n", "x")],), ([],), ([("n", ""), ("id", "y")],)]
    )


def test_align_keys_preserves_rows_and_non_key_columns(spark):
    tables = {
        "keyed": metadata_table(
            spark, [("007", "007"), ("a", "x")], "note STRING, id STRING"
        ),
        "other": make_text_df(spark, "007"),
    }
    aligned = align_keys(tables, {"id": "INT"})
    assert to_multiset(aligned["keyed"]) == to_multiset([("007", 7), ("a", None)])
    assert to_multiset(aligned["other"]) == to_multiset([("007",)])


def test_day_and_month_truncation_uses_utc(spark):
    timestamps_df = metadata_table(
        spark,
        [(utc_datetime(2024, 1, 31, 23),), (utc_datetime(1969, 12, 31, 23),)],
        "t TIMESTAMP",
    )
    expected = [
        (date(2024, 1, 31), date(2024, 1, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]
    assert to_multiset(
        timestamps_df.select(utc_day("t"), utc_month("t"))
    ) == to_multiset(expected)
