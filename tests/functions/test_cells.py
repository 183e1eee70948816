"""Tests for parsing text cells. The malformed values are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from panelmill.functions.cells import null_if_missing, parse_count, parse_date
from tests.support import make_df


def read(spark, parse, cells):
    return dict(
        make_df(spark, "cell string", [(cell,) for cell in cells])
        .select("cell", parse(F.col("cell")))
        .collect()
    )


def test_null_markers_require_exact_match(spark):
    non_null_values = [" ", "na", "NA ", "null", "nan", "None", "0"]
    expected = dict.fromkeys([None, "", "NA", "N/A", "NULL", "NaN"]) | dict(
        zip(non_null_values, non_null_values)
    )
    assert read(spark, null_if_missing, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-3-1",
        "2024-03",
        "03/01/2024",
        "2024-03-01\n",
        "2024-03-01T00",
        "0000-01-01",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        None: None,
    } | dict.fromkeys(invalid)
    assert read(spark, parse_date, expected) == expected


def test_parse_count_accepts_only_32_bit_integers(spark):
    invalid = [
        None,
        "12.5",
        "12.00",
        "12.",
        ".0",
        "-",
        "1,204",
        "<5",
        "+7",
        " 7",
        "7\n",
        "1e3",
        "2147483648",
        "٣",
    ]
    valid = {
        "12": 12,
        "12.0": 12,
        "-3.0": -3,
        "-0": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
    }
    expected = valid | dict.fromkeys(invalid)
    assert read(spark, parse_count, expected) == expected
