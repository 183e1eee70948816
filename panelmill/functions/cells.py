"""Parsers for string cells. Malformed values become null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null. Matching is exact and case-sensitive, with no trimming.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_missing(cell: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values in ``null_tokens`` with null."""
    return F.when(~cell.isin(*null_tokens), cell)


def parse_date(cell: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Other formats that a cast accepts, such as ``2024-3``, return null."""
    return F.when(cell.rlike(_DATE_PATTERN), cell.try_cast("date"))


def parse_count(cell: Column) -> Column:
    """Parse a 32-bit integer, allowing the trailing ``.0`` that spreadsheet exports add."""
    return F.when(
        cell.rlike(_INTEGER_PATTERN), F.substring_index(cell, ".", 1).try_cast("int")
    )
