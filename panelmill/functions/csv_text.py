"""Parsers for CSV text stored in a column.

Spark's CSV reader applies one header to all files in a read. Each delivered file has its own header, so records
and cells are parsed with column expressions instead. Quoting follows RFC 4180; lines end in LF or CRLF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped quote ("") matches as two adjacent quoted segments. Possessive quantifiers keep matching linear-time.
_QUOTED_RUN = '"[^"]*+"'
# A record consists of unquoted text, quoted segments, and bare quotes or CRs. A quote opens a segment only at the start
# of a cell or right after another segment, so a stray quote cannot consume later records. The BOM is skipped.
_RECORD = rf'(?!\A\uFEFF)(?:[^"\r\n]++|(?<![^,"\n\uFEFF]){_QUOTED_RUN}|"|\r(?!\n))++'
_LINE_BREAKS = r"(?:\r?\n)*+"


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, starting with the header."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def header_cells(text: Column) -> Column:
    """Return the header cells as an array, which is empty if the text has no records."""
    header = F.regexp_extract(text, _RECORD, 0)
    return F.when(header == "", F.array()).otherwise(cells(header))


def has_data_records(text: Column) -> Column:
    """Return whether any record follows the header."""
    return text.rlike(rf"(?s)\A\uFEFF?+{_LINE_BREAKS}{_RECORD}{_LINE_BREAKS}.")


def cells(record: Column) -> Column:
    """Split a record into an array of cells. Most records have no quotes and only need a plain comma split."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"((?:{_QUOTED_RUN})*+[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape doubled quotes."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"') & cell.endswith('"'),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(cell)
