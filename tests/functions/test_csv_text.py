"""Round-trip tests for CSV parsing against Python's ``csv`` writer. The malformed cells are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.functions.csv_text import (
    cells,
    has_data_records,
    header_cells,
    split_records,
)
from tests.support import to_csv_text, make_df

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CSV_RECORDS = st.lists(
    st.lists(st.text('a é,"\r\n\\', max_size=5), min_size=1, max_size=4), max_size=4
)
CSV_FILE_SPECS = st.tuples(
    st.sampled_from(["", BYTE_ORDER_MARK, "\n", BYTE_ORDER_MARK + "\r\n"]),
    CSV_RECORDS,
    st.booleans(),
)


def split(spark, texts):
    text = F.col("text")
    files_df = make_df(spark, "text string", [(content,) for content in texts])
    return files_df.select(
        F.transform(split_records(text), cells),
        header_cells(text),
        has_data_records(text),
    ).collect()


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(CSV_FILE_SPECS, min_size=20))
def test_csv_round_trip_preserves_records(spark, file_specs):
    texts = [
        prefix + to_csv_text(rows, "\r\n" if use_crlf else "\n")
        for prefix, rows, use_crlf in file_specs
    ]
    assert split(spark, texts) == [
        (rows, rows[0] if rows else [], len(rows) > 1) for _, rows, _ in file_specs
    ]


def test_skips_empty_lines_and_allows_missing_trailing_newline(spark):
    assert split(spark, ["a,b\n\n\r\n,\nc"]) == [
        ([["a", "b"], ["", ""], ["c"]], ["a", "b"], True)
    ]


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    assert split(spark, ['5" pipe,a\nb,"c"']) == [
        ([['5" pipe', "a"], ["b", "c"]], ['5" pipe', "a"], True)
    ]


def test_long_cells_and_wide_records_are_not_truncated(spark):
    rows = [["a"], ['say "x",\n' * 50_000, "y" * 500_000], ["z"] * 50_000]
    assert split(spark, [to_csv_text(rows)]) == [(rows, ["a"], True)]
