"""Check that the bulk CSV feed reader maps columns by header name and preserves file order."""

import pytest

from panelmill.errors import FeedError
from panelmill.session import session_defaults
from panelmill.sources.feed import Feed, read_feed, write_feed
from tests.support import HEADER, to_csv_text, make_df, make_feed_line, values

NEW_CASES_COLUMN = "people_positive_new_cases_count"


def test_columns_are_mapped_by_header_name(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(
        to_csv_text(
            [
                ["NOTE", *reversed(HEADER)],
                ["ignored", *reversed(make_feed_line("2024-03-01"))],
            ]
        )
    )
    assert values(read_feed(spark, Feed(str(path)))) == [
        (1, *make_feed_line("2024-03-01"))
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path, multiline):
    path = tmp_path / "feed.csv"
    path.write_bytes(
        to_csv_text(
            [
                HEADER,
                make_feed_line("2024-03-01"),
                [],
                make_feed_line("2024-03-02")[:2],
            ],
            "\r\n",
        ).encode("utf-8-sig")
    )
    feed_df = read_feed(spark, Feed(str(path), multiline=multiline))
    assert values(feed_df) == [
        (1, *make_feed_line("2024-03-01")),
        (2, "2024-03-02", "01001", *[None] * 7),
    ]


def test_lines_are_numbered_in_file_order_across_splits_and_part_files(spark, tmp_path):
    for name, line_numbers in {
        "part-1.csv": range(1, 101),
        "part-2.csv": range(101, 3001),
    }.items():
        (tmp_path / name).write_text(
            to_csv_text(
                [
                    HEADER,
                    *(make_feed_line("2024-03-01", cases=str(n)) for n in line_numbers),
                ]
            )
        )
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        actual = values(
            read_feed(spark, Feed(str(tmp_path), multiline=False)),
            "line_no",
            NEW_CASES_COLUMN,
        )
    assert actual == [(line_no, str(line_no)) for line_no in range(1, 3001)]


def test_quoted_newline_is_read_by_default_and_rejected_without_multiline(
    spark, tmp_path
):
    path = tmp_path / "feed.csv"
    path.write_text(
        to_csv_text([["NOTE", *HEADER], ["two\nlines", *make_feed_line("2024-03-01")]])
    )
    assert values(read_feed(spark, Feed(str(path)))) == [
        (1, *make_feed_line("2024-03-01"))
    ]
    with pytest.raises(FeedError, match="unbalanced quotes"):
        read_feed(spark, Feed(str(path), multiline=False))


def test_feed_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases that a naive CSV writer or reader would alter.
    cells = [
        None,
        " x ",
        '"',
        '""',
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        '\\"',
        "#",
        "\t",
        "\0",
        "é🌍",
    ]
    rows = [
        (line_no, *[cell] * len(HEADER))
        for line_no, cell in enumerate([*cells, "long" * 50_000])
    ]
    schema = ", ".join(
        ["line_no bigint", *(f"{name.lower()} string" for name in HEADER)]
    )
    assert (
        values(
            read_feed(
                spark, write_feed(make_df(spark, schema, rows), str(tmp_path / "feed"))
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "missing or empty"),
        ("", "missing or empty"),
        (to_csv_text([HEADER[:-1]]), "lacks .* DATA_SOURCE_NAME"),
    ],
)
def test_invalid_feed_is_rejected(spark, tmp_path, content, complaint):
    path = tmp_path / "feed.csv"
    if content is not None:
        path.write_text(content)
    with pytest.raises(FeedError, match=complaint):
        read_feed(spark, Feed(str(path)))


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "part-1.csv").write_text(
        to_csv_text([HEADER, make_feed_line("2024-03-01")])
    )
    (tmp_path / "part-2.csv").write_text(
        to_csv_text([HEADER[::-1], make_feed_line("2024-03-02")[::-1]])
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_feed(spark, Feed(str(tmp_path))).collect()
