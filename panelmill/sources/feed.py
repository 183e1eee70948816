"""Read and write the bulk feed: a CSV export with a header, stored as a single file or a folder of part files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmill.errors import FeedError
from panelmill.execution import (
    broadcast_if_small,
    materialize,
    rebalance_if_underpartitioned,
)
from panelmill.functions.cells import NULL_TOKENS, named
from panelmill.schema import FEED_HEADER
from panelmill.sources import files

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RECORDS_PER_PART = 1_000_000


@dataclass(frozen=True)
class Feed:
    """The location and format options of a feed.

    Records are ordered by ``line_column`` if set, otherwise by part file name and then position within the file.
    See :func:`read_csv` for ``multiline``.
    """

    path: str
    line_column: str | None = None
    multiline: bool = True
    null_spellings: tuple[str, ...] = NULL_TOKENS


def write_feed(df: DataFrame, path: str) -> Feed:
    """Write ``line_no`` and the string columns to a new folder of CSV part files with an uppercase header."""
    export_df = rebalance_if_underpartitioned(df, "line_no").toDF(
        *(name.upper() for name in df.columns)
    )
    export_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_PART).csv(path)
    return Feed(path, line_column="LINE_NO")


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read an RFC 4180 CSV with a header into string columns. The read fails if part files have different headers.

    Quoted fields may contain newlines, so each file is read by one task. With ``multiline=False`` Spark splits large
    files across tasks, and a validation pass first raises :class:`FeedError` if any record spans multiple lines.
    """
    size_bytes = files.get_size_in_bytes(spark, path)
    if not size_bytes:
        raise FeedError(f"the feed {path} is missing or empty")
    if (
        not multiline
        and not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    ):
        raise FeedError(
            f"the feed {path} has a line with unbalanced quotes, so it cannot be split at line breaks"
        )
    logger.info("Reading %.2f MiB from %s", size_bytes / 2**20, path)
    return spark.read.options(
        **CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    ).csv(path)


def read_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """Read ``line_no`` and the nine required string columns, matched by header name and renamed to lowercase.

    Raises :class:`FeedError` if the feed or a required column is missing.
    """
    records_df = _read_feed_records(spark, feed)
    if feed.line_column:
        numbered_df = records_df.select(
            F.col(feed.line_column).cast("long"), *FEED_HEADER
        )
    else:
        numbered_df = add_line_numbers(records_df, list(FEED_HEADER))
    return numbered_df.toDF("line_no", *(name.lower() for name in FEED_HEADER))


def read_feed_in_order(spark: SparkSession, feed: Feed) -> DataFrame:
    """Like :func:`read_feed`, but return a ``place`` sort key, which avoids an extra pass to number the records.

    The ``place`` struct includes the record's ``part`` and ``line_no``. ``line_no`` is null unless the export has its
    own line numbers or is a single unsplit file, because a task cannot know how many records other tasks read.
    """
    records_df = _read_feed_records(spark, feed)
    part_file = F.col("_metadata.file_name").alias("part")
    if feed.line_column:
        sort_key = F.struct(
            F.col(feed.line_column).cast("long").alias("line_no"), part_file
        )
    else:
        row_id = F.monotonically_increasing_id()
        line_no = F.when(
            F.lit(feed.multiline and len(records_df.inputFiles()) == 1), row_id + 1
        )
        sort_key = F.struct(
            part_file,
            "_metadata.file_block_start",
            row_id.alias("in_task"),
            line_no.alias("line_no"),
        )
    return records_df.select(sort_key, *FEED_HEADER).toDF(
        "place", *(name.lower() for name in FEED_HEADER)
    )


def _read_feed_records(spark: SparkSession, feed: Feed) -> DataFrame:
    records_df = read_csv(spark, feed.path, feed.multiline)
    required_columns = (
        [*FEED_HEADER, feed.line_column] if feed.line_column else FEED_HEADER
    )
    if missing_columns := [
        name for name in required_columns if name not in records_df.columns
    ]:
        raise FeedError(
            f"the feed {feed.path} lacks the columns {', '.join(missing_columns)}"
        )
    return records_df


def add_line_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the output of :func:`read_csv` and add a 1-based ``_line_no`` in file order.

    To avoid sorting the records, each line number is the position within a file split plus earlier splits' row counts.
    """
    selected_columns = [named(name) for name in columns]
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    # Materialize because two scans may split the files differently.
    indexed_df = materialize(
        df.select(
            split_key, F.monotonically_increasing_id().alias("_id"), *selected_columns
        )
    )
    splits_df = indexed_df.groupBy("_split").agg(
        F.count("*").alias("records"), F.max("_id").alias("last_id")
    )
    last_line = F.sum("records").over(Window.orderBy("_split"))
    offsets_df = broadcast_if_small(
        splits_df.select("_split", (last_line - F.col("last_id")).alias("_shift"))
    )
    return indexed_df.join(offsets_df, "_split").select(
        (F.col("_id") + F.col("_shift")).alias("_line_no"), *selected_columns
    )
