"""Validation and parsing of delivered CSV files. The input has one row per file, with its full text in ``content``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import with_pushdown_barrier
from panelmill.functions import csv_text
from panelmill.operators.selection import normalize_nulls
from panelmill.schema import FEED_HEADER


def _required_headers() -> Column:
    return F.lit(list(FEED_HEADER))


def check_files(deliveries: DataFrame) -> DataFrame:
    """Validate each file, replacing ``content`` with its ``status``, size, missing columns and extra column count.

    The status is the first match among ``absent``, ``bad_name``, ``missing_columns``, ``no_rows`` and ``ok``.
    """
    content = F.col("content")
    required_headers = _required_headers()
    missing_headers = F.array_except(required_headers, "header")
    status = (
        F.when(content.isNull(), "absent")
        .when(F.isnull("file_id"), "bad_name")
        .when(F.array_size(missing_headers) > 0, "missing_columns")
        .when(csv_text.has_data_records(content), "ok")
        .otherwise("no_rows")
    )
    return deliveries.withColumn("header", csv_text.header_cells(content)).select(
        *(name for name in deliveries.columns if name != "content"),
        status.alias("status"),
        (F.octet_length(content) / 2**20).alias("size_mib"),
        F.array_join(missing_headers, ",").alias("missing_columns"),
        F.array_size(
            F.filter("header", lambda name: ~F.array_contains(required_headers, name))
        ).alias("extra_columns"),
    )


def file_records(deliveries: DataFrame) -> DataFrame:
    """Parse files with an ID and a valid header into rows of ``file_id``, 1-based ``position`` and nine string fields.

    Fields are mapped using each file's own header. Missing values and fields absent from short records are null.
    """
    content = F.col("content")
    column_positions = F.array(
        *(F.array_position("header", name).cast("int") for name in FEED_HEADER)
    )
    files_df = deliveries.filter("file_id IS NOT NULL").withColumn(
        "header", csv_text.header_cells(content)
    )
    indexed_df = with_pushdown_barrier(
        files_df.select("file_id", "content", column_positions.alias("places"))
    )
    records_df = indexed_df.filter(~F.array_contains("places", 0)).select(
        "file_id",
        "places",
        F.posexplode(csv_text.split_records(content)).alias("position", "record"),
    )
    # A single task splits each file into records. Rebalance to parallelize the costlier parsing, even for large files.
    rebalanced_df = records_df.filter("position > 0").hint("rebalance")
    parsed_df = rebalanced_df.withColumn("cells", csv_text.cells(F.col("record")))
    fields = (
        f"try_element_at(cells, places[{index}]) AS {name}"
        for index, name in enumerate(FEED_HEADER.values())
    )
    return with_pushdown_barrier(
        normalize_nulls(parsed_df.selectExpr("file_id", "position", *fields))
    )
