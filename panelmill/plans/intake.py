"""Prepare incoming rows for the raw table: type casting, deduplication and validation.

The bulk feed and delivered files arrive as strings; updates arrive typed. All three are deduplicated to the latest
row per key within a load. If that row fails validation it is rejected, with no fallback to an earlier row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import with_pushdown_barrier
from panelmill.functions.arithmetic import sum_or_zero
from panelmill.functions.cells import (
    NULL_TOKENS,
    null_if_missing,
    parse_count,
    parse_date,
)
from panelmill.operators.constraints import Rules, check_constraints, filter_rejected
from panelmill.operators.selection import (
    conform_columns,
    drop_null_keys,
    filter_months,
    list_months,
    normalize_nulls,
)
from panelmill.operators.versions import first_and_last_per_key, keep_latest_per_key
from panelmill.schema import (
    FEED_HEADER,
    VALUE_COLUMNS,
    PRIMARY_KEY,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
    SORT_KEY,
    TOTAL_COLUMNS,
)

FEED_COLUMNS = {header.lower(): column for header, column in FEED_HEADER.items()}


def normalize_feed(
    feed: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS, order: str = "line_no"
) -> DataFrame:
    """Select ``order`` and the feed's nine string columns under their report names, with missing values as null."""
    return normalize_nulls(
        conform_columns(feed, FEED_COLUMNS, keep=[order]), null_tokens
    )


def cast_cells(df: DataFrame) -> DataFrame:
    """Cast the date and four numeric columns, using null if unparseable. The ``text`` struct keeps the originals."""
    parsed = {"report_date": parse_date(F.col("report_date"))} | {
        name: parse_count(F.col(name)) for name in NUMERIC_COLUMNS
    }
    return df.withColumns({"text": F.struct(*REPORT_COLUMNS)} | parsed)


def _count_parse_errors(columns: Sequence[str]) -> Column:
    """Count how many of ``columns`` failed to parse in each row of :func:`cast_cells` output."""
    return F.expr(
        " + ".join(
            f"INT(text.{name} IS NOT NULL AND {name} IS NULL)" for name in columns
        )
    )


def has_unparseable_date() -> Column:
    """Flag rows of :func:`cast_cells` output whose date is present but not a valid ``yyyy-MM-dd`` date."""
    return _count_parse_errors(["report_date"]) > 0


def report_rules() -> Rules:
    """Return the raw table's rejection rules for typed rows. Negative daily counts are allowed as corrections."""
    return {
        "null_date": F.isnull("report_date"),
        "null_code": F.isnull("county_fips"),
        "null_state": F.isnull("state_name"),
        "negative_total": F.least(*TOTAL_COLUMNS) < 0,
    }


def validate_cells(df: DataFrame) -> DataFrame:
    """Cast string rows and add rejection ``reasons`` for raw table rule violations and parse errors."""
    base_rules = report_rules()
    rules = {
        "null_date": F.isnull("text.report_date"),
        "bad_date": has_unparseable_date(),
        "null_code": base_rules["null_code"],
        "null_state": base_rules["null_state"],
        "bad_number": _count_parse_errors(NUMERIC_COLUMNS) > 0,
        "negative_total": base_rules["negative_total"],
    }
    return check_constraints(cast_cells(df), rules)


def typed_feed(feed: DataFrame) -> DataFrame:
    """Cast every feed line to the raw table's types and count its parse errors in ``unreadable_cells``."""
    parse_error_count = _count_parse_errors(["report_date", *NUMERIC_COLUMNS]).alias(
        "unreadable_cells"
    )
    return cast_cells(normalize_feed(feed)).select(
        "line_no", *REPORT_COLUMNS, parse_error_count
    )


def violating_lines(feed: DataFrame) -> DataFrame:
    """Return all invalid feed lines, including superseded ones, with their original values and ``reasons``."""
    lines = conform_columns(feed, FEED_COLUMNS, keep=["line_no"]).withColumn(
        "as_written", F.struct(*REPORT_COLUMNS)
    )
    return filter_rejected(
        with_pushdown_barrier(
            validate_cells(normalize_nulls(lines)).select(
                "line_no", "as_written.*", "reasons"
            )
        )
    )


def last_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to the last line per key, still as strings, with a count of its ``versions``.

    ``conflicting`` is true if the versions' numeric values differ, which distinguishes recounts from duplicates.
    """
    numeric_values = F.struct(*NUMERIC_COLUMNS)
    keyed_lines = drop_null_keys(normalize_feed(feed), PRIMARY_KEY).select(
        "line_no", *PRIMARY_KEY, *NUMERIC_COLUMNS
    )
    return keep_latest_per_key(
        keyed_lines,
        SORT_KEY,
        "line_no",
        versions=F.count("*"),
        conflicting=F.min(numeric_values) != F.max(numeric_values),
    )


def check_loads(updates: DataFrame) -> DataFrame:
    """Keep the latest update per load and non-null key, and add rejection ``reasons`` from the raw table's rules."""
    latest_updates = keep_latest_per_key(
        drop_null_keys(updates, PRIMARY_KEY), [*SORT_KEY, "load_id"], "update_id"
    )
    return check_constraints(latest_updates, report_rules())


def collapse_loads(df: DataFrame, load_column: str) -> DataFrame:
    """Collapse successive loads into one row per key so they can be applied in a single upsert.

    Names and ``ingested_at`` come from the key's ``first_load``. The value columns come from its ``last_load``, as
    does ``last_update_id`` if the input has an ``update_id`` column.
    """
    with_load_order = df.withColumns(
        {"first_load": F.col(load_column), "last_load": F.col(load_column)}
    )
    last_columns = ["last_load", *VALUE_COLUMNS, *({"update_id"} & set(df.columns))]
    collapsed = first_and_last_per_key(
        with_load_order,
        SORT_KEY,
        ["first_load", *NAME_COLUMNS, "ingested_at"],
        last_columns,
    )
    return collapsed.withColumnRenamed("update_id", "last_update_id")


def control_totals(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare feed record counts with ``raw`` totals per ``report_day`` (a date, ``missing`` or ``unreadable``)."""
    date_counts = feed.groupBy(
        null_if_missing(F.col("report_date")).alias("text")
    ).count()
    date_text = F.col("text")
    report_day = (
        F.when(date_text.isNull(), "missing")
        .when(parse_date(date_text).isNull(), "unreadable")
        .otherwise(date_text)
    )
    feed_counts = date_counts.groupBy(report_day.alias("report_day")).agg(
        F.sum("count").alias("records")
    )
    raw_totals = raw.groupBy("report_date").agg(
        F.count("*").alias("stored_rows"),
        sum_or_zero("positive_new_cases").alias("new_cases"),
        sum_or_zero("death_new_count").alias("new_deaths"),
    )
    raw_totals = raw_totals.withColumn(
        "report_day", F.col("report_date").cast("string")
    ).drop("report_date")
    return feed_counts.join(raw_totals, "report_day", "left").fillna(0)


def line_fates(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Dry-run a load of ``feed`` into ``raw`` and count the lines per month and outcome."""
    normalized = normalize_feed(feed)
    dates = (
        normalized.select("report_date")
        .distinct()
        .select(parse_date(F.col("report_date")).alias("day"))
    )
    existing = filter_months(raw, "report_date", list_months(dates, "day")).select(
        "county_fips",
        F.col("report_date").cast("string").alias("date_text"),
        F.struct(*VALUE_COLUMNS).alias("stored"),
    )
    deduplicated = keep_latest_per_key(
        normalized, SORT_KEY, "line_no", lines=F.count("*")
    ).withColumn("date_text", F.col("report_date"))
    # Join on the date string to reuse the partitioning from deduplication and avoid shuffling the feed again.
    joined = validate_cells(deduplicated).join(
        existing, ["county_fips", "date_text"], "left"
    )
    drop_reason = F.when(
        F.isnull("date_text") | F.isnull("county_fips"), "null_key"
    ).when(F.isnull("report_date"), "bad_date")
    last_line_outcome = (
        drop_reason.when(F.col("reasons") != "", "quarantined")
        .when(F.isnull("stored"), "inserted")
        .when(F.struct(*VALUE_COLUMNS) == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    outcomes = F.array(
        F.struct(last_line_outcome.alias("fate"), F.lit(1).cast("long").alias("lines")),
        F.struct(
            drop_reason.otherwise("superseded").alias("fate"),
            (F.col("lines") - 1).alias("lines"),
        ),
    )
    month = F.when(F.isnull("report_date"), "none").otherwise(
        F.substring("date_text", 1, 7)
    )
    return (
        joined.select(month.alias("report_month"), F.inline(outcomes))
        .groupBy("report_month", "fate")
        .agg(F.sum("lines").alias("row_count"))
        .filter("row_count > 0")
    )
