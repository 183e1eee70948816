"""Exact data profiling: null and distinct counts per column, and candidate key discovery."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from panelmill.functions.arithmetic import percent, sum_or_zero
from panelmill.functions.cells import named
from panelmill.operators.sketches import fingerprint
from panelmill.session import session_defaults

CandidateKey = Sequence[str]

SAMPLE_ROWS = 4000
NEAR_DUPLICATE_SEED_ROWS = 20
# Bounds task memory: nearly all tuples of a likely key are distinct, and a task holds them in memory while counting.
TUPLES_PER_TASK = 500_000


def _as_text(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are."""
    column = named(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_json(column)
    if isinstance(field.dataType, BinaryType):
        return F.hex(column)
    return (
        F.unix_micros(column) if isinstance(field.dataType, TimestampType) else column
    ).cast("string")


def _profile(values_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count rows and distinct values per subject (a column or candidate key), sharing one shuffle across subjects.

    ``values_df`` contains ``subject`` (an index into ``labels``), ``has_null`` and the value columns.
    """
    value_counts_df = values_df.groupBy(*values_df.columns).agg(
        F.count("*").alias("copies")
    )
    stats_df = value_counts_df.groupBy("subject").agg(
        F.sum("copies").alias("total_rows"),
        sum_or_zero(F.when(F.col("has_null"), F.col("copies"))).alias("null_rows"),
        F.count("*").alias("distinct_values"),
        F.count_if(~F.col("has_null")).alias("distinct_filled"),
    )
    labels_df = values_df.sparkSession.tvf.posexplode(
        F.lit(list(labels)).cast("array<string>")
    ).toDF("subject", "label")
    profile_df = labels_df.join(stats_df, "subject", "left").fillna(0)
    return profile_df.withColumn(
        "null_pct", percent(F.col("null_rows"), F.col("total_rows"))
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return null and distinct counts per column. ``can_be_pk`` flags null-free columns, which can be part of a key."""
    values_df = rows.select(
        F.posexplode(F.array(*map(_as_text, rows.schema))).alias("subject", "value")
    )
    return _profile(
        values_df.withColumn("has_null", F.isnull("value")), rows.columns
    ).select(
        F.col("label").alias("column_name"),
        "total_rows",
        F.col("null_rows").alias("null_count"),
        "null_pct",
        F.col("distinct_filled").alias("unique_count"),
        (F.col("null_rows") == 0).alias("can_be_pk"),
    )


def profile_keys(rows: DataFrame, candidates: Sequence[CandidateKey]) -> DataFrame:
    """Return null, distinct and duplicate counts and a ``verdict`` for each candidate key, in a single scan.

    The verdict is ``key``, ``key_after_filter`` (unique once the ``null_rows`` are dropped) or ``not_key``.
    Candidates that reference a missing column are skipped.
    """
    candidates = [
        candidate for candidate in candidates if set(candidate) <= set(rows.columns)
    ]
    key_columns = [
        name
        for name in rows.columns
        if any(name in candidate for candidate in candidates)
    ]
    columns_by_alias = {f"part_{index}": name for index, name in enumerate(key_columns)}
    exploded_df = rows.select(
        *(named(name).alias(alias) for alias, name in columns_by_alias.items()),
        F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1))).alias("subject"),
    )
    in_candidate = {
        alias: F.col("subject").isin(
            [index for index, candidate in enumerate(candidates) if name in candidate]
        )
        for alias, name in columns_by_alias.items()
    }
    values_df = exploded_df.select(
        "subject",
        *(
            F.when(used, F.col(alias)).alias(alias)
            for alias, used in in_candidate.items()
        ),
        reduce(
            or_,
            (used & F.isnull(alias) for alias, used in in_candidate.items()),
            F.lit(False),
        ).alias("has_null"),
    )
    duplicates = F.col("total_rows") - F.col("null_rows") - F.col("distinct_filled")
    verdict = (
        F.when(duplicates > 0, "not_key")
        .when(F.col("null_rows") > 0, "key_after_filter")
        .otherwise("key")
    )
    return _profile(
        values_df, ["+".join(candidate) for candidate in candidates]
    ).select(
        F.col("label").alias("candidate"),
        "null_rows",
        "null_pct",
        F.col("distinct_values").alias("distinct_tuples"),
        duplicates.alias("duplicates"),
        verdict.alias("verdict"),
    )


def key_drop_impact(rows: DataFrame, key: CandidateKey) -> DataFrame:
    """Return one row with the count and percentage of rows that a load would drop for having a null in ``key``."""
    dropped_count = F.count_if(reduce(or_, (F.isnull(named(name)) for name in key)))
    return rows.agg(
        F.count("*").alias("total_rows"),
        dropped_count.alias("dropped_rows"),
        percent(dropped_count, F.count("*")).alias("dropped_pct"),
    )


def find_minimal_keys(
    rows: DataFrame, max_width: int = 3, screen_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Find all keys of at most ``max_width`` columns that contain no smaller key.

    A key must be unique among the rows where it has no nulls, and at least one such row must exist. A single duplicate
    rules out a candidate, so a sample of ``screen_rows`` rows prunes most of them cheaply. The rest are validated
    against the full table, narrowest first, so sampling affects the cost but never the result.
    """
    widths = range(1, max_width + 1)
    candidates = [
        columns for width in widths for columns in combinations(rows.columns, width)
    ]
    pending = _prune_candidates(rows.limit(screen_rows), candidates)
    minimal_keys, row_count = [], rows.count()
    for width in widths:
        batch = {
            "+".join(columns): columns for columns in pending if len(columns) == width
        }
        profiles = (
            _profile_candidates(rows, row_count, list(batch.values())) if batch else []
        )
        keys = [
            row
            for row in profiles
            if row.duplicates == 0 and row.distinct_tuples > 0 and row.null_pct < 100
        ]
        minimal_keys += [
            (key.candidate, width, key.null_rows, key.verdict) for key in keys
        ]
        wider = (columns for columns in pending if len(columns) > width)
        pending = [
            columns
            for columns in wider
            if not any(set(batch[key.candidate]) < set(columns) for key in keys)
        ]
        non_unique = [batch[row.candidate] for row in profiles if row.duplicates > 0]
        if non_unique and pending:
            pending = _prune_candidates(
                _sample_near_duplicates(rows, non_unique).limit(screen_rows), pending
            )
    return rows.sparkSession.createDataFrame(
        minimal_keys, "candidate string, width int, null_rows bigint, verdict string"
    )


def _profile_candidates(
    rows: DataFrame, row_count: int, candidates: Sequence[CandidateKey]
) -> list[Row]:
    """Profile the candidates on the full table, sizing partitions by tuple count rather than file size."""
    spark = rows.sparkSession
    partitions = max(
        math.ceil(row_count * len(candidates) / TUPLES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    shuffle_partitions = max(
        partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(partitions),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    with session_defaults(spark, settings):
        return profile_keys(rows, candidates).collect()


def _prune_candidates(
    df: DataFrame, candidates: Sequence[CandidateKey]
) -> list[CandidateKey]:
    """Return the candidates that have no duplicates in the sample ``df``."""
    # Hash-partition by value so that a retried task cannot see a row that another task has already counted.
    partitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *map(named, df.columns)
    )
    unique_keys = {
        row.candidate
        for row in profile_keys(partitioned_df, candidates)
        .filter("duplicates = 0")
        .collect()
    }
    return [columns for columns in candidates if "+".join(columns) in unique_keys]


def _sample_near_duplicates(
    rows: DataFrame, non_unique: Sequence[CandidateKey]
) -> DataFrame:
    """Return the rows that match a seed row on a ``non_unique`` column set, and so probably on its supersets too.

    These prune more candidates than the first rows, which may all share one date in a table sorted by date.
    """
    fingerprints = F.array(*map(fingerprint, non_unique))
    seed_fingerprints = (
        rows.limit(NEAR_DUPLICATE_SEED_ROWS)
        .agg(F.flatten(F.collect_list(fingerprints)))
        .scalar()
    )
    return rows.filter(F.arrays_overlap(fingerprints, seed_fingerprints))
