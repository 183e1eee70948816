"""Approximate aggregates using fixed-size sketches. Each takes one scan and shuffles only sketches, not raw values."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import sum_or_zero
from panelmill.functions.cells import named

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Maximum rank error of a quantile, as a fraction of the row count.
QUANTILE_RANK_ERROR = 0.001
# Number of salt buckets for pre-merging table-wide sketches, so that no single task receives every partial sketch.
MERGE_LANES = 512


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the values of columns of any type. Return null if any value is null."""
    return F.when(
        reduce(and_, (F.isnotnull(named(name)) for name in columns)),
        F.xxhash64(*map(named, columns)),
    )


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values."""
    return F.hll_sketch_agg(fingerprint([column]), HLL_LOG_REGISTERS)


def _group_by_salt(df: DataFrame) -> GroupedData:
    return df.withColumn("_lane", F.pmod(F.spark_partition_id(), MERGE_LANES)).groupBy(
        "_lane"
    )


def approx_distinct(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> DataFrame:
    """For each column set, count the null-free rows exactly (``filled_rows``) and estimate their distinct values."""
    hash_df = df.select(
        *(
            fingerprint(columns).alias(f"subject_{index}")
            for index, columns in enumerate(column_sets)
        )
    )
    partial_df = _group_by_salt(hash_df).agg(
        *(F.count(name).alias(f"{name}_rows") for name in hash_df.columns),
        *(
            F.hll_sketch_agg(name, HLL_LOG_REGISTERS).alias(name)
            for name in hash_df.columns
        ),
    )

    def estimate(columns: Sequence[str], name: str) -> Column:
        non_null_count = sum_or_zero(f"{name}_rows")
        return F.struct(
            F.lit("+".join(columns)).alias("subject"),
            non_null_count.alias("filled_rows"),
            F.least(F.hll_sketch_estimate(F.hll_union_agg(name)), non_null_count).alias(
                "approx_distinct"
            ),
        )

    return partial_df.agg(
        F.array(*map(estimate, column_sets, hash_df.columns)).alias("estimates")
    ).select(F.inline("estimates"))


def frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_share`` of the rows, returned as strings.

    At the size used here, the frequent-items sketch has an error below ``0.1 * min_share``. A threshold of
    ``0.75 * min_share`` therefore gives no false negatives, and no false positives below ``0.5 * min_share``.
    """
    top_k = math.ceil(2 / min_share) + 1
    max_tracked = 20 * top_k
    text_df = df.select(
        *(
            named(name).cast("string").alias(f"text_{index}")
            for index, name in enumerate(df.columns)
        )
    )
    partial_df = _group_by_salt(text_df).agg(
        F.count("*").alias("total_rows"),
        *(
            F.expr(f"approx_top_k_accumulate({alias}, {max_tracked})").alias(alias)
            for alias in text_df.columns
        ),
    )
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("total_rows").alias("total_rows"),
        *(
            F.expr(f"approx_top_k_combine({alias}, {max_tracked})").alias(alias)
            for alias in text_df.columns
        ),
    )
    estimates = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"approx_top_k_estimate({alias}, {top_k})").alias("top"),
        )
        for name, alias in zip(df.columns, text_df.columns)
    )
    return (
        merged_df.select(F.inline(F.array(*estimates)), "total_rows")
        .select(
            "column_name",
            F.inline("top").alias("cell_value", "approx_count"),
            "total_rows",
        )
        .filter(
            F.isnotnull("cell_value")
            & (F.col("approx_count") >= F.col("total_rows") * (0.75 * min_share))
        )
    )


def approx_quantiles(value_column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per named quantile. All share one sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(
        value_column, list(quantiles.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
