"""Operational reports across the warehouse layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import sum_or_zero
from panelmill.functions.dates import month_of
from panelmill.jobs.staging import STAGING_QUARANTINE
from panelmill.schema import (
    COUNTY_METRICS,
    NATIONAL_METRICS,
    RAW,
    STAGING,
    STATE_METRICS,
)
from panelmill.sources.warehouse import Warehouse

# Maps each layer to its table and new-cases column.
_LAYERS = {
    "raw": (RAW, "positive_new_cases"),
    "quarantined": (STAGING_QUARANTINE, "positive_new_cases"),
    "staged": (STAGING, "positive_new_cases"),
    "national": (NATIONAL_METRICS, "new_cases_total"),
    "state": (STATE_METRICS, "new_cases"),
    "county": (COUNTY_METRICS, "new_cases"),
}


def reconcile_layers_by_month(warehouse: Warehouse) -> DataFrame:
    """Reconcile monthly row counts and new-case totals across the layers.

    A month is ``balanced`` if staging plus quarantine equals raw, and the state and national totals match staging.
    An unbalanced month has been loaded but not yet rebuilt.
    """
    layer_dfs = (
        warehouse.read(table).select(
            F.lit(layer).alias("layer"),
            month_of(table.date_column).alias("month_start"),
            F.col(cases_column).alias("cases"),
        )
        for layer, (table, cases_column) in _LAYERS.items()
    )
    totals_df = (
        reduce(DataFrame.unionByName, layer_dfs)
        .groupBy("month_start")
        .pivot("layer", list(_LAYERS))
        .agg(F.count(F.lit(1)).alias("rows"), sum_or_zero("cases").alias("cases"))
        .fillna(0)
    )
    is_balanced = F.expr(
        "raw_rows = staged_rows + quarantined_rows AND raw_cases = staged_cases + quarantined_cases"
        " AND state_cases = staged_cases AND national_cases = staged_cases"
    )
    return totals_df.withColumn("balanced", is_balanced)


def union_metric_tables(warehouse: Warehouse) -> DataFrame:
    """Union the three metric tables on their common columns, tagging each row with ``scope`` and ``entity``."""
    national_df = warehouse.read(NATIONAL_METRICS).withColumnsRenamed(
        {
            "new_cases_total": "new_cases",
            "new_deaths_total": "new_deaths",
            "avg_case_fatality_rate": "case_fatality_rate",
        }
    )
    dfs_by_scope = {
        "nation": national_df.withColumn("entity", F.lit("all")),
        "state": warehouse.read(STATE_METRICS).withColumnRenamed(
            "state_name", "entity"
        ),
        "county": warehouse.read(COUNTY_METRICS).withColumnRenamed(
            "county_fips", "entity"
        ),
    }
    common_columns = [
        "metric_date",
        "entity",
        "new_cases",
        "new_deaths",
        "case_fatality_rate",
        "cases_7day_avg",
    ]
    tagged_dfs = (
        df.select(F.lit(scope).alias("scope"), *common_columns)
        for scope, df in dfs_by_scope.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def diff_state_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two versions of the state metrics, returning rows added, removed, or changed in new cases or rank."""
    join_keys = list(STATE_METRICS.key)
    old_df, new_df = (
        df.select(
            *join_keys,
            F.col("new_cases").alias(f"cases_{suffix}"),
            F.col("cases_rank").alias(f"rank_{suffix}"),
        )
        for suffix, df in (("before", before_df), ("after", after_df))
    )
    changed_df = old_df.join(new_df, join_keys, "full").filter(
        "NOT (cases_before <=> cases_after AND rank_before <=> rank_after)"
    )
    return changed_df.select(
        *join_keys, "cases_before", "cases_after", "rank_before", "rank_after"
    )
