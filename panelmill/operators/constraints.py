"""Row-level table constraints. Parquet does not enforce constraints, so jobs check them before writing."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.errors import ConstraintError
from panelmill.functions.arithmetic import sum_or_zero

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
Rules = Mapping[str, Column]
OnViolation = Literal["quarantine", "fail"]


def check_constraints(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the violated rules, in rule order, or '' for a valid row."""
    return df.withColumn(
        "reasons",
        F.concat_ws(",", *(F.when(violated, name) for name, violated in rules.items())),
    )


def passes_rules(rules: Rules) -> Column:
    """Return a non-null predicate for valid rows. Cheaper than building ``reasons`` when only pass/fail is needed."""
    return ~F.coalesce(reduce(or_, rules.values()), F.lit(False))


def filter_valid(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows that have no violations."""
    return checked_df.filter("reasons = ''").drop("reasons")


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows that violate a rule, with their ``reasons``."""
    return checked_df.filter("reasons <> ''")


def enforce_constraints(checked_df: DataFrame, on_violation: OnViolation) -> None:
    """Raise :class:`ConstraintError` if the policy is ``"fail"`` and any checked row violates a rule."""
    if on_violation not in ("quarantine", "fail"):
        raise ValueError(
            f"on_violation must be 'quarantine' or 'fail', not {on_violation!r}"
        )
    if on_violation == "fail":
        counts_df = (
            filter_rejected(checked_df)
            .select(F.explode(F.split("reasons", ",")).alias("rule"))
            .groupBy("rule")
            .count()
        )
        if counts := dict(sorted(counts_df.collect())):
            raise ConstraintError(f"rows break these rules: {counts}")


def count_violations(df: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    """Report ``checked_rows``, ``violations`` and ``passed`` for each rule and for a ``unique_key`` check.

    ``unique_key`` counts every row after the first for each key, ignoring keys that contain a null.
    """
    per_key_df = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(violated).alias(name) for name, violated in rules.items()),
    )
    key_is_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    totals_df = per_key_df.agg(
        sum_or_zero("_rows").alias("checked_rows"),
        sum_or_zero(F.when(key_is_not_null, F.col("_rows") - 1)).alias("unique_key"),
        *(sum_or_zero(name).alias(name) for name in rules),
    )
    report_df = totals_df.unpivot("checked_rows", None, "rule", "violations")
    return report_df.select(
        "rule", "checked_rows", "violations", (F.col("violations") == 0).alias("passed")
    )
