"""Impute new cases for days on which a county did not report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import materialize, with_join_hint

NUM_ITERATIONS = 10


def impute_missing_days(
    raw: DataFrame, n_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return ``estimated_cases`` for each missing day in a county's date range on which its state has data.

    Within a state, cases are modelled as a county level times a date factor, and the two are fitted alternately to
    the observed sums (iterative proportional fitting). Null and negative counts are treated as missing.

    The observations are shuffled once, into one row per county. Each iteration then shuffles only partial sums by
    state and date, so even the largest state stays distributed across all tasks.
    """
    observations = raw.filter("positive_new_cases >= 0")
    day_index = materialize(_index_days(observations))
    day_count = day_index.count()
    day_index = with_join_hint(day_index, day_count)
    counties = materialize(
        _group_by_county(observations.join(day_index, ["state_name", "report_date"]))
    )

    factors = with_join_hint(
        _collect_state_factors(day_index.withColumn("factor", F.lit(1.0))), day_count
    )
    for _ in range(n_iterations):
        levels = _fit_levels(counties, factors)
        factors = with_join_hint(
            materialize(_collect_state_factors(_fit_factors(levels))), day_count
        )

    observed_days = F.col("observed.day_no")
    missing_day = F.explode(
        F.array_except(
            F.sequence(F.array_min(observed_days), F.array_max(observed_days)),
            observed_days,
        )
    )
    estimate = F.col("level") * F.get("factors", "day_no")
    return (
        levels.withColumn("day_no", missing_day)
        .join(day_index, ["state_name", "day_no"])
        .join(factors, "state_name")
        .select(
            "state_name",
            "county_fips",
            "report_date",
            estimate.alias("estimated_cases"),
        )
    )


def _index_days(observations: DataFrame) -> DataFrame:
    """Assign each state's observed dates a zero-based ``day_no`` that indexes into the state's factor array."""
    row_number = F.row_number().over(
        Window.partitionBy("state_name").orderBy("report_date")
    )
    return (
        observations.select("state_name", "report_date")
        .distinct()
        .withColumn("day_no", row_number - 1)
    )


def _group_by_county(observations: DataFrame) -> DataFrame:
    return observations.groupBy("county_fips", "state_name").agg(
        F.sum("positive_new_cases").alias("county_cases"),
        F.collect_list(F.struct("day_no", "positive_new_cases")).alias("observed"),
    )


def _fit_levels(counties: DataFrame, factors: DataFrame) -> DataFrame:
    observed_factor_sum = F.expr(
        "aggregate(observed.day_no, 0D, (total, day_no) -> total + factors[day_no])"
    )
    level = _divide_or_zero(F.col("county_cases"), observed_factor_sum).alias("level")
    return counties.join(factors, "state_name").select(
        "state_name", "county_fips", "observed", level
    )


def _fit_factors(levels: DataFrame) -> DataFrame:
    by_day = levels.select("state_name", "level", F.inline("observed")).groupBy(
        "state_name", "day_no"
    )
    return by_day.agg(
        _divide_or_zero(F.sum("positive_new_cases"), F.sum("level")).alias("factor")
    )


def _collect_state_factors(daily_factors: DataFrame) -> DataFrame:
    sorted_factors = F.sort_array(F.collect_list(F.struct("day_no", "factor")))
    return daily_factors.groupBy("state_name").agg(
        sorted_factors["factor"].alias("factors")
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
