"""Row-level cleaning and anomaly detection rules for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelmill.functions.arithmetic import rounded_percent

UNKNOWN = "Unknown"
# A death-to-case ratio above this threshold is treated as a reporting error.
MAX_DEATH_SHARE = 0.5


def fill_label(label: Column | str) -> Column:
    return F.coalesce(label, F.lit(UNKNOWN))


def fill_count(count: Column | str) -> Column:
    """Fill null daily counts with 0. Negative counts are corrections and are preserved."""
    return F.coalesce(count, F.lit(0))


def clamp_to_zero(value: Column | str) -> Column:
    """Replace null or negative values with 0."""
    return F.greatest(value, F.lit(0))


def fatality_rate(cases: str = "positive_total", deaths: str = "death_total") -> Column:
    """Return deaths as a percentage of cases, rounded and uncapped, or 0 if the case count is null or not positive."""
    return rounded_percent(fill_count(deaths), F.col(cases))


def anomaly_reason(
    cases: str = "positive_total",
    deaths: str = "death_total",
    max_death_share: float = MAX_DEATH_SHARE,
) -> Column:
    """Return the anomaly reason for raw totals, or null if there is none. Comparisons with a null total never match."""
    case_total = F.col(cases)
    death_total = F.col(deaths)
    return (
        F.when(case_total < death_total, "deaths_exceed_cases")
        .when(
            (case_total > 0) & (death_total > case_total * max_death_share),
            "rate_over_half",
        )
        .when(F.least(case_total, death_total) < 0, "negative_total")
    )


def is_anomaly(
    cases: str = "positive_total",
    deaths: str = "death_total",
    max_death_share: float = MAX_DEATH_SHARE,
) -> Column:
    """Return whether the raw totals have an :func:`anomaly_reason`. The result is never null."""
    return anomaly_reason(cases, deaths, max_death_share).isNotNull()
