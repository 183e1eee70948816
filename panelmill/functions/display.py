"""Number and label formatting for dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The arrow shown beside each trend.
TREND_SYMBOLS = {"increasing": "⬆️", "decreasing": "⬇️", "stable": "➡️"}


def map_labels(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``label`` in ``mapping``, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for entry in mapping.items() for text in entry)),
        label,
    )


def growth_band(growth_pct: Column) -> Column:
    """Bucket a percentage growth rate into red, orange or green."""
    return (
        F.when(growth_pct > 10, "red").when(growth_pct > 0, "orange").otherwise("green")
    )


def format_count(count: Column | str) -> Column:
    """Format an integer with thousands separators, e.g. ``-1,204``."""
    return F.format_number(count, 0)


def format_percent(percentage: Column | str, decimals: int) -> Column:
    """Format a percentage with a fixed number of decimal places, e.g. ``1.70%``."""
    return F.format_string(f"%.{decimals}f%%", percentage)
