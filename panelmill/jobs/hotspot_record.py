"""History of every county that has been published in a daily top-k ranking.

The metric tables overwrite whole months, so they lose counties that drop out of the ranking after a correction.
This table is upsert-only, so it retains them with the values and creation time of their last publication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.execution import materialize
from panelmill.functions.dates import audit_timestamp
from panelmill.operators.ranking import top_k_per_day
from panelmill.plans.metrics import HOTSPOT_RANKS
from panelmill.plans.staging import daily_counts
from panelmill.schema import Table
from panelmill.sources.warehouse import Warehouse

HOTSPOT_HISTORY = Table(
    "hotspot_record",
    "Every county that has ever been published among a day's top ranks",
    {
        "metric_date": "date",
        "county_fips": "string",
        "state_name": "string",
        "new_cases": "bigint",
        "new_deaths": "bigint",
        "created_at": "timestamp_ntz",
    },
    ("metric_date", "county_fips"),
    "metric_date",
)


def upsert_hotspots(
    warehouse: Warehouse, reports: DataFrame, k: int = HOTSPOT_RANKS
) -> DataFrame:
    """Upsert the daily top ``k`` counties from ``reports`` and return the full history with an ``outcome`` column.

    The outcome is ``inserted``, ``replaced`` or ``stale`` (an existing row that is no longer a hotspot).
    """
    key_columns = list(HOTSPOT_HISTORY.key)
    now = audit_timestamp()
    existing_keys = warehouse.read(HOTSPOT_HISTORY).select(
        *key_columns, F.lit(True).alias("was_stored")
    )
    hotspots = top_k_per_day(daily_counts(reports), "metric_date", "new_cases", k)
    warehouse.upsert(
        HOTSPOT_HISTORY, materialize(hotspots.withColumn("created_at", now))
    )
    outcome = (
        F.when(F.col("created_at") != now, "stale")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    history = warehouse.read(HOTSPOT_HISTORY).join(existing_keys, key_columns, "left")
    return history.withColumn("outcome", outcome).drop("was_stored")
