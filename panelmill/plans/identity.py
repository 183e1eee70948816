"""County identity resolution: the name history of each FIPS code, and codes that likely refer to the same county."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.execution import broadcast_if_small, materialize
from panelmill.operators.components import connected_components
from panelmill.operators.selection import drop_null_keys
from panelmill.schema import NAME_COLUMNS


def name_history(raw: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of the county and state names reported for each FIPS code.

    Each row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current row.
    """
    county_window = Window.partitionBy("county_fips").orderBy("valid_from")
    name_records = raw.select(
        "county_fips", *NAME_COLUMNS, F.col("report_date").alias("valid_from")
    )
    names = F.struct(*NAME_COLUMNS)
    changes = name_records.withColumn(
        "as_before", names.eqNullSafe(F.lag(names).over(county_window))
    ).filter("NOT as_before")
    return changes.select(
        *name_records.columns,
        F.lead("valid_from").over(county_window).alias("valid_to")
    )


def identity_groups(reports: DataFrame) -> DataFrame:
    """Return each ``county_fips`` with the minimum code and the size of its identity group.

    Two codes share an edge if both occur under the same county and state name, and each connected component is a
    group. Groups with multiple codes indicate corrupt codes, recodings or rows reported under a neighbour's name.
    """
    code_names = materialize(
        drop_null_keys(reports, ["county_fips"])
        .select("county_fips", *NAME_COLUMNS)
        .distinct()
    )
    # Link each name's codes to its minimum code, which connects them without generating every pair.
    by_name = drop_null_keys(code_names, NAME_COLUMNS).groupBy(*NAME_COLUMNS)
    hubs = by_name.agg(
        F.min("county_fips").alias("hub"), F.count("*").alias("codes")
    ).filter("codes > 1")
    edges = code_names.join(broadcast_if_small(hubs), list(NAME_COLUMNS)).select(
        "county_fips", "hub"
    )
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "county_fips"
    )
    component_stats = components.groupBy("component").agg(
        F.min("county_fips").alias("smallest"), F.count("*").alias("size")
    )
    linked_codes = components.join(broadcast_if_small(component_stats), "component")
    return (
        code_names.select("county_fips")
        .distinct()
        .join(linked_codes, "county_fips", "left")
        .select(
            "county_fips",
            F.coalesce("smallest", "county_fips").alias("group_code"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
