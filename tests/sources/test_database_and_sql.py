"""Test embedded database export and parameterised SQL over warehouse tables."""

import pytest
from pyspark.errors import AnalysisException

from panelmill.jobs.ingest import import_raw
from panelmill.sources.sql import run_query, read_tables
from tests.support import day, make_df, make_raw_df, make_report, values

NAMES = ["", "Brae'Lunor", "NORLAND", "Norland", "Norland ", "n" * 3000, "Évrasca"]


def make_totals_df(spark, names):
    return make_df(
        spark, "name string, cases bigint", [(name, 2**40) for name in names]
    )


def test_date_range_query_prunes_month_partitions(spark, warehouse):
    import_raw(
        warehouse,
        make_raw_df(spark, *(make_report(day("2024-01-20", 10 * n)) for n in range(6))),
    )
    result_df = run_query(
        spark,
        read_tables(warehouse, first=day("2024-02-05"), last=day("2024-02-09")),
        "TABLE raw",
    )
    assert values(result_df, "report_date") == [day("2024-02-09")]
    assert all("month=2024-02-01" in path for path in result_df.inputFiles())


def test_parameter_binding_prevents_sql_injection(spark, warehouse):
    # The synthetic SQL injection payload is also stored as a state name, so it should match only that row.
    payload = "x' OR '1'='1"
    import_raw(
        warehouse,
        make_raw_df(
            spark,
            make_report("2024-03-01", "a"),
            make_report("2024-03-01", "b", state_name=payload),
        ),
    )
    sql = "SELECT county_fips FROM raw WHERE state_name = :state AND month = :month"
    result_df = run_query(
        spark, read_tables(warehouse), sql, {"state": payload, "month": "2024-03-01"}
    )
    assert values(result_df, "county_fips") == ["b"]


@pytest.mark.parametrize(
    "sql",
    ["SELECT nothing FROM staging", "SELECT * FROM raw WHERE state_name = :unbound"],
)
def test_invalid_query_raises_analysis_exception(spark, warehouse, sql):
    with pytest.raises(AnalysisException):
        run_query(spark, read_tables(warehouse), sql)
