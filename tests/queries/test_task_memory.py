"""Check that jobs storing all reports by month keep task memory bounded, regardless of how the session was built."""

import pytest

from panelmill.plans.rollups import partition_report
from tests.support import stage_metrics, values

REPORTS_PER_FILE = 3000


def test_distinct_county_count_rows_per_task_do_not_grow_with_table_size(
    spark, tmp_path
):
    def measure_max_rows_per_task(files_per_core):
        n_rows = 1000 * files_per_core * spark.sparkContext.defaultParallelism
        path = f"{tmp_path}/{files_per_core}"
        reports_df = spark.range(n_rows).selectExpr(
            "DATE '2024-01-01' AS report_date", "string(id % 2) AS county_fips"
        )
        reports_df.write.options(maxRecordsPerFile=1000).parquet(path)
        with stage_metrics(spark) as stages:
            actual = values(
                partition_report(spark.newSession().read.parquet(path)),
                "row_count",
                "counties",
            )
        assert actual == [(n_rows, 2)]
        return max(stage.most_rows_read_by_a_task for stage in stages)

    assert measure_max_rows_per_task(16) <= measure_max_rows_per_task(4)
