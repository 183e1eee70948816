"""Tests that outlier scoring limits the number of reports per task."""

from panelmill.models import outliers
from tests.support import day, make_raw_df, make_report, stage_metrics, values


def test_reports_per_task_bounds_task_size_without_changing_scores(spark, monkeypatch):
    reports = (
        make_report(day("2024-03-01", n % 5), str(n // 5), n % 13) for n in range(4000)
    )
    raw_df = make_raw_df(spark, *reports)
    expected = values(outliers.score_reports(raw_df))
    monkeypatch.setattr(outliers, "REPORTS_PER_TASK", 100, raising=False)
    with stage_metrics(spark) as stages:
        assert values(outliers.score_reports(raw_df)) == expected
    assert (
        max(
            stage.most_rows_read_by_a_task
            for stage in stages
            if stage.most_memory_of_a_task
        )
        <= 200
    )
