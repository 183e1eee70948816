"""Test the four dashboard pages against a small warehouse."""

import pytest

from panelmill.jobs.metrics import store_metrics
from panelmill.plans.staging import staged_rows
from panelmill.reports import hotspots, pages
from panelmill.schema import COUNTY_METRICS
from panelmill.sources.warehouse import Warehouse
from tests.support import day, make_raw_df, make_report, values

FIRST = day("2024-02-28")
SECOND = day("2024-02-29")
LAST = day("2024-04-04")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """State Z reports only in February. In April states A to K report, and K has two counties with rising cases."""
    reports = [
        make_report(FIRST, "z", 1000, state_name="Z"),
        make_report(FIRST, "a", 200, state_name="A"),
        make_report(SECOND, "z", 1500, state_name="Z"),
        *(
            make_report(LAST, state.lower(), cases, state_name=state)
            for cases, state in enumerate("ABCDEFGHIJ")
        ),
        *(
            make_report(day("2024-04-01", n), fips, 10 * n, state_name="K")
            for n in range(4)
            for fips in ("k1", "k2")
        ),
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    store_metrics(warehouse, staged_rows(make_raw_df(spark, *reports)))
    return warehouse


def test_overview_date_range_filters_headline_but_not_lists(stored):
    page = pages.build_overview_page(stored, FIRST, day("2024-03-31"))
    assert values(page["headline"]) == [(FIRST, LAST, SECOND, 1500, 0, 1.0, 2, 1)]
    assert (
        "".join(state for _, state in values(page["top_states"], "place", "state_name"))
        == "KJIHGFEDCB"
    )
    assert values(page["top_counties"], "place", "county_fips")[:3] == [
        (1, "k1"),
        (2, "k2"),
        (3, "j"),
    ]
    assert page["recent_trend"].count() == 4
    assert values(page["tables"], "row_count") == [6, 17, 21]


def test_national_page_shows_latest_date_in_range(stored):
    page = pages.build_national_page(stored, FIRST, SECOND)
    assert values(page["cards"]) == [(SECOND, "1,500", "0", "25.0%", "1.00%", "100.0%")]
    assert [row.growth_band for row in page["series"].collect()] == ["green", "red"]
    assert pages.build_national_page(stored, day("2024-03-01"), day("2024-03-31"))[
        "cards"
    ].isEmpty()


def test_missing_state_day_is_zero_in_series_and_null_in_heatmap(stored):
    page = pages.build_state_page(stored, FIRST, SECOND, ["A", "Z"])
    assert [row[:2] for row in page["comparison"].collect()] == [
        (FIRST, "Z"),
        (FIRST, "A"),
        (SECOND, "Z"),
    ]
    assert values(page["series"].filter("measure = 'new_cases'"), "z", "a") == [
        (1000, 200),
        (1500, 0),
    ]
    assert values(page["heatmap"]) == [("A", 200, None), ("Z", 1000, 1500)]
    assert values(page["rankings"], "state_name") == ["Z"]
    assert values(page["rate_distribution"], "metric_date", "states") == [(SECOND, 1)]


def test_state_names_differing_only_by_case_get_separate_columns(stored):
    series_df = pages.build_state_page(
        stored, SECOND, SECOND, ["z", "Z", "Z", "Measure"]
    )["series"]
    assert series_df.columns == ["metric_date", "measure", "z", "z_", "measure_"]
    assert values(series_df.filter("measure = 'new_cases'"), "z", "z_") == [(0, 1500)]


def test_state_page_defaults_to_current_top_states(stored):
    page = pages.build_state_page(stored, FIRST, LAST)
    assert set(values(page["comparison"], "state_name")) == set("BCDEFGHIJK")
    assert page["choices"].count() == 12


def test_hotspot_page_trend_filter_is_case_insensitive(stored):
    page = pages.build_hotspot_page(stored, trend="INCREASING")
    assert values(page["summary"]) == [(2, 2, 0, 1.0)]
    assert values(page["by_trend"]) == [("increasing", 2, 1.0, 1)]
    assert (
        values(page["table"], "State", "New Cases", "7-Day Avg") == [("K", 30, 15)] * 2
    )


def test_ordering_by_name_can_exclude_state_with_most_hotspots(stored):
    hotspots_df = hotspots.get_top_hotspots(
        pages.read_latest_date(stored, COUNTY_METRICS)
    )
    assert values(
        hotspots.count_hotspots_by_state(hotspots_df, "name"), "state_name"
    ) == list("ABCDEFGHIJ")
    assert values(hotspots.count_hotspots_by_state(hotspots_df, "count"))[0] == (
        "count",
        1,
        "K",
        2,
        2 / 11,
    )


@pytest.mark.parametrize(
    "choice", [{"trend": "sideways"}, {"length": 9}, {"length": 101}]
)
def test_hotspot_page_rejects_invalid_options(stored, choice):
    with pytest.raises(ValueError):
        pages.build_hotspot_page(stored, **choice)
