"""Tests for how corrections affect revision history, point-in-time counts and backdated series."""

import random
from itertools import groupby, zip_longest

import pytest

from panelmill.plans.revisions import cases_as_known, revision_history
from panelmill.plans.trends import backdate_corrections
from tests.support import (
    LOADED_AT,
    day,
    make_raw_df,
    make_report,
    update,
    make_updates_df,
    values,
)


@pytest.mark.parametrize("blocks", [1, 7, 1000])
def test_revision_history_is_independent_of_block_count(spark, blocks):
    rng = random.Random(3)
    corrections = [
        update(update_id, "2024-03-01", "busy", rng.choice([1, 1, 1, 2, None]))
        for update_id in range(1, 120, 2)
    ]
    noop_updates = [
        update(update_id, "2024-03-01", "steady", 1) for update_id in range(2, 120, 2)
    ]
    raw_df = make_raw_df(
        spark,
        *(make_report("2024-03-01", fips, 1) for fips in ("busy", "steady", "quiet"))
    )

    history_df = revision_history(
        raw_df,
        make_updates_df(spark, *corrections, *noop_updates, *corrections[:9]),
        blocks,
    )

    versions = [
        (1, LOADED_AT),
        *((row["positive_new_cases"], row["received_at"]) for row in corrections),
    ]
    changes = [
        next(group) for _, group in groupby(versions, key=lambda version: version[0])
    ]
    periods = zip_longest(changes, (valid_from for _, valid_from in changes[1:]))
    assert values(
        history_df,
        "county_fips",
        "version_no",
        "positive_new_cases",
        "valid_from",
        "valid_to",
    ) == [
        ("busy", version_no, *change, valid_to)
        for version_no, (change, valid_to) in enumerate(periods, start=1)
    ]


def test_late_arriving_older_update_is_ignored(spark):
    def make_update(update_id, fips, cases, received_day):
        return update(
            update_id,
            "2024-03-01",
            fips,
            cases,
            received_at=LOADED_AT.replace(day=received_day),
        )

    updates_df = make_updates_df(
        spark,
        make_update(5, "a", 30, 2),
        make_update(4, "a", 99, 3),
        make_update(6, "a", None, 4),
    )
    as_of_df = cases_as_known(
        make_raw_df(
            spark, make_report("2024-03-01", "a", 10), make_report("2024-03-01", "b", 1)
        ),
        updates_df,
    )
    assert values(
        as_of_df, "known_on", "counties_known", "new_cases", "still_to_come"
    ) == [
        (day("2024-04-02"), 2, 31, -30),
        (day("2024-04-03"), 2, 31, -30),
        (day("2024-04-04"), 2, 1, 0),
    ]


def test_negative_correction_is_subtracted_from_preceding_days(spark):
    reported = [-2, 7, 4, None, 3, -5, 6]
    adjusted = [0, 5, 2, 0, 0, 0, 6]
    raw_df = make_raw_df(
        spark,
        *(
            make_report(day("2024-02-27", n), cases=cases)
            for n, cases in enumerate(reported)
        )
    )
    assert [
        cases
        for _, cases in values(
            backdate_corrections(raw_df), "metric_date", "adjusted_cases"
        )
    ] == adjusted
