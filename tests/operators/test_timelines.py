"""Test the timeline operators against brute-force Python reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from dugout.operators.timelines import (
    count_overlaps,
    count_per_day,
    join_next_event,
    collapse_consecutive_years,
)
from tests.support import collect_sorted_rows

SPANS_SCHEMA = "n int, key int, first_day date, last_day date"


@pytest.fixture(scope="module")
def spans():
    """Return intervals from one day to decades long, most with bounds near multiples of 4096 days."""
    rng = random.Random(0)

    def random_date():
        return date(1970, 1, 1) + timedelta(
            4096 * rng.randint(-2, 2) + rng.randint(-3, 3)
        )

    isolated_interval = (99, 0, date(2100, 1, 1), date(2100, 1, 1))
    return [
        (n, rng.randint(0, 2), *sorted([random_date(), random_date()]))
        for n in range(60)
    ] + [isolated_interval]


def test_collapse_years_splits_on_gap_or_change_and_treats_nulls_as_equal(spark):
    records = [
        (1, 2000, None),
        (1, 2001, None),
        (1, 2002, "a"),
        (1, 2004, "a"),
        (2, 2005, "a"),
    ]
    df = spark.createDataFrame(records, "id int, season int, name string")
    assert collect_sorted_rows(
        collapse_consecutive_years(df, ["id"], ["name"]),
        "id",
        "first_season",
        "last_season",
    ) == [
        (1, 2000, 2001),
        (1, 2002, 2002),
        (1, 2004, 2004),
        (2, 2005, 2005),
    ]


def test_count_per_day_counts_active_intervals(spark, spans):
    expected = Counter(
        first + timedelta(n)
        for _, _, first, last in spans
        for n in range((last - first).days + 1)
    )
    empty_intervals = [
        (0, 0, date(2200, 1, 2), date(2200, 1, 1)),
        (0, 0, date(2200, 1, 1), None),
    ]
    df = spark.createDataFrame(spans + empty_intervals, SPANS_SCHEMA)
    counts_df = count_per_day(df, {"n_open": ("first_day", "last_day")}, day="day")
    assert dict(collect_sorted_rows(counts_df)) == expected


def test_count_overlaps_uses_inclusive_bounds_and_excludes_self(spark, spans):
    expected = [
        (
            n,
            sum(
                key == k and start <= last and first <= end
                for _, k, start, end in spans
            )
            - 1,
        )
        for n, key, first, last in spans
    ]
    counts_df = count_overlaps(
        spark.createDataFrame(spans, SPANS_SCHEMA), "key", "first_day", "last_day"
    )
    assert collect_sorted_rows(counts_df, "n", "n_overlaps") == expected


def test_join_next_event_matches_first_event_at_or_after_timestamp(spark):
    rng = random.Random(1)

    def make_timestamped_rows(n_rows):
        offsets = [
            rng.choice([0, 59, 60, 61, rng.randrange(900)]) for _ in range(n_rows)
        ]
        timestamps = [
            datetime(2026, 6, 1) + timedelta(seconds=offset) for offset in offsets
        ]
        return [(row_id, rng.randint(0, 3), ts) for row_id, ts in enumerate(timestamps)]

    requests = make_timestamped_rows(80)
    events = make_timestamped_rows(40)
    expected = [
        (
            n,
            min(
                ((t, e) for e, k, t in events if k == key and t >= requested_at),
                default=(0, None),
            )[1],
        )
        for n, key, requested_at in requests
    ]
    joined_df = join_next_event(
        spark.createDataFrame(requests, "n int, key int, asked timestamp"),
        spark.createDataFrame(events, "event int, key int, happened timestamp"),
        "key",
        "asked",
        "happened",
    )
    assert collect_sorted_rows(joined_df, "n", "event") == expected
