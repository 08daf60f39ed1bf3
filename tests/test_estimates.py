"""Check the error bounds of approximate aggregations against exact results."""

import os
import re
from collections import Counter, defaultdict

import pytest

from dugout.definitions import definition
from dugout.quality import estimates
from tests.support import run_sql


@pytest.fixture(params=["large", "messy_dir", "empty_dir"])
def data_dir(request):
    if request.param == "large":
        return os.path.join(
            os.path.dirname(request.getfixturevalue("sample_dir")), "sf0.1"
        )
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    teams = run_sql("FROM raw_teams", data_dir).to_pydict()
    values_by_group = defaultdict(list)
    for column in estimates.KEY_COLUMNS:
        for season, value in zip(teams["season"], teams[column]):
            if re.fullmatch("[0-9]{4}", season or ""):
                for group in (season, "all"):
                    values_by_group[column, group] += [] if value is None else [value]

    result = estimates.approx_key_cardinality(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(values_by_group)
    for column, season, n_values, est_distinct in result:
        values = values_by_group[column, season]
        assert n_values == len(values)
        assert est_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    teams = run_sql("FROM raw_teams", data_dir)
    result = estimates.approx_heavy_keys(spark, data_dir).collect()
    for column in estimates.REFERENCE_COLUMNS:
        exact_counts = Counter(teams[column].drop_null().to_pylist())
        total = exact_counts.total()
        heavy_hitters = {
            row.key_value: row for row in result if row.column_name == column
        }
        assert {value for value, n in exact_counts.items() if n >= 0.01 * total} <= set(
            heavy_hitters
        )
        for value, row in heavy_hitters.items():
            assert row.n_values == total and exact_counts[value] >= 0.005 * total
            assert abs(row.est_rows - exact_counts[value]) <= 0.001 * total


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    lengths_by_sport = defaultdict(list)
    sql = f"""SELECT sport_id, regular_end - regular_start + 1 AS days
        FROM ({definition("typed_calendars")}) WHERE sport_id IS NOT NULL AND days > 0"""
    for row in run_sql(sql, data_dir).to_pylist():
        lengths_by_sport[row["sport_id"]].append(row["days"])

    result = sorted(estimates.approx_season_lengths(spark, data_dir).collect())
    expected_keys = [
        (sport, p) for sport in sorted(lengths_by_sport) for p in estimates.PERCENTILES
    ]
    assert [row[:2] for row in result] == expected_keys
    for sport_id, percentile, n_seasons, est_days in result:
        days = lengths_by_sport[sport_id]
        assert n_seasons == len(days) and est_days in days
        assert 100 * sum(d < est_days for d in days) <= (percentile + 1) * len(days)
        assert 100 * sum(d <= est_days for d in days) >= (percentile - 1) * len(days)
