from collections import Counter

import pytest

from dugout.curation.fates import trace_record_fates
from dugout.definitions import definition
from tests.support import (
    to_json_record,
    make_calendar,
    division,
    make_league,
    make_response,
    collect_sorted_rows,
    run_sql,
    make_sport,
    team,
)


def test_lineage_reports_outcome_of_each_record(spark, data):
    records_by_dataset = {
        "sports": [make_sport(1), make_sport(2)],
        "leagues": [make_league(10)],
        "seasons": [
            make_calendar(10),
            make_calendar(11),
            make_calendar(12, num_games=None),
        ],
        "divisions": [division(100, league_id=99)],
        "teams": [team(1, active=None), team(1, 2023, active=None, name=None)],
    }
    responses = [
        make_response(
            n,
            name,
            [to_json_record(name, r) for r in records],
            {"season": 2024} if n > 2 else {},
        )
        for n, (name, records) in enumerate(records_by_dataset.items())
    ]
    outcomes_df = trace_record_fates(spark, data(api_responses=responses + responses))
    assert collect_sorted_rows(
        outcomes_df,
        "table_name",
        "response_id",
        "record_no",
        "id",
        "fate",
        "failed_rules",
    ) == [
        ("division_seasons", 3, 0, 100, "kept", []),
        ("divisions", 3, 0, 100, "orphaned", []),
        ("leagues", 1, 0, 10, "kept", []),
        ("seasons", 2, 0, 10, "kept", []),
        ("seasons", 2, 1, 11, "orphaned", []),
        ("seasons", 2, 2, 12, "dropped", []),
        ("sports", 0, 0, 1, "kept", []),
        ("sports", 0, 1, 2, "unmatched", []),
        ("team_seasons", 4, 0, 1, "kept", []),
        ("team_seasons", 4, 1, 1, "invalid", ["null:team_name"]),
        ("teams", 4, 0, 1, "invalid", ["null:is_active"]),
        ("teams", 4, 1, 1, "invalid", ["null:is_active"]),
    ]
    assert set(collect_sorted_rows(outcomes_df, "response_id", "url")) == {
        (r["response_id"], r["url"]) for r in responses
    }


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir", "empty_dir"])
def test_record_outcomes_reconcile_with_pipeline_row_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    outcomes = collect_sorted_rows(
        trace_record_fates(spark, data_dir), "table_name", "fate"
    )
    for expected in run_sql(definition("etl_cold_run"), data_dir).to_pylist():
        outcome_counts = Counter(
            outcome for table, outcome in outcomes if table == expected["table_name"]
        )
        assert (
            outcome_counts.total() == expected["n_landed"]
            and None not in outcome_counts
        )
        if expected["table_name"] not in ("divisions", "teams"):
            assert (
                outcome_counts.pop("dropped", 0)
                == expected["n_landed"] - expected["n_built"]
            )
            assert all(
                expected[f"n_{outcome}"] == n for outcome, n in outcome_counts.items()
            )
