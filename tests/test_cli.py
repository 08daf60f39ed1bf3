import pytest

from dugout.cli import COMMANDS, main
from tests.support import (
    make_league,
    make_response,
    collect_sorted_rows,
    make_sport,
    team,
)


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)], ids=str)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: dugout" in capsys.readouterr().out


def test_flags_set_scope_and_save_result(spark, data, out):
    responses = [
        make_response(year, "teams", [{"id": year}], {"season": year})
        for year in (2000, 2001, 2002)
    ]
    args = ["extract_teams", data(api_responses=responses), "--team-years", "2001-2002"]
    assert main([*args, "--save", out], spark) == 0
    assert collect_sorted_rows(spark.read.parquet(out), "id") == [(2001,), (2002,)]


def test_invalid_option_value_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["extract_teams", "anywhere", "--sport-id", "-1"])
    assert exc_info.value.code == 2 and "negative" in capsys.readouterr().err


def test_numeric_flag_is_passed_to_job(spark, data, capsys):
    data_dir = data(raw_teams=[team(1, 1999), team(1, 2000)])
    assert main(["append_new_season", data_dir, "--season", "1999"], spark) == 0
    assert "1999" in capsys.readouterr().out


def test_strict_mode_reports_violation_and_returns_nonzero_exit_code(
    spark, data, capsys
):
    assert (
        main(
            ["curate_sports", data(raw_sports=[make_sport(1, name=None)]), "--strict"],
            spark,
        )
        == 1
    )
    assert "null:sport_name" in capsys.readouterr().err


def test_current_season_and_sort_order_flags_apply_to_leagues(spark, data, out):
    leagues = [
        make_league(1, abbreviation="AB"),
        make_league(2, abbreviation="AB", season="2027"),
    ]
    flags = [
        "--out",
        out,
        "--current-season",
        "2027",
        "--shared-sort-order",
        "League 2",
    ]
    assert main(["etl_warm_run", data(raw_leagues=leagues), *flags], spark) == 0
    curated_df = spark.read.parquet(f"{out}/curated/leagues")
    assert collect_sorted_rows(curated_df, "sort_order", "league_abbr") == [
        (10, "AB (2026)"),
        (21, "AB"),
    ]


@pytest.mark.parametrize("dataset, year", [("sports", 2000), ("leagues", 2001)])
def test_each_dataset_uses_its_own_query_params(spark, data, out, dataset, year):
    responses = [
        make_response(year, dataset, [{"id": year}], {"season": year})
        for year in (2000, 2001)
    ]
    flags = [
        "--sports-params",
        "season=2000",
        "--leagues-params",
        "season=2001",
        "--save",
        out,
    ]
    assert (
        main([f"extract_{dataset}", data(api_responses=responses), *flags], spark) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(out), "id") == [(year,)]


def test_live_run_requires_base_url_or_recorded_responses(capsys):
    with pytest.raises(SystemExit):
        main(["etl_live_run", "--out", "anywhere"])
    assert "data folder or --base-url" in capsys.readouterr().err
