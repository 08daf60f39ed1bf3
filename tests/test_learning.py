import math
from datetime import date, timedelta
from statistics import mean, median, mode

import pytest

from dugout.learning.anomalies import learn_calendar_anomalies
from dugout.learning.game_counts import learn_missing_game_counts
from dugout.learning.sports import learn_missing_sports
from tests.messy import generate_messy_tables
from tests.support import make_calendar, collect_sorted_rows


def split_by_role(predictions_df):
    rows = predictions_df.collect()
    return [
        [row for row in rows if row.role == role]
        for role in ("train", "test", "missing")
    ]


def test_game_count_model_outperforms_median_baseline_on_held_out_years(
    spark, sample_dir
):
    train, test, missing = split_by_role(learn_missing_game_counts(spark, sample_dir))
    baseline = median(row.num_games for row in train)
    mae = mean(abs(row.predicted_games - row.num_games) for row in test)
    assert missing and mae <= 0.25 * mean(abs(baseline - row.num_games) for row in test)


def test_sport_classifier_outperforms_majority_baseline_on_held_out_years(
    spark, sample_dir
):
    train, test, missing = split_by_role(learn_missing_sports(spark, sample_dir))
    baseline = mode(row.sport_id for row in train)
    n_errors = sum(row.predicted_sport_id != row.sport_id for row in test)
    assert missing and n_errors <= 0.25 * sum(baseline != row.sport_id for row in test)


@pytest.mark.parametrize(
    ("job", "label"),
    [(learn_missing_game_counts, "num_games"), (learn_missing_sports, "sport_id")],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, data, job, label):
    seasons = generate_messy_tables(seed=1)["raw_seasons"]
    expected = collect_sorted_rows(
        job(spark, data(raw_seasons=seasons)).drop(label, "role")
    )
    relabeled = [
        row | {label: 555} if row["season"] in ("2020", "2025") else row
        for row in seasons
    ]
    assert (
        collect_sorted_rows(job(spark, data(raw_seasons=relabeled)).drop(label, "role"))
        == expected
    )


def test_every_messy_row_gets_valid_prediction(spark, messy_dir):
    game_predictions = learn_missing_game_counts(spark, messy_dir).collect()
    assert game_predictions and all(
        1 <= row.predicted_games < math.inf for row in game_predictions
    )
    train, test, missing = split_by_role(learn_missing_sports(spark, messy_dir))
    predicted_ids = [row.predicted_sport_id for row in train + test + missing]
    assert len(predicted_ids) == len(game_predictions) and set(predicted_ids) <= {
        row.sport_id for row in train
    }


@pytest.mark.parametrize(
    ("job", "from_one_row"),
    [(learn_missing_game_counts, 162), (learn_missing_sports, 1)],
)
def test_predicts_from_one_training_row_and_returns_null_with_none(
    spark, data, job, from_one_row
):
    held_out = make_calendar(1, 2020, sport_id=9)
    assert job(spark, data(raw_seasons=[held_out])).first()[-1] is None
    predictions_df = job(spark, data(raw_seasons=[held_out, make_calendar(2, 2021)]))
    assert [row[-1] for row in predictions_df.collect()] == pytest.approx(
        [from_one_row] * 2, rel=0.01
    )


def test_sport_classifier_supports_three_hundred_classes(spark, data):
    seasons = [
        make_calendar(n, year, sport_id=n, num_games=10 + n % 20, num_teams=2 + n // 20)
        for n in range(300)
        for year in (2020, 2021, 2022)
    ]
    predictions_df = learn_missing_sports(spark, data(raw_seasons=seasons)).filter(
        "role = 'test'"
    )
    assert collect_sorted_rows(predictions_df, "sport_id", "predicted_sport_id") == [
        (n, n) for n in range(300)
    ]


def test_injected_anomalies_rank_first_and_are_scored_per_sport(spark, data):
    def make_season(league_id, sport_id, n_days, n_games):
        end_date = str(date(2024, 3, 27) + timedelta(n_days))
        overrides = {"num_games": n_games, "regular_season_end_date": end_date}
        return make_calendar(league_id, sport_id=sport_id, **overrides)

    seasons = [make_season(n, 1, 170 + n % 10, 150 + n % 7) for n in range(40)]
    seasons += [make_season(n, 2, 40 + n % 5, 20 + n % 3) for n in range(40)]
    anomalies = [make_season(91, 1, 42, 36), make_season(92, 2, 42, 150)]
    invalid_season = make_season(93, 1, 42, -1)
    ranked_df = learn_calendar_anomalies(
        spark, data(raw_seasons=[*seasons, *anomalies, invalid_season])
    )
    first, second, third, *rest = ranked_df.collect()
    assert [row.rank for row in rest] == list(range(4, 83))
    assert (first.league_id, first.trait) == (92, "games_per_day")
    assert (second.league_id, second.trait, second.value) == (91, "regular_days", 42)
    assert third.score < 3 < second.score


def test_small_sample_sport_baseline_shrinks_smoothly_toward_global_baseline(
    spark, data
):
    seasons = [make_calendar(n, num_teams=4) for n in range(600)]
    for sample_size in (2, 19, 20):
        seasons += [
            make_calendar(n, sport_id=sample_size, num_teams=50)
            for n in range(sample_size)
        ]
    ranked_df = learn_calendar_anomalies(spark, data(raw_seasons=seasons))
    scores = dict(collect_sorted_rows(ranked_df, "sport_id", "score"))
    assert ranked_df.count() == len(seasons)
    assert scores[2] > 3 > scores[19] > scores[20] > 0.9 * scores[19]


def test_anomaly_detection_handles_small_and_empty_inputs(spark, messy_dir, empty_dir):
    assert learn_calendar_anomalies(spark, empty_dir).count() == 0
    scores = [row.score for row in learn_calendar_anomalies(spark, messy_dir).collect()]
    assert scores and scores == sorted(scores, reverse=True)
