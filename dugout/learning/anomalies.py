"""Detect anomalies among the seasons that pass every validation rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from dugout.functions.sqltext import literal
from dugout.operators.contracts import passing_rows
from dugout.operators.joins import lookup_join
from dugout.operators.ranks import with_rank
from dugout.plans.builds import build_seasons
from dugout.plans.contracts import SEASONS
from dugout.sources.storage import stage
from dugout.sources.tables import read_table

_N_DAYS = "(datediff(regular_end, regular_start) + 1)"

# Feature name -> (SQL expression, minimum standard deviation). The minimum prevents a one-day
# difference from getting an extreme score in a sport whose seasons have almost no variance.
FEATURES = {
    "start_day": ("(year(regular_start) - season) * 365 + dayofyear(regular_start)", 3),
    "regular_days": (_N_DAYS, 3),
    "games_per_day": (f"n_games / {_N_DAYS}", 0.03),
    "n_teams": ("n_teams", 4),
    "pre_season_start_day": (
        "(year(pre_start) - season) * 365 + dayofyear(pre_start)",
        30,
    ),
    "spring_days": ("datediff(spring_end, spring_start)", 5),
    "all_star_position": (f"datediff(all_star_game, regular_start) / {_N_DAYS}", 0.1),
    "post_season_days": ("datediff(season_end, regular_end)", 10),
    "playoff_days": ("datediff(post_end, post_start)", 5),
    "off_season_days": ("datediff(off_end, off_start)", 30),
}

# Smoothing strength: at this many seasons, a sport's deciles and the global ones weigh equally.
_PRIOR_SEASONS = 3

# Standard deviations from the median to the 10th or 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def learn_calendar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid seasons by how far they deviate from their sport's typical calendar.

    Each row includes its ``rank``, its anomaly ``score`` and its most anomalous feature.
    """
    seasons = passing_rows(build_seasons(read_table(spark, data_dir, "raw_seasons")))
    ranked = with_rank(score_calendars(seasons), [desc("score"), *SEASONS.primary_key])
    return ranked.select("rank", *ranked.columns[:-1]).orderBy("rank")


def score_calendars(seasons: DataFrame) -> DataFrame:
    """Score every typed calendar by its most anomalous feature.

    Reports the feature's name (``trait``), its ``value`` and the sport's median (``usual``).
    The score is a robust z-score: the distance from that median, in standard deviations estimated
    from the decile on the same side. Percentiles keep outliers from skewing the baseline. Each
    sport's percentiles are shrunk towards the global ones, more strongly if it has few seasons.
    """
    feature_exprs = [
        f"CAST({expr} AS DOUBLE) AS {name}" for name, (expr, _) in FEATURES.items()
    ]
    features = stage(
        seasons.selectExpr(*SEASONS.primary_key, *feature_exprs), "calendar-traits"
    )

    global_deciles = features.selectExpr(*map(_deciles, FEATURES)).first()
    sport_deciles = features.groupBy("sport_id").agg(
        *map(F.expr, map(_smoothed_deciles, FEATURES, global_deciles))
    )
    top_feature_expr = (
        f"greatest({', '.join(_feature_score(name) for name in FEATURES)}) AS oddest"
    )
    scored = lookup_join(features, sport_deciles, "sport_id").selectExpr(
        *SEASONS.primary_key, top_feature_expr
    )
    return scored.select(*SEASONS.primary_key, "oddest.*")


def _deciles(trait: str) -> str:
    return f"percentile_approx({trait}, array(0.1, 0.5, 0.9), 1000)"


def _smoothed_deciles(trait: str, overall: list[float] | None) -> str:
    """Build SQL that blends a sport's feature deciles with ``overall``, weighted by season count."""
    weight = f"count({trait}) / (count({trait}) + {_PRIOR_SEASONS})"
    smoothed = [
        f"{decile}D + {weight} * ({_deciles(trait)}[{index}] - {decile}D)"
        for index, decile in enumerate(overall or [0.0] * 3)
    ]
    return f"array({', '.join(smoothed)}) AS usual_{trait}"


def _feature_score(trait: str) -> str:
    p10, median, p90 = (f"usual_{trait}[{index}]" for index in range(3))
    decile_distance = f"IF({trait} < {median}, {median} - {p10}, {p90} - {median})"
    stddev = f"greatest({decile_distance} / {_P90_Z_SCORE}, {FEATURES[trait][1]})"
    return (
        f"named_struct('score', abs({trait} - {median}) / {stddev},"
        f" 'trait', {literal(trait)}, 'value', {trait}, 'usual', {median})"
    )
