"""Team marts at three grains: denormalized team seasons, one row per team, and aggregate totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, min_by

from dugout.operators.joins import lookup_join, semi_join
from dugout.plans.builds import DEFAULT_REPAIRS, LeagueRepairOptions, stage_valid_rows
from dugout.plans.snapshots import read_team_snapshots
from dugout.sources.storage import join_path, output_folder, write_table

# Maps each curated dimension table to its join key and the columns it adds to a team season.
_DIMENSION_LOOKUPS = {
    "sports": (["sport_id"], ["sport_name"]),
    "leagues": (["league_id"], ["league_name", "league_abbr"]),
    "divisions": (["division_id", "league_id"], ["division_name"]),
    "seasons": (
        ["league_id", "season", "sport_id"],
        ["n_games", "regular_start", "regular_end"],
    ),
}


def team_season_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    """Publish the valid team seasons with their sport, league, division, calendar and parent club.

    Lookups are left joins against valid rows only, so no team season is dropped or duplicated.
    """
    path = join_path(
        output_folder(spark, out_dir, "team-season-wide"), "team_season_wide"
    )
    team_cols = ["team_id", "season", "league_id", "team_name", "location_name"]
    required_cols = {
        table: [*key, *cols] for table, (key, cols) in _DIMENSION_LOOKUPS.items()
    }
    required_cols["team_seasons"] = [
        *team_cols,
        "sport_id",
        "division_id",
        "parent_org_id",
    ]
    valid_tables = stage_valid_rows(spark, data_dir, required_cols, repairs)

    teams = valid_tables["team_seasons"]
    parents = (
        semi_join(teams, teams, {"team_id": "parent_org_id", "season": "season"})
        .groupBy("team_id", "season")
        .agg(min_by("team_name", "league_id").alias("parent_name"))
    )
    wide = lookup_join(teams, parents, {"parent_org_id": "team_id", "season": "season"})
    for table, (key, _) in _DIMENSION_LOOKUPS.items():
        wide = lookup_join(wide, valid_tables[table], key)
    dimension_cols = [
        column for _, cols in _DIMENSION_LOOKUPS.values() for column in cols
    ]
    return write_table(wide.select(*team_cols, *dimension_cols, "parent_name"), path)


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team with its season range and latest name, location and league.

    Each attribute comes from the latest season where it is non-null; ties use the lowest value.
    """
    teams = read_team_snapshots(spark, data_dir)
    latest_value_aggs = [
        expr(
            f"min_by({column}, IF({column} IS NULL, NULL, struct(-season, {column}))) AS {name}"
        )
        for name, column in (
            ("team_name", "name"),
            ("location_name", "location_name"),
            ("league_id", "league_id"),
        )
    ]
    # Team attributes rarely change, so pre-aggregating leaves few rows for the distinct counts.
    team_versions = teams.groupBy("team_id", "name", "location_name", "league_id").agg(
        F.max("season").alias("season")
    )
    attributes = team_versions.groupBy("team_id").agg(
        count_distinct("name").alias("n_names"),
        count_distinct("league_id").alias("n_leagues"),
        *latest_value_aggs,
    )
    season_ranges = teams.groupBy("team_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        count_distinct("season").alias("n_seasons"),
    )
    return season_ranges.join(attributes, "team_id")


def sport_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct teams, leagues and venues exactly, by sport and decade, with all subtotals."""
    # The ID each measure counts. Team seasons are encoded as team, decade and a 10-bit year mask.
    measure_ids = {
        "n_team_seasons": "team_id",
        "n_teams": "team_id",
        "n_leagues": "league_id",
        "n_venues": "venue_id",
        "n_unaffiliated": "IF(league_id IS NULL, team_id, NULL)",
    }
    team_versions = (
        read_team_snapshots(spark, data_dir)
        .filter("sport_id IS NOT NULL")
        .withColumn("decade", expr("season - season % 10"))
        .groupBy("sport_id", "decade", "team_id", "league_id", "venue_id")
        .agg(expr("bit_or(shiftleft(1, season % 10)) AS years"))
    )
    id_cols = [
        expr(f"{id_expr} AS {measure}") for measure, id_expr in measure_ids.items()
    ]
    counts_by_id = (
        team_versions.unpivot(["sport_id", "decade", "years"], id_cols, "measure", "id")
        .filter("id IS NOT NULL")
        .withColumn("era", expr("IF(measure = 'n_team_seasons', decade, 0)"))
        .withColumn("bits", expr("IF(measure = 'n_team_seasons', years, 1)"))
        .withColumn("sport_id", expr("explode(array(sport_id, NULL))"))
        .withColumn("decade", expr("explode(array(decade, NULL))"))
        .groupBy("sport_id", "decade", "measure", "id", "era")
        .agg(expr("bit_count(bit_or(bits)) AS n"))
    )
    totals = counts_by_id.groupBy("sport_id", "decade").agg(
        *(
            expr(f"sum(IF(measure = '{measure}', n, 0)) AS {measure}")
            for measure in measure_ids
        )
    )
    grain_expr = """CASE
        WHEN sport_id IS NULL AND decade IS NULL THEN 'all'
        WHEN sport_id IS NULL THEN 'decade'
        WHEN decade IS NULL THEN 'sport'
        ELSE 'sport_decade'
    END"""
    return totals.selectExpr(f"{grain_expr} AS grain", "*")
