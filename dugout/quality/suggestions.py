"""Suggested repairs, with supporting evidence, that the pipeline does not apply automatically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, expr, regexp_replace, trim

from dugout.functions.aggregates import weighted_mode
from dugout.operators.joins import lookup_join
from dugout.operators.modes import count_values_by_key
from dugout.operators.repair import fill_defaults
from dugout.operators.shape import union_by_name
from dugout.sources.tables import read_table, read_tables

# Tables that reference both a league and a sport, mapped to their league ID column.
SPORT_EVIDENCE_KEYS = {
    "raw_seasons": "id",
    "raw_divisions": "league_id",
    "raw_teams": "league_id",
}

# Matches runs of whitespace (including Unicode separators) and double quotes.
_PADDING_PATTERN = r'[\s\p{Z}"]+'


def suggest_league_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each league's listed sport, which is often null, with its inferred sport.

    The inferred sport is the mode across the league's seasons, divisions and teams. ``verdict``
    is ``no_evidence``, ``suggested`` (no sport is listed), ``confirmed`` or ``contradicted``.
    """
    raw_tables = read_tables(spark, data_dir, ["raw_leagues", *SPORT_EVIDENCE_KEYS])
    league_sports_df = union_by_name(
        raw_tables[table].selectExpr(f"{league_column} AS league_id", "sport_id")
        for table, league_column in SPORT_EVIDENCE_KEYS.items()
    )
    inferred_df = (
        count_values_by_key(
            league_sports_df.filter("sport_id IS NOT NULL"), "league_id", "sport_id"
        )
        .groupBy("league_id")
        .agg(
            weighted_mode("sport_id", "n_votes").alias("played_sport_id"),
            F.max("n_votes").alias("n_votes"),
            F.sum("n_votes").alias("n_total"),
        )
    )
    listed_df = (
        raw_tables["raw_leagues"]
        .filter("id IS NOT NULL")
        .groupBy(col("id").alias("league_id"))
        .agg(F.min("sport_id").alias("listed_sport_id"))
    )
    verdict_sql = """CASE
        WHEN played_sport_id IS NULL THEN 'no_evidence'
        WHEN listed_sport_id IS NULL THEN 'suggested'
        WHEN listed_sport_id = played_sport_id THEN 'confirmed'
        ELSE 'contradicted'
    END"""
    joined_df = fill_defaults(
        listed_df.join(inferred_df, "league_id", "left"), {"n_votes": 0, "n_total": 0}
    )
    return joined_df.withColumn("verdict", expr(verdict_sql))


def suggest_location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a team's location, which split the counts used to pick its mode.

    Spellings match if they differ only in case, accents, Unicode form, whitespace or double
    quotes. The ``suggested`` spelling is chosen by preferring no padding, then the highest
    frequency, then mixed case. One row is returned for each of the other variants.
    """
    teams_df = read_table(spark, data_dir, "raw_teams").filter(
        "location_name IS NOT NULL"
    )
    spellings_df = (
        count_values_by_key(teams_df, "id", "location_name")
        .withColumn(
            "bare", trim(regexp_replace("location_name", _PADDING_PATTERN, " "))
        )
        .withColumn("place", collate("bare", "UNICODE_CI_AI"))
    )
    sort_keys_sql = "location_name <> bare, -n_votes, bare IN (upper(bare), lower(bare)), location_name"
    best_spelling = expr(
        f"min_by(struct(location_name, n_votes), struct({sort_keys_sql})) AS best"
    )
    canonical_df = spellings_df.groupBy("id", "place").agg(
        best_spelling, count("*").alias("n_spellings")
    )
    return (
        lookup_join(
            spellings_df,
            canonical_df.filter("n_spellings > 1"),
            ["id", "place"],
            "inner",
        )
        .filter("location_name <> best.location_name")
        .selectExpr(
            "id AS team_id",
            "location_name",
            "n_votes AS n_rows",
            "best.location_name AS suggested",
            "best.n_votes AS n_suggested",
        )
    )
