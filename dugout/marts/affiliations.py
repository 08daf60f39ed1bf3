"""Club affiliation marts: farm systems, parent hierarchies and franchise lineages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
)

from dugout.operators.graphs import connected_components, resolve_parent_chains
from dugout.operators.joins import lookup_join, semi_join
from dugout.plans.snapshots import read_team_snapshots
from dugout.sources.storage import stage


def farm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affiliates, sports and newly gained affiliates per parent club and season."""
    teams = read_team_snapshots(spark, data_dir)
    affiliates = teams.filter("parent_org_id <> team_id")
    key_cols = ["parent_org_id", "season"]

    affiliation_window = Window.partitionBy("parent_org_id", "team_id").orderBy(
        "season"
    )
    was_affiliate = lag("season").over(affiliation_window).eqNullSafe(col("season") - 1)
    affiliate_counts = (
        affiliates.select(*key_cols, "team_id")
        .distinct()
        .withColumn("is_gained", ~was_affiliate)
        .groupBy(*key_cols)
        .agg(count("*").alias("n_affiliates"), count_if("is_gained").alias("n_gained"))
    )
    sport_counts = affiliates.groupBy(*key_cols).agg(
        count_distinct("sport_id").alias("n_sports")
    )
    parent_names = (
        semi_join(teams, affiliates, {"team_id": "parent_org_id", "season": "season"})
        .groupBy(col("team_id").alias("parent_org_id"), "season")
        .agg(F.min("name").alias("parent_name"))
    )
    return (
        affiliate_counts.join(sport_counts, key_cols)
        .join(parent_names, key_cols, "left")
        .select(*key_cols, "parent_name", "n_affiliates", "n_sports", "n_gained")
    )


def affiliation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team's root organisation per season by traversing the parent hierarchy.

    ``outcome`` is ``root``, ``dangling`` (a parent has no row that season) or ``ring`` (a cycle).
    If a team has several parents in one season, the lowest id is used.
    """
    parent_edges = (
        read_team_snapshots(spark, data_dir)
        .groupBy("season", col("team_id").alias("node"))
        .agg(F.min("parent_org_id").alias("parent"))
    )
    return resolve_parent_chains(parent_edges, within=["season"]).selectExpr(
        "node AS team_id",
        "season",
        "outcome",
        "end AS root_id",
        "CAST(depth AS INT) AS depth",
    )


def franchise_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams and their successors into franchises, identified by their lowest team id.

    A team succeeds another if it starts the year after that one ends, at the same venue and
    location.
    """
    teams = read_team_snapshots(spark, data_dir)
    lifespan_aggs = [F.min("season").alias("born"), F.max("season").alias("ended")]
    lifespans = stage(teams.groupBy("team_id").agg(*lifespan_aggs), "team-lives")
    components = connected_components(_build_succession_edges(teams, lifespans))
    members = lookup_join(lifespans, components, {"team_id": "node"}).withColumn(
        "franchise_id", coalesce("component", "team_id")
    )
    franchises = members.groupBy("franchise_id").agg(
        count("*").alias("n_teams"),
        F.min("born").alias("first_season"),
        F.max("ended").alias("last_season"),
    )
    return lookup_join(
        members.select("team_id", "franchise_id"), franchises, "franchise_id"
    )


def _build_succession_edges(teams: DataFrame, lifespans: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the full succession graph.

    Every team that ends at a venue precedes every team that starts there the next year. Linking
    them all to their lowest team id takes one edge per team instead of one per pair.
    """
    succession_keys = ["venue_id", "location_name", "year"]
    located_teams = teams.filter("venue_id IS NOT NULL AND location_name IS NOT NULL")
    arrival = "IF(season = born, season, NULL)"
    departure = "IF(season = ended, season + 1, NULL)"
    events = (
        lookup_join(located_teams, lifespans, "team_id")
        .selectExpr(
            "*", f"stack(2, true, {arrival}, false, {departure}) AS (arrives, year)"
        )
        .filter("year IS NOT NULL")
        .select("team_id", "arrives", *succession_keys)
        .distinct()
    )
    successions = (
        events.groupBy(*succession_keys)
        .agg(
            F.min("team_id").alias("b"),
            expr("any(arrives) AND any(NOT arrives) AS has_both"),
        )
        .filter("has_both")
    )
    return lookup_join(events, successions, succession_keys, "inner").selectExpr(
        "team_id AS a", "b"
    )
