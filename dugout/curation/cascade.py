"""Enforce referential integrity across all seven curated tables with cascading deletes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dugout.curation.publish import count_rows, publish
from dugout.operators.contracts import FAILS, PASSES, as_checked, passing_rows
from dugout.operators.graphs import prune_orphan_nodes
from dugout.operators.integrity import check_foreign_key
from dugout.operators.joins import semi_join
from dugout.plans.builds import DEFAULT_REPAIRS, LeagueRepairOptions, stage_valid_rows
from dugout.plans.contracts import CONTRACTS, NO_LEAGUE
from dugout.sources.storage import output_folder, stage


def cascade_orphan_removal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    """Remove otherwise valid rows that violate a foreign key, until no orphans remain.

    Publishes the consistent tables and quarantines each removed row with a foreign key rule it
    failed. Returns one row of counts per table.
    """
    out_dir = output_folder(spark, out_dir, "cascade")
    columns = {name: contract.columns for name, contract in CONTRACTS.items()}
    valid_tables = stage_valid_rows(spark, data_dir, columns, repairs)
    published = publish(spark, mark_orphans(valid_tables), out_dir)
    count_conditions = {"n_start": "true", "n_removed": FAILS, "n_kept": PASSES}
    return count_rows(spark, published, "table_name", count_conditions)


def mark_orphans(valid_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the seven valid tables with orphaned rows flagged in ``failed_rules``.

    A single pass in this order reaches the fixed point. A sport or team is removed only when no
    remaining row depends on it, so the only recursive reference is from farm club to parent club.
    """
    tables = {name: as_checked(df) for name, df in valid_tables.items()}

    def check_fk(
        table: str, key: str, ref_table: str, rule: str, unless: str = "false"
    ) -> None:
        ref_df = passing_rows(tables[ref_table])
        tables[table] = check_foreign_key(tables[table], ref_df, key, rule, unless)

    check_fk("seasons", "league_id", "leagues", "unknown_league")
    check_fk("sports", "sport_id", "seasons", "no_season")
    tables["sports"] = stage(tables["sports"], "sports")
    check_fk("seasons", "sport_id", "sports", "unknown_sport")

    check_fk("divisions", "league_id", "leagues", "unknown_league")
    tables["divisions"] = stage(tables["divisions"], "divisions")
    check_fk("division_seasons", "division_id", "divisions", "unknown_division")

    check_fk("team_seasons", "team_id", "teams", "unknown_team")
    check_fk("team_seasons", "sport_id", "sports", "unknown_sport")
    check_fk(
        "team_seasons",
        "league_id",
        "leagues",
        "unknown_league",
        f"league_id = {NO_LEAGUE}",
    )
    check_fk(
        "team_seasons",
        "division_id",
        "divisions",
        "unknown_division",
        "division_id IS NULL",
    )
    tables["team_seasons"] = _check_parent_orgs(
        stage(tables["team_seasons"], "team_seasons")
    )
    check_fk("teams", "team_id", "team_seasons", "no_team_season")
    return tables


def _check_parent_orgs(team_seasons: DataFrame) -> DataFrame:
    edges = passing_rows(team_seasons).selectExpr(
        "season", "team_id AS node", "parent_org_id AS parent"
    )
    # A removal can only cascade through clubs that are themselves parents.
    parent_edges = semi_join(edges, edges, {"node": "parent", "season": "season"})
    return check_foreign_key(
        team_seasons,
        prune_orphan_nodes(parent_edges, within=["season"]),
        on={"parent_org_id": "node", "season": "season"},
        rule="unknown_parent",
        unless="parent_org_id IS NULL",
    )
