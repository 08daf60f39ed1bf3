"""Standalone sport and league foreign key checks that report passing rows or violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dugout.curation.publish import publish
from dugout.errors import ContractViolationError
from dugout.operators.contracts import FAILED_RULES, fails_any, passing_rows
from dugout.operators.joins import flag_match, semi_join, anti_join
from dugout.operators.shape import union_labelled
from dugout.plans.builds import (
    DEFAULT_REPAIRS,
    LeagueRepairOptions,
    build_checked_tables,
    stage_valid_rows,
)
from dugout.plans.keys import (
    LEAGUE_CHILD_TABLES,
    LEAGUE_RULE,
    SPORT_RULES,
    get_known_league_ids,
    check_sport_keys,
)
from dugout.session import run_concurrently
from dugout.sources.storage import join_path, output_folder, write_table
from dugout.sources.tables import read_table


def seasons_with_known_sport(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the seasons that have a consistent calendar and belong to a valid sport.

    Publishes these seasons and the sports they reference, and quarantines all other rows.
    """
    out_dir = output_folder(spark, out_dir, "sport-seasons")
    return passing_rows(
        publish(spark, _load_sport_matched_tables(spark, data_dir), out_dir)["seasons"]
    )


def sport_season_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List valid seasons that reference an unknown sport, and valid sports with no seasons.

    The full rows are written to ``unmatched/sports`` and ``unmatched/seasons``.
    """
    out_dir = output_folder(spark, out_dir, "sport-rejects")
    matched_tables = _load_sport_matched_tables(spark, data_dir)

    def write_unmatched(table: str) -> DataFrame:
        unmatched_df = matched_tables[table].filter(fails_any(SPORT_RULES.values()))
        return write_table(unmatched_df, join_path(out_dir, "unmatched", table))

    rejects = union_labelled(
        run_concurrently(spark, write_unmatched, matched_tables), "table_name"
    )
    return rejects.selectExpr(
        "table_name", "sport_id", "league_id", "season", f"{FAILED_RULES}[0] AS reason"
    )


def league_key_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
    strict: bool = False,
) -> DataFrame:
    """List invalid or missing leagues referenced by valid divisions, seasons or team seasons.

    ``cause`` is ``invalid`` if the league is in ``raw_leagues`` but violates its contract, and
    ``absent`` otherwise. Strict mode raises ``ContractViolationError`` if any are found.
    """
    keys = dict.fromkeys(["leagues", *LEAGUE_CHILD_TABLES], ["league_id"])
    keys |= {"sports": ["sport_id"], "seasons": ["league_id", "sport_id"]}
    valid_tables = stage_valid_rows(spark, data_dir, keys, repairs)
    valid_tables["seasons"] = semi_join(
        valid_tables["seasons"], valid_tables["sports"], "sport_id"
    )

    references = union_labelled(
        {name: valid_tables[name] for name in LEAGUE_CHILD_TABLES}, "table_name"
    )
    counts = references.groupBy("table_name", "league_id").agg(
        count("*").alias("n_rows")
    )
    violations = anti_join(
        counts, get_known_league_ids(valid_tables["leagues"]), "league_id"
    )
    if strict:
        totals = violations.groupBy("table_name").sum("n_rows").collect()
        if totals:
            raise ContractViolationError(
                {(table, LEAGUE_RULE): n_rows for table, n_rows in totals}
            )

    raw_leagues = read_table(spark, data_dir, "raw_leagues")
    return flag_match(
        violations, raw_leagues, {"league_id": "id"}, "is_listed"
    ).selectExpr(
        "table_name",
        "league_id",
        "n_rows",
        "IF(is_listed, 'invalid', 'absent') AS cause",
    )


def _load_sport_matched_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return check_sport_keys(
        build_checked_tables(spark, data_dir, SPORT_RULES, staged=SPORT_RULES)
    )
