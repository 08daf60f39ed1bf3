"""The pipeline split into nine steps that can be run, inspected and rerun individually.

Each step publishes to ``OUT_DIR/STEP`` and depends on upstream steps only through their published
output. Unlike the full pipeline, the steps use no placeholder league, so a team without a league
fails validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from dugout.curation.publish import count_rows, curated_path, publish
from dugout.errors import DataError
from dugout.operators.contracts import FAILED_RULES, FAILS, as_checked
from dugout.operators.shape import union_by_name
from dugout.plans.builds import (
    TABLES,
    DEFAULT_REPAIRS,
    LeagueRepairOptions,
    build_team_seasons,
    build_checked_table,
)
from dugout.plans.keys import check_league_keys, check_sport_keys
from dugout.session import run_concurrently
from dugout.sources.storage import is_complete, join_path, output_folder
from dugout.sources.tables import read_table

SPORT_FILTER = "sport_filter"
LEAGUE_KEYS = "league_keys"

STEPS = (
    "sports",
    "leagues",
    "seasons",
    SPORT_FILTER,
    "divisions",
    "division_seasons",
    "teams",
    "team_seasons",
    LEAGUE_KEYS,
)

# For the two multi-table steps, maps each input table to the upstream step that publishes it.
_INPUTS = {
    SPORT_FILTER: {"sports": "sports", "seasons": "seasons"},
    LEAGUE_KEYS: {
        "leagues": "leagues",
        "divisions": "divisions",
        "seasons": SPORT_FILTER,
        "team_seasons": "team_seasons",
    },
}

_COUNTS = {"n_rows": "true", "n_failed": FAILS}


def etl_table_by_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
    strict: bool = False,
) -> DataFrame:
    """Run all nine steps, reporting failure counts and the step where a strict run would stop.

    Strict mode runs the steps sequentially and raises ``ContractViolationError`` at that step.
    """
    out_dir = output_folder(spark, out_dir, "etl-steps")

    def run(step: str) -> DataFrame:
        tables = run_step(
            spark, data_dir, out_dir, step, repairs=repairs, strict=strict
        )
        return union_by_name(df.select(FAILED_RULES) for df in tables.values())

    completed = {} if strict else run_concurrently(spark, run, TABLES)
    check_results = {
        step: completed[step] if step in completed else run(step) for step in STEPS
    }
    counts = count_rows(spark, check_results, "step_name", _COUNTS)

    step_no = array_position(lit(list(STEPS)), col("step_name")).cast("int")
    step_counts = counts.select(step_no.alias("step_no"), "*")
    first_failure = expr(
        f"min(step_no) FILTER (WHERE n_failed > 0 AND step_name <> '{SPORT_FILTER}')"
    )
    report = step_counts.agg(
        collect_list(struct("*")).alias("steps"), first_failure.alias("stop")
    )
    return report.select(inline(sort_array("steps")), "stop").select(
        *step_counts.columns, expr("step_no <=> stop AS stops_run")
    )


def etl_step(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    step: str,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
    strict: bool = False,
) -> DataFrame:
    """Run a single pipeline step and return row and failure counts for its tables."""
    tables = run_step(spark, data_dir, out_dir, step, repairs=repairs, strict=strict)
    return count_rows(spark, tables, "table_name", _COUNTS)


def run_step(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    step: str,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run one of ``STEPS`` and return its checked tables.

    Raises ``DataError`` if a required upstream step has no complete output in ``out_dir``. Strict
    mode raises ``ContractViolationError`` if a row fails, except in the sport filter step, which
    only filters rows.
    """
    if step not in STEPS:
        raise ValueError(f"there is no step {step!r}; the steps are {', '.join(STEPS)}")
    step_dir = join_path(out_dir, step)
    if step == SPORT_FILTER:
        matched_tables = check_sport_keys(_read_inputs(spark, out_dir, step))
        return publish(spark, matched_tables, step_dir, stage_first=False)
    if step == LEAGUE_KEYS:
        inputs = _read_inputs(spark, out_dir, step)
        return inputs | publish(
            spark, check_league_keys(inputs), step_dir, strict, stage_first=False
        )
    if step == "team_seasons":
        raw_teams = read_table(spark, data_dir, "raw_teams")
        checked_df = build_team_seasons(raw_teams, keep_unaffiliated=False)
    else:
        checked_df = build_checked_table(spark, data_dir, step, repairs)
    return publish(spark, {step: checked_df}, step_dir, strict)


def _read_inputs(spark: SparkSession, out_dir: str, step: str) -> dict[str, DataFrame]:
    def read_input(table: str) -> DataFrame:
        upstream_step = _INPUTS[step][table]
        path = curated_path(join_path(out_dir, upstream_step), table)
        if not is_complete(spark, path):
            raise DataError(
                f"step {step} needs step {upstream_step}, which has not been run"
            )
        return as_checked(spark.read.parquet(path))

    return run_concurrently(spark, read_input, _INPUTS[step])
