"""Registry of jobs that run on a data directory, keyed by name. Each takes ``(spark, data_dir)``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dugout.curation import (
    cascade,
    collection,
    fates,
    keys,
    live,
    pipeline,
    stepwise,
    tables,
)
from dugout.history import intervals, refreshes, seasons
from dugout.ingest import (
    backfill,
    crawl,
    discovery,
    extract,
    gaps,
    health,
    landing,
    planning,
)
from dugout.learning import anomalies, game_counts, sports
from dugout.marts import affiliations, calendars, leagues, teams, venues
from dugout.quality import estimates, raw, repairs, rules, suggestions
from dugout.streaming import monitoring, responses, team_records

_JOB_FUNCTIONS = (
    planning.plan_backfill_requests,
    gaps.plan_refetch_requests,
    crawl.fetch_requests,
    backfill.reconcile_sport_backfill,
    extract.extract_sports,
    extract.extract_leagues,
    extract.extract_seasons,
    extract.extract_divisions,
    extract.extract_teams,
    extract.extract_by_sport,
    landing.land_datasets,
    discovery.flatten_response_records,
    discovery.infer_response_schema,
    discovery.response_schema_drift,
    health.quarantine_bad_responses,
    health.conflicting_answers,
    health.request_pacing_audit,
    live.etl_live_run,
    live.etl_season_rollover,
    pipeline.etl_cold_run,
    pipeline.etl_warm_run,
    stepwise.etl_table_by_table,
    fates.trace_record_fates,
    tables.curate_sports,
    tables.curate_leagues,
    tables.repair_season_calendars,
    tables.curate_seasons,
    tables.curate_divisions,
    tables.curate_division_seasons,
    tables.curate_teams,
    tables.curate_team_seasons,
    keys.seasons_with_known_sport,
    keys.sport_season_rejects,
    keys.league_key_violations,
    cascade.cascade_orphan_removal,
    collection.validate_custom_collection,
    rules.validation_report,
    rules.quarantine_invalid_rows,
    rules.unique_value_collisions,
    raw.cast_failures,
    raw.duplicate_keys,
    raw.link_audit,
    raw.raw_column_profile,
    raw.team_reference_violations,
    raw.snapshot_conflicts,
    repairs.calendar_rule_breaches,
    repairs.season_repair_log,
    repairs.dropped_seasons,
    repairs.division_name_votes,
    repairs.team_home_locations,
    suggestions.suggest_league_sports,
    suggestions.suggest_location_spellings,
    estimates.approx_key_cardinality,
    estimates.approx_heavy_keys,
    estimates.approx_season_lengths,
    refreshes.refresh_change_feed,
    refreshes.upsert_team_refreshes,
    seasons.append_new_season,
    intervals.team_history_intervals,
    intervals.season_coverage_gaps,
    teams.team_season_wide,
    teams.team_directory,
    teams.sport_decade_totals,
    leagues.league_size_reconciliation,
    leagues.division_membership_check,
    leagues.league_turnover,
    calendars.daily_season_phases,
    venues.venue_directory,
    venues.venue_season_overlaps,
    affiliations.farm_systems,
    affiliations.affiliation_roots,
    affiliations.franchise_lineages,
    responses.stream_land_responses,
    team_records.stream_route_refreshes,
    team_records.stream_latest_teams,
    team_records.stream_location_modes,
    monitoring.stream_fetch_health,
    monitoring.stream_request_completion,
    game_counts.learn_missing_game_counts,
    sports.learn_missing_sports,
    anomalies.learn_calendar_anomalies,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _JOB_FUNCTIONS
}
