"""Temporal operators over years, days and timestamps that avoid pairwise row comparisons.

Every window runs over rows pre-aggregated to one per point in time, so its size is bounded by the
time range regardless of key skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lead, struct, when

from dugout.functions.sqltext import literal
from dugout.operators.joins import lookup_join

_DAYS_PER_BLOCK = 4096
_MICROS_PER_MINUTE = 60_000_000


def collapse_consecutive_years(
    df: DataFrame, key_columns: Sequence[str], state_columns: Sequence[str] = ()
) -> DataFrame:
    """Collapse consecutive years with the same state into ``first_season`` and ``last_season``.

    ``df`` must have one row per key and ``season``. Comparison of ``state_columns`` is null-safe.
    """
    season_window = Window.partitionBy(*key_columns).orderBy("season")
    expected_previous = struct((col("season") - 1).alias("season"), *state_columns)
    is_continuation = (
        lag(struct("season", *state_columns))
        .over(season_window)
        .eqNullSafe(expected_previous)
    )
    return (
        df.withColumn("first_season", when(~is_continuation, col("season")))
        .withColumn("first_season", F.max("first_season").over(season_window))
        .groupBy(*key_columns, *state_columns, "first_season")
        .agg(F.max("season").alias("last_season"))
    )


def count_per_day(
    df: DataFrame, intervals: Mapping[str, tuple[str, str]], day: str
) -> DataFrame:
    """Count the active intervals on each day covered by at least one interval.

    ``intervals`` maps each count column to SQL for its start and end dates, both inclusive.
    Intervals with a null bound or an end before their start are ignored. Each interval is encoded
    as a +1 and a -1 delta rather than exploded into days. Running totals are partitioned by
    fixed-size blocks of days.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {start}, {end}" for name, (start, end) in intervals.items()
    )
    bounds_df = (
        df.selectExpr(f"stack({len(intervals)}, {stack_args}) AS (span, first, last)")
        .filter("first <= last")
        .selectExpr("span", "unix_date(first) AS up", "unix_date(last) + 1 AS down")
    )
    deltas_df = (
        bounds_df.selectExpr("span", "stack(2, up, 1, down, -1) AS (at, step)", "down")
        .groupBy("span", "at", expr(f"floor(down / {_DAYS_PER_BLOCK}) AS last_block"))
        .agg(F.sum("step").alias("step"))
    )
    # Repeat each +1 delta on the first day of every later block that its interval reaches.
    blocks_sql = (
        f"explode(sequence(floor(at / {_DAYS_PER_BLOCK}), last_block)) AS block"
    )
    block_deltas_df = (
        deltas_df.selectExpr("*", blocks_sql)
        .groupBy("block", expr(f"greatest(at, block * {_DAYS_PER_BLOCK}) AS at"))
        .agg(
            *(
                expr(f"sum(IF(span = {literal(name)}, step, 0)) AS {name}")
                for name in intervals
            )
        )
    )
    block_window = Window.partitionBy("block").orderBy("at")
    next_change = coalesce(
        lead("at").over(block_window), (col("block") + 1) * _DAYS_PER_BLOCK
    )
    running_totals = [F.sum(name).over(block_window).alias(name) for name in intervals]
    return (
        block_deltas_df.select("at", next_change.alias("until"), *running_totals)
        .filter(" OR ".join(f"{name} > 0" for name in intervals))
        .selectExpr("explode(sequence(at, until - 1)) AS at", *intervals)
        .selectExpr(f"date_from_unix_date(at) AS {day}", *intervals)
    )


def count_overlaps(
    intervals_df: DataFrame, key: str, start_column: str, end_column: str
) -> DataFrame:
    """Add ``n_overlaps``, the number of other intervals with the same key that overlap each row.

    Computed as the intervals started by its end date, minus those ended before its start date,
    excluding the row itself.
    """
    endpoints_df = (
        intervals_df.selectExpr(
            key,
            f"stack(2, {start_column}, false, {end_column}, true) AS (_day, is_end)",
        )
        .groupBy(key, "_day", "is_end")
        .count()
    )
    # Starts sort before ends on the same day, so intervals that share only an endpoint overlap.
    running_window = Window.partitionBy(key).orderBy("_day", "is_end")
    n_started = expr("sum(IF(is_end, 0, count))").over(running_window)
    n_ended = expr("sum(IF(is_end, count, 0))").over(running_window)
    totals_df = endpoints_df.withColumn(
        "total", when(col("is_end"), n_started).otherwise(n_ended)
    )
    ended_counts_df = totals_df.filter("NOT is_end").selectExpr(
        key, "_day", "total AS _ended"
    )
    started_counts_df = totals_df.filter("is_end").selectExpr(
        key, "_day", "total AS _started"
    )
    return (
        intervals_df.transform(
            lookup_join, ended_counts_df, {key: key, start_column: "_day"}
        )
        .transform(lookup_join, started_counts_df, {key: key, end_column: "_day"})
        .withColumn("n_overlaps", expr("_started - _ended - 1"))
        .drop("_started", "_ended")
    )


def join_next_event(
    df: DataFrame, events_df: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Forward as-of join each row to its key's first event at or after the row's timestamp.

    Unmatched rows get nulls. Ties between simultaneous events are broken by their other columns,
    ascending. The search runs within each minute, then across the first events of later minutes.
    """
    event_struct = struct(
        event_time, *(c for c in events_df.columns if c not in (key, event_time))
    )
    timeline_df = (
        events_df.select(
            key, col(event_time).alias("_at"), event_struct.alias("_event")
        )
        .unionByName(
            df.select(key, col(row_time).alias("_at")), allowMissingColumns=True
        )
        .filter(f"{key} IS NOT NULL AND _at IS NOT NULL")
        .groupBy(key, "_at")
        .agg(F.min("_event").alias("_event"))
        .withColumn("_minute", expr(f"unix_micros(_at) DIV {_MICROS_PER_MINUTE}"))
    )
    minute_window = Window.partitionBy(key, "_minute").orderBy(desc("_at"))
    key_window = Window.partitionBy(key).orderBy(desc("_minute"))
    later_minutes_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    same_minute_df = timeline_df.withColumn(
        "_event", F.min("_event").over(minute_window)
    )
    later_minutes_df = (
        timeline_df.groupBy(key, "_minute")
        .agg(F.min("_event").alias("_later"))
        .withColumn("_later", F.min("_later").over(later_minutes_window))
    )
    next_events_df = lookup_join(
        same_minute_df, later_minutes_df, [key, "_minute"], nulls_match=True
    ).select(key, "_at", coalesce("_event", "_later").alias("_event"))
    joined_df = lookup_join(df, next_events_df, {key: key, row_time: "_at"})
    return joined_df.select(*df.columns, "_event.*")
