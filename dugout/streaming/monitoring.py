"""Streaming jobs that monitor a running crawl."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, unix_micros, window
from pyspark.sql.types import StructType

from dugout.functions.urls import request_url
from dugout.operators.joins import semi_join
from dugout.operators.shape import union_by_name
from dugout.operators.timelines import join_next_event
from dugout.sources.keyed_table import KeyedTable
from dugout.sources.storage import join_path, output_folder
from dugout.streaming import runner
from dugout.streaming.runner import CATCH_UP, StreamOptions

MAX_WAIT = timedelta(days=14)

_SERVED_SCHEMA = "request_id bigint, url string, response_id bigint, wait_ms bigint"


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain ``fetch_health``: requests, failures, volume and latency per dataset and hour.

    Hourly windows are aligned to UTC. A late response updates the window of its request time.
    """
    out_dir = output_folder(spark, out_dir, "fetch-health")
    attempts = runner.read_stream(spark, data_dir, "api_responses", options).selectExpr(
        "response_id",
        "requested_at",
        "dataset",
        "status",
        "elapsed_ms",
        "octet_length(body) AS size",
    )
    hourly_metrics = (
        runner.deduplicate_stream(attempts, "response_id", "requested_at")
        .groupBy("dataset", window("requested_at", "1 hour").alias("hour_start"))
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(NOT status <=> 200) AS n_failed"),
            expr("count_if(status = 429) AS n_throttled"),
            expr("coalesce(sum(size), 0) AS body_bytes"),
            expr("avg(elapsed_ms) AS mean_elapsed_ms"),
            expr("max(elapsed_ms) AS max_elapsed_ms"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )
    path = join_path(out_dir, "fetch_health")
    table = KeyedTable(spark, path, hourly_metrics.schema, ("dataset", "hour_start"))
    runner.run_stream(hourly_metrics, table.upsert, out_dir, options)
    return table.read()


def stream_request_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_wait: timedelta = MAX_WAIT,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain ``served``: each queued request's first HTTP 200 response within ``max_wait``.

    A stream-stream join would pair every request for a URL with every response to it. Instead,
    both streams are appended to ``events``, and each micro-batch looks up the next response for
    requests whose URLs appear in the batch, so either stream may run ahead of the other.
    """
    out_dir = output_folder(spark, out_dir, "request-completion")
    log_path = join_path(out_dir, "events")
    wait_micros = max_wait // timedelta(microseconds=1)
    served = KeyedTable(
        spark,
        join_path(out_dir, "served"),
        StructType.fromDDL(_SERVED_SCHEMA),
        ("request_id",),
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        micros = unix_micros(coalesce("queued_at", "requested_at"))
        new_events = runner.write_batch_folder(
            batch_df.withColumn("micros", micros), log_path, batch_id
        )
        min_micros, max_micros = new_events.selectExpr(
            "min(micros)", "max(micros)"
        ).first()
        if min_micros is None:
            return
        # Only events within max_wait of the new ones can match, so most of the log is skipped.
        in_range = col("micros").between(
            min_micros - wait_micros, max_micros + wait_micros
        )
        candidates = runner.read_batch_folders(
            spark, log_path, new_events.schema
        ).filter(in_range)
        served.upsert(
            _match_requests_to_responses(
                semi_join(candidates, new_events, "url"), wait_micros
            ),
            batch_id,
        )

    requests = runner.read_stream(spark, data_dir, "api_requests", options)
    responses = runner.read_stream(spark, data_dir, "api_responses", options)
    queued = requests.select(request_url().alias("url"), "request_id", "queued_at")
    successful = responses.filter("status = 200").select(
        "url", "response_id", "requested_at"
    )
    runner.run_stream(
        union_by_name([queued, successful]), match_batch, out_dir, options
    )
    return served.read()


def _match_requests_to_responses(events: DataFrame, wait_micros: int) -> DataFrame:
    requests = events.filter("request_id IS NOT NULL").select(
        "url", "request_id", "queued_at"
    )
    responses = events.filter("response_id IS NOT NULL").select(
        "url", "response_id", "requested_at"
    )
    return (
        join_next_event(
            requests.distinct(), responses, "url", "queued_at", "requested_at"
        )
        .withColumn("wait", expr("unix_micros(requested_at) - unix_micros(queued_at)"))
        .filter(col("wait") <= wait_micros)
        .selectExpr("request_id", "url", "response_id", "wait DIV 1000 AS wait_ms")
    )
