"""Audit a crawl log for bad responses, conflicting responses and rate limit violations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from dugout.operators.joins import flag_match, lookup_join, semi_join
from dugout.session import cached
from dugout.sources.leaves import flatten_records
from dugout.sources.responses import judge_responses, get_usable_responses
from dugout.sources.storage import join_path, output_folder, stage, write_table
from dugout.sources.tables import read_table

_MICROS_PER_MINUTE = 60_000_000


def quarantine_bad_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every unusable response, with its body and failure reason, to ``bad_responses``.

    ``recovered`` is true if the same URL returned a usable response at any other time.
    """
    path = join_path(output_folder(spark, out_dir, "bad-responses"), "bad_responses")
    validated = judge_responses(read_table(spark, data_dir, "api_responses")).drop(
        "n_records"
    )
    # Both branches below need the validation result, but only the few bad responses need a body.
    validated = validated.withColumn("body", expr("IF(fault IS NULL, NULL, body)"))
    with cached(validated):
        bad_responses = validated.filter("fault IS NOT NULL").dropDuplicates(
            ["response_id"]
        )
        flagged = flag_match(
            bad_responses, validated.filter("fault IS NULL"), "url", "recovered"
        )
        quarantine = write_table(flagged.withColumnRenamed("fault", "reason"), path)
    return quarantine.select(
        "response_id", "dataset", "url", "status", "reason", "recovered"
    )


def conflicting_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later usable responses whose records differ from the first one for the same URL.

    Extraction keeps only the first response and the cache never expires, so these changes never
    reach the raw tables. ``n_added`` and ``n_removed`` count distinct records; a changed record
    counts once in each. Record order, field order, null fields and JSON formatting are ignored.
    """
    responses = read_table(spark, data_dir, "api_responses").filter("status = 200")
    url_flags = responses.groupBy("url").agg(
        expr("min(response_id) < max(response_id) AS has_several")
    )
    repeated = get_usable_responses(
        semi_join(responses, url_flags.filter("has_several"), "url")
    )
    repeated = stage(
        repeated.select("url", "response_id", "endpoint", "body"), "repeated-answers"
    )

    digest = expr("sha2(to_json(sort_array(map_entries(leaves))), 256) AS digest")
    flattened = flatten_records(repeated, ["response_id"]).filter("size(leaves) > 0")
    digests = flattened.select("response_id", digest).distinct()
    first_response_ids = repeated.groupBy("url").agg(
        F.min("response_id").alias("first_response_id")
    )
    response_pairs = lookup_join(
        repeated.select("url", "response_id"), first_response_ids, "url"
    )
    records = stage(
        response_pairs.join(digests, "response_id", "left"), "answer-records"
    )

    first_records = records.filter("response_id = first_response_id")
    first_record_counts = first_records.groupBy("url").agg(
        count("digest").alias("n_first")
    )
    return (
        records.filter("response_id > first_response_id")
        .transform(flag_match, first_records, ["digest", "url"], "is_kept")
        .groupBy("url", "first_response_id", "response_id")
        .agg(count("digest").alias("n_later"), count_if("is_kept").alias("n_kept"))
        .transform(lookup_join, first_record_counts, "url")
        .selectExpr("*", "n_later - n_kept AS n_added", "n_first - n_kept AS n_removed")
        .filter("n_added > 0 OR n_removed > 0")
        .drop("n_later", "n_first")
    )


def request_pacing_audit(
    spark: SparkSession, data_dir: str, *, min_gap_ms: int = 1000
) -> DataFrame:
    """Check, per crawl run, that consecutive requests were at least ``min_gap_ms`` apart.

    Gaps are computed within one-minute buckets and then between buckets, to avoid sorting all the
    requests of a long run in a single task.
    """
    requests = (
        read_table(spark, data_dir, "api_responses")
        .selectExpr(
            "response_id", "run_id", "unix_micros(requested_at) AS at", "status"
        )
        .distinct()
    )
    timestamp_stats = requests.groupBy("run_id", "at").agg(
        expr("count(*) AS n_requests"),
        expr("count_if(NOT status <=> 200) AS n_failed"),
        expr(f"IF({min_gap_ms:d} > 0, count(*) - 1, 0) AS n_too_fast"),
        expr("IF(count(*) > 1, 0L, NULL) AS min_gap"),
        expr("at AS first_at"),
        expr("at AS last_at"),
        expr(f"at DIV {_MICROS_PER_MINUTE} AS minute"),
    )
    minute_stats = _merge_spans(timestamp_stats, ["run_id", "minute"], min_gap_ms)
    return _merge_spans(minute_stats, ["run_id"], min_gap_ms).selectExpr(
        "run_id",
        "n_requests",
        "n_failed",
        "n_too_fast",
        "min_gap DIV 1000 AS min_gap_ms",
        "(last_at - first_at) DIV 1000 AS span_ms",
    )


def _merge_spans(spans: DataFrame, group_cols: list[str], min_gap_ms: int) -> DataFrame:
    """Aggregate the statistics of disjoint time spans, including the gaps between the spans."""
    previous_end = lag("last_at").over(
        Window.partitionBy(*group_cols).orderBy("first_at")
    )
    return (
        spans.withColumn("gap", col("first_at") - previous_end)
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_requests) AS n_requests"),
            expr("sum(n_failed) AS n_failed"),
            expr(
                f"sum(n_too_fast) + count_if(gap < {min_gap_ms * 1000:d}) AS n_too_fast"
            ),
            expr("min(least(min_gap, gap)) AS min_gap"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
        )
    )
