"""Send queued requests and cache the responses, so successful requests are never repeated.

A crawl appends every attempt to the ``api_responses`` table in its store directory, partitioned by
outcome. The ``ok`` partition is the cache. If no responses are paginated, the directory is also
valid extraction input. A paginated response succeeds only if every page succeeded and was stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, min_by, octet_length, struct

from dugout.ingest.planning import describe_requests
from dugout.operators.joins import lookup_join
from dugout.sources.responses import judge_responses, raise_on_unanswered
from dugout.sources.service import RecordedService, Service
from dugout.sources.storage import output_folder, scan_or_empty, stage
from dugout.sources.tables import read_table, table_ddl, table_path

STORE_SCHEMA = (
    f"{table_ddl('api_responses')},"
    " n_pages bigint, body_bytes bigint, n_records bigint, outcome string"
)

# Identifies each attempt for a URL. All pages of a paginated response share a run_id.
_ATTEMPT_ID_SQL = "IF(n_pages IS NULL, response_id, run_id)"

_OUTCOME_SQL = """CASE
    WHEN fault IS NULL THEN 'ok'
    WHEN fault = 'no_status' THEN 'no_answer'
    WHEN fault = 'bad_status' THEN 'bad_status'
    ELSE 'bad_body'
END"""


def fetch_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: Service | None = None,
    strict: bool = False,
) -> DataFrame:
    """Send each distinct request in ``api_requests`` once, then validate and store the responses.

    If no ``service`` is given, ``api_responses`` in ``data_dir`` is replayed. Returns one row per
    URL. Strict mode raises unless every outcome is ``ok``, after storing the responses received.
    """
    store_dir = output_folder(spark, out_dir, "crawl")
    service = service or RecordedService(read_table(spark, data_dir, "api_responses"))
    requests_df = deduplicate_requests(read_table(spark, data_dir, "api_requests"))
    outcomes_df = crawl(requests_df, service, store_dir)
    if strict:
        raise_on_unanswered(outcomes_df.filter("outcome <> 'ok'"))
    return outcomes_df.select(
        "url",
        "request_id",
        "n_requests",
        "status",
        "body_bytes",
        "outcome",
        "n_records",
    )


def resume_crawl(queue_df: DataFrame, service: Service, store_dir: str) -> DataFrame:
    """Resume an interrupted crawl, and report where each URL's response came from.

    ``state`` is ``cached`` if a successful response was already stored, ``fetched`` if this run
    received one, and ``pending`` otherwise.
    """
    # Spark lists files when the DataFrame is created, so this remains a pre-crawl snapshot.
    cached_df = _read_successful_urls(queue_df.sparkSession, store_dir).withColumn(
        "was_cached", lit(True)
    )
    outcomes_df = crawl(deduplicate_requests(queue_df), service, store_dir).join(
        cached_df, "url", "left"
    )
    return outcomes_df.selectExpr(
        "url",
        "IF(was_cached, 'cached', IF(outcome = 'ok', 'fetched', 'pending')) AS state",
        "IF(outcome = 'ok', response_id, NULL) AS response_id",
        "n_records",
    )


def deduplicate_requests(queue_df: DataFrame) -> DataFrame:
    """Keep the first request per URL, with the number of requests for it in ``n_requests``."""
    request = struct(
        "request_id", "dataset", "endpoint", "season", "sport_id", "field_list"
    )
    return (
        describe_requests(queue_df)
        .groupBy("url")
        .agg(
            min_by(request, "request_id").alias("first"), count("*").alias("n_requests")
        )
        .select("url", "first.*", "n_requests")
    )


def crawl(requests_df: DataFrame, service: Service, store_dir: str) -> DataFrame:
    """Send the requests (one row per URL) that have no stored successful response, without retries.

    Returns every request with its result after the crawl: the ``answer_id``, ``response_id``,
    ``status``, ``body_bytes``, ``n_records`` and ``outcome`` of the first successful attempt, or
    of the latest attempt if none succeeded.
    """
    spark = requests_df.sparkSession
    pending_df = requests_df.join(
        _read_successful_urls(spark, store_dir), "url", "left_anti"
    )
    for batch_df in service.answer(pending_df):
        store_responses(batch_df, store_dir)

    attempts_df = _summarize_attempts(read_store(spark, store_dir))
    attempt = struct(*attempts_df.drop("url").columns)
    priority = expr("struct(outcome = 'ok', IF(outcome = 'ok', -answer_id, answer_id))")
    best_attempts_df = attempts_df.groupBy("url").agg(
        max_by(attempt, priority).alias("best")
    )
    outcomes_df = requests_df.join(
        best_attempts_df.select("url", "best.*"), "url", "left"
    )
    return outcomes_df.fillna({"outcome": "no_answer"})


def crawl_plan(plan_df: DataFrame, service: Service, store_dir: str) -> DataFrame:
    """Crawl each distinct URL in a plan, and return the ``crawl`` outcomes as a staged table."""
    requests_df = describe_requests(plan_df).drop("params").dropDuplicates(["url"])
    return stage(crawl(requests_df, service, store_dir), "outcomes")


def read_successful_pages(outcomes_df: DataFrame, store_dir: str) -> DataFrame:
    """Read the stored response pages for the successful attempts in a crawl's outcomes."""
    stored_df = read_store(outcomes_df.sparkSession, store_dir).filter("outcome = 'ok'")
    successful_df = outcomes_df.filter("outcome = 'ok'").select("url", "answer_id")
    pages_df = stored_df.withColumn("answer_id", expr(_ATTEMPT_ID_SQL))
    return lookup_join(pages_df, successful_df, successful_df.columns, "left_semi")


def store_responses(responses_df: DataFrame, store_dir: str) -> None:
    """Classify responses by outcome and append them to the store in a single pass."""
    classified_df = judge_responses(responses_df).withColumns(
        {
            "body_bytes": octet_length("body").cast("bigint"),
            "outcome": expr(_OUTCOME_SQL),
        }
    )
    writer = classified_df.drop("fault").write.mode("append").partitionBy("outcome")
    writer.parquet(table_path(store_dir, "api_responses"))


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all stored attempts, or return an empty DataFrame if the store does not exist yet."""
    return scan_or_empty(spark, table_path(store_dir, "api_responses"), STORE_SCHEMA)


def _read_successful_urls(spark: SparkSession, store_dir: str) -> DataFrame:
    attempts_df = _summarize_attempts(
        read_store(spark, store_dir).filter("outcome = 'ok'")
    )
    return attempts_df.filter("outcome = 'ok'").select("url").distinct()


def _summarize_attempts(pages_df: DataFrame) -> DataFrame:
    """Aggregate pages into one row per attempt.

    Any failed page fails the whole attempt. Otherwise, a missing page results in ``no_answer``.
    """
    all_stored = "count(*) >= coalesce(max(n_pages), 1)"
    # Multiple rows for an unpaginated response can only be duplicates, so do not sum them.
    total_sql = "IF(max(n_pages) IS NULL, max({0}), sum({0})) AS {0}".format
    return pages_df.groupBy("url", expr(f"{_ATTEMPT_ID_SQL} AS answer_id")).agg(
        F.min("response_id").alias("response_id"),
        expr("max_by(status, outcome <> 'ok') AS status"),
        expr(total_sql("body_bytes")),
        expr(total_sql("n_records")),
        expr(
            f"nvl(min(nullif(outcome, 'ok')), IF({all_stored}, 'ok', 'no_answer')) AS outcome"
        ),
    )
