"""Fetch a single API listing as a DataFrame, without writing to the raw tables.

Responses are cached in ``store_dir``, so repeated calls send no requests. A failed request raises
``FailedRequestsError``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from dugout.ingest.crawl import crawl_plan, read_successful_pages
from dugout.ingest.discovery import build_wide_tables
from dugout.ingest.planning import plan_listing, plan_requests
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.sources.datasets import DATASETS
from dugout.sources.leaves import flatten_records
from dugout.sources.responses import parse_json_records, raise_on_unanswered
from dugout.sources.service import Service
from dugout.sources.storage import stage


def fetch_dataset(
    spark: SparkSession,
    service: Service,
    store_dir: str,
    dataset: str,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Fetch one of the five datasets, with the schema of its raw table."""
    responses = fetch_all(plan_requests(spark, scope, [dataset]), service, store_dir)
    return parse_json_records(responses, DATASETS[dataset])


def fetch_listing(
    spark: SparkSession,
    service: Service,
    store_dir: str,
    endpoint: str,
    params: Iterable[Mapping[str, object]] = ({},),
) -> DataFrame:
    """Fetch any endpoint once per parameter set, inferring a column for every field found."""
    responses = fetch_all(plan_listing(spark, endpoint, params), service, store_dir)
    tagged_responses = responses.selectExpr(
        "endpoint AS dataset", "response_id", "endpoint", "body"
    )
    records = stage(
        flatten_records(tagged_responses, ["dataset", "response_id"]), "listing"
    )
    return build_wide_tables(records).get(
        endpoint, records.select("response_id", "record_no")
    )


def fetch_all(plan: DataFrame, service: Service, store_dir: str) -> DataFrame:
    """Ensure a successful response is cached for every planned request and return the responses."""
    outcomes = crawl_plan(plan, service, store_dir)
    raise_on_unanswered(outcomes.filter("outcome <> 'ok'"))
    return read_successful_pages(outcomes, store_dir)
