"""Plan the requests of a crawl.

If ``out_dir`` is set, the planning job also appends its requests to the ``api_requests`` queue in
that directory, ready to be fetched.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, xxhash64

from dugout.functions.sqltext import literal
from dugout.functions.urls import param_value, request_url
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.sources.datasets import DATASETS
from dugout.sources.tables import SCHEMAS, read_table, table_path

SPORT_SCOPED_DATASETS = ("seasons", "divisions", "teams")

# (dataset, endpoint, query parameters)
_Request = tuple[str, str, Mapping[str, object]]

_PARAMS_TYPE = SCHEMAS["api_requests"]["params"]


def plan_backfill_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """List every request of a full backfill, both across all sports and per sport.

    If the scope is restricted to one sport, only the requests for that sport are returned.
    """
    plan = plan_requests(spark, scope)
    if not scope.sport_id:
        raw_sports = read_table(spark, data_dir, "raw_sports")
        plan = plan.unionByName(plan_requests_by_sport(raw_sports, scope))
    if out_dir:
        enqueue(plan, out_dir)
    return describe_requests(plan).select("dataset", "url", "season", "sport_id")


def plan_requests(
    spark: SparkSession, scope: Scope = FULL_SCOPE, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Return the ``dataset``, ``endpoint`` and ``params`` of each request that a scope needs."""
    return spark.range(1, numPartitions=1).selectExpr(
        _request_rows_sql(_list_required_requests(scope, datasets))
    )


def plan_listing(
    spark: SparkSession, endpoint: str, params: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one request per parameter set, using the endpoint as the dataset name."""
    requests = [(endpoint, endpoint, query_params) for query_params in params]
    return spark.range(1, numPartitions=1).selectExpr(_request_rows_sql(requests))


def plan_requests_by_sport(
    raw_sports: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Repeat a scope's season, division and team requests for each positive sport id."""
    sport_ids = raw_sports.filter("id > 0").select("id").distinct()
    requests = sport_ids.selectExpr(
        "id", _request_rows_sql(_list_required_requests(scope, SPORT_SCOPED_DATASETS))
    )
    sport_param = "named_struct('name', 'sportId', 'value', CAST(id AS STRING))"
    return requests.selectExpr(
        "dataset", "endpoint", f"array_append(params, {sport_param}) AS params"
    )


def describe_requests(queue: DataFrame) -> DataFrame:
    """Add each request's ``url``, and the ``season``, ``sport_id`` and ``field_list`` it sends."""
    return queue.withColumns(
        {
            "url": request_url(),
            "season": param_value("season").try_cast("int"),
            "sport_id": param_value("sportId").try_cast("bigint"),
            "field_list": param_value("fields"),
        }
    )


def enqueue(plan: DataFrame, data_dir: str) -> None:
    """Append planned requests to the ``api_requests`` queue in ``data_dir``."""
    queued = plan.withColumn("queued_at", current_timestamp())
    queued_with_ids = queued.withColumn(
        "request_id", xxhash64("dataset", "params", "queued_at")
    )
    writer = queued_with_ids.select(*SCHEMAS["api_requests"]).write.mode("append")
    writer.parquet(table_path(data_dir, "api_requests"))


def _list_required_requests(scope: Scope, datasets: Iterable[str]) -> list[_Request]:
    return [
        (name, DATASETS[name].endpoint, p)
        for name in datasets
        for p in scope.requests(name)
    ]


def _request_rows_sql(requests: Iterable[_Request]) -> str:
    rows = [
        f"struct({literal(dataset)}, {literal(endpoint)}, {_params_array_sql(params)})"
        for dataset, endpoint, params in requests
    ]
    row_type = f"dataset: STRING, endpoint: STRING, params: {_PARAMS_TYPE}"
    return f"inline(CAST(array({', '.join(rows)}) AS ARRAY<STRUCT<{row_type}>>))"


def _params_array_sql(params: Mapping[str, object]) -> str:
    pairs = [
        f"struct({literal(name)}, {literal(str(value))})"
        for name, value in params.items()
    ]
    return f"CAST(array({', '.join(pairs)}) AS {_PARAMS_TYPE})"
