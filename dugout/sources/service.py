"""DataFrame interface to the REST API, mapping requests to responses.

``LiveService`` sends HTTP requests, ``RecordedService`` replays a log of earlier attempts, and
``PagedService`` replays paginated responses. A crawl can use them interchangeably.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dugout.operators.joins import lookup_join
from dugout.sources.client import RESPONSE_SCHEMA, HttpClient
from dugout.sources.responses import judge_responses
from dugout.sources.storage import stage
from dugout.sources.tables import SCHEMAS

RESPONSE_COLUMNS = list(SCHEMAS["api_responses"])


class Service(Protocol):
    def answer(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of ``api_responses`` rows. The caller must write each batch exactly once.

        ``requests_df`` has one row per ``url``, with its ``dataset``, ``endpoint``, ``season``,
        ``sport_id`` and ``field_list``. A paginated response has one row per page, all with the
        same ``run_id`` and with the page count in an additional ``n_pages`` column.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays the first logged response for each URL, usable or not, without network access.

    ``with_retries`` also considers logged retries and prefers the first usable response, if any.
    """

    log: DataFrame
    with_retries: bool = False

    def answer(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        # Stage the URLs so that Spark has size statistics and can filter the log without a shuffle.
        urls_df = stage(requests_df.select("url"), "pending-urls")
        log_df = lookup_join(self.log, urls_df, "url", "left_semi")
        sort_key = col("response_id")
        if self.with_retries:
            log_df = judge_responses(log_df)
            sort_key = expr("struct(fault IS NOT NULL, response_id)")
        response_struct = struct(
            *(column for column in RESPONSE_COLUMNS if column != "url")
        )
        first_responses_df = log_df.groupBy("url").agg(
            min_by(response_struct, sort_key).alias("response")
        )
        yield first_responses_df.select("url", "response.*").select(*RESPONSE_COLUMNS)


@dataclass(frozen=True)
class PagedService:
    """Replays all recorded pages for each URL without network access.

    ``pages`` has the columns ``response_id``, ``url``, ``status`` and ``body``.
    """

    pages: DataFrame

    def answer(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        page_counts_df = self.pages.groupBy("url").agg(count("*").alias("n_pages"))
        matched_requests_df = stage(
            requests_df.join(page_counts_df, "url"), "pending-requests"
        )
        attempt_columns = {
            "run_id": lit(time.time_ns() // 1000),
            "requested_at": current_timestamp(),
            "elapsed_ms": lit(None).cast("int"),
        }
        pages_df = lookup_join(
            self.pages, matched_requests_df, "url", "inner"
        ).withColumns(attempt_columns)
        yield pages_df.select(*RESPONSE_COLUMNS, "n_pages")


@dataclass(frozen=True)
class LiveService:
    """Sends HTTP requests from the executors in batches of about ``wave_size``.

    A crawl writes each batch before fetching the next, so an interruption or executor failure
    resends at most one batch of requests.
    """

    client: HttpClient
    wave_size: int = 600

    def answer(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        run_id = time.time_ns() // 1000
        # Writing a batch changes which URLs are pending, so materialize the list up front.
        pending_df = stage(requests_df, "pending-requests")
        n_batches = math.ceil(pending_df.count() / self.wave_size)
        if not n_batches:
            return
        batched_df = pending_df.withColumn(
            "wave", pmod(xxhash64("url"), lit(n_batches))
        )
        staged_df = stage(
            batched_df.repartition("wave"), "request-waves", partition_by=["wave"]
        )
        for batch_id in range(n_batches):
            yield self._send(
                staged_df.where(col("wave") == batch_id).drop("wave"), run_id
            )

    def _send(self, requests_df: DataFrame, run_id: int) -> DataFrame:
        schema = StructType([*requests_df.schema, *from_arrow_schema(RESPONSE_SCHEMA)])
        partitioned_df = requests_df.repartition(self.client.lanes)
        return (
            partitioned_df.mapInArrow(self.client.fetch_lane, schema)
            .withColumns(
                {
                    # IDs are unique and increase over time because there are at most 1,000 partitions.
                    "response_id": expr("sent_micros * 1000 + lane"),
                    "run_id": lit(run_id),
                    "requested_at": timestamp_micros("sent_micros"),
                }
            )
            .select(*RESPONSE_COLUMNS)
        )
