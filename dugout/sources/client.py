"""Paced HTTP requests: the part of a live crawl that runs inside a task."""

import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

RESPONSE_SCHEMA = pa.schema(
    [
        ("lane", pa.int32()),
        ("sent_micros", pa.int64()),
        ("elapsed_ms", pa.int32()),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)

# Ship this module's code with each task, so that workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Return the status and body of a GET request, whatever the status."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """Sends requests from ``lanes`` tasks, at most one per ``interval_seconds`` between them all.

    Time is cut into slots, which the lanes own in turn. A slot is ``grace_seconds`` in which its
    lane may send, then one interval of silence. The tasks therefore need no contact with each
    other, only clocks that agree. More lanes never raise the rate; they keep slow answers from
    lowering it.
    """

    base_url: str
    interval_seconds: float = 1.0
    lanes: int = 4
    grace_seconds: float = 0.02
    timeout_seconds: float = 30.0
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if self.interval_seconds <= 0 or self.grace_seconds <= 0:
            raise ValueError("the interval and the grace must be positive")
        if not 1 <= self.lanes <= 1000:
            raise ValueError("there may be 1 to 1000 lanes")

    def next_slot(self, lane: int, now: float) -> float:
        """Return the start of the lane's first slot after ``now``, in seconds since the epoch."""
        length = self.interval_seconds + self.grace_seconds
        following = math.floor(now / length) + 1
        return (following + (lane - following) % self.lanes) * length

    def wait_for_turn(self, lane: int) -> float:
        """Sleep until the lane may send, and return that time. A slot overslept is given up."""
        while True:
            start = self.next_slot(lane, time.time())
            time.sleep(max(start - time.time(), 0))
            now = time.time()
            if start <= now <= start + self.grace_seconds:
                return now

    def fetch_lane(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send one partition's urls, and return each row with the ``ANSWER_SCHEMA`` columns."""
        lane = TaskContext.get().partitionId()
        for batch in batches:
            schema = pa.unify_schemas([batch.schema, RESPONSE_SCHEMA])
            for request in batch.to_pylist():
                answer = self._fetch(request["url"], lane)
                yield pa.RecordBatch.from_pylist([request | answer], schema)

    def _fetch(self, url: str, lane: int) -> dict:
        sent = self.wait_for_turn(lane)
        attempt = {"lane": lane, "sent_micros": int(sent * 1_000_000)}
        address = self.base_url.rstrip("/") + urllib.parse.quote(url, safe="/?&=,")
        try:
            status, body = self.transport(address, self.timeout_seconds)
        except (OSError, HTTPException):
            # Failing the task would resend its whole lane; log an attempt without a status.
            return attempt
        elapsed_ms = int((time.time() - sent) * 1000)
        return attempt | {"elapsed_ms": elapsed_ms, "status": status, "body": body}
