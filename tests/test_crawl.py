import io
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest

from dugout.errors import FailedRequestsError
from dugout.functions.urls import format_request_url
from dugout.ingest.crawl import fetch_requests, read_store, resume_crawl
from dugout.ingest.health import request_pacing_audit
from dugout.ingest.listings import fetch_dataset, fetch_listing
from dugout.ingest.planning import (
    describe_requests,
    plan_backfill_requests,
    plan_requests,
)
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.sources.client import HttpClient, http_get
from dugout.sources.datasets import DATASETS
from dugout.sources.service import RecordedService
from dugout.sources.tables import read_table
from tests.fake_service import BASE_URL, FakeService
from tests.support import make_request, make_response, collect_sorted_rows, make_sport

YEARS = range(2001, 2010)
URLS = [f"/api/v1/teams?season={year}" for year in YEARS]


@pytest.fixture
def queue_dir(data):
    years = [*YEARS, YEARS[0]]
    return data(
        api_requests=[
            make_request(n, "teams", season=year) for n, year in enumerate(years)
        ]
    )


@pytest.fixture
def service(tmp_path):
    return FakeService(tmp_path / "calls", dict.fromkeys(URLS, [{"id": 1}]))


def test_full_plan_matches_extraction_urls(spark):
    planned = collect_sorted_rows(describe_requests(plan_requests(spark)), "url")
    expected = [
        (format_request_url(dataset.endpoint, params),)
        for name, dataset in DATASETS.items()
        for params in FULL_SCOPE.requests(name)
    ]
    assert len(planned) == 225 and planned == sorted(expected)


def test_scoped_backfill_can_be_queued_and_fetched(spark, data, out):
    scope = Scope(
        [2000, 2001], [], [2000], team_fields=["teams", "id"], extra_sport_ids=[7]
    )
    data_dir = data(
        raw_sports=[make_sport(2), make_sport(2), make_sport(0), make_sport(-1)]
    )
    planned = collect_sorted_rows(
        plan_backfill_requests(spark, data_dir, out, scope=scope), "url"
    )
    assert [url.removeprefix("/api/v1/") for (url,) in planned] == [
        "leagues",
        "leagues?hydrate=schedule&seasons=2001,2000",
        "leagues?hydrate=schedule&seasons=2001,2000&sportId=2",
        "sports",
        "sports?sportId=7",
        "teams?fields=teams,id&season=2000",
        "teams?fields=teams,id&season=2000&sportId=2",
    ]
    empty_service = RecordedService(read_table(spark, data_dir, "api_responses"))
    assert (
        collect_sorted_rows(
            fetch_requests(spark, out, out, service=empty_service), "url"
        )
        == planned
    )


def test_scope_rejects_negative_sport_id():
    with pytest.raises(ValueError, match="negative"):
        Scope(sport_id=-1)


def test_rate_limit_slots_are_assigned_to_lanes_round_robin():
    client = HttpClient(BASE_URL, interval_seconds=0.75, grace_seconds=0.25, lanes=3)
    assert [client.next_slot(lane, now=99.5) for lane in range(3)] == [102, 100, 101]
    assert client.next_slot(1, now=100) == 103


def test_lane_waits_for_next_slot_after_missing_grace_period(monkeypatch):
    clock, delays = [99.5], [0.5, 0.125]

    def fake_sleep(seconds):
        clock[0] += seconds + delays.pop(0)

    fake_time = SimpleNamespace(time=lambda: clock[0], sleep=fake_sleep)
    monkeypatch.setattr("dugout.sources.client.time", fake_time)
    client = HttpClient(BASE_URL, interval_seconds=0.75, grace_seconds=0.25, lanes=3)
    assert client.wait_for_turn(1) == 103.125


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(BASE_URL, 1) == (429, "later")


def test_fetch_deduplicates_urls_and_respects_rate_limit(
    spark, queue_dir, service, out
):
    live_service = service.live(interval_seconds=0.25, wave_size=5)
    fetched_df = fetch_requests(
        spark, queue_dir, out, service=live_service, strict=True
    )
    assert collect_sorted_rows(fetched_df, "url", "outcome", "n_records") == [
        (url, "ok", 1) for url in URLS
    ]
    assert sorted(service.calls) == URLS
    audit_df = request_pacing_audit(spark, out, min_gap_ms=250)
    assert collect_sorted_rows(audit_df, "n_requests", "n_too_fast") == [(len(URLS), 0)]


def test_resumed_crawl_retries_only_failed_urls(spark, queue_dir, service, out):
    service.silent.add(URLS[0])
    del service.listings[URLS[1]]
    with pytest.raises(FailedRequestsError) as exc_info:
        fetch_requests(spark, queue_dir, out, service=service.live(), strict=True)
    assert exc_info.value.n_urls == 2
    failures_df = read_store(spark, out).filter("outcome <> 'ok'")
    assert collect_sorted_rows(failures_df, "url", "outcome") == [
        (URLS[0], "no_answer"),
        (URLS[1], "bad_status"),
    ]

    service.silent.clear()
    resumed_df = resume_crawl(
        read_table(spark, queue_dir, "api_requests"), service.live(), out
    )
    states = [state for _, state in collect_sorted_rows(resumed_df, "url", "state")]
    assert states == ["fetched", "pending"] + ["cached"] * 7
    assert sorted(service.calls[len(URLS) :]) == URLS[:2]


def test_interrupted_crawl_preserves_completed_batches(spark, queue_dir, service, out):
    class InterruptedService:
        def answer(self, requests):
            yield next(service.live(wave_size=3).answer(requests))
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        fetch_requests(spark, queue_dir, out, service=InterruptedService())
    assert 0 < len(service.calls) < len(URLS)
    for _ in range(2):
        fetch_requests(spark, queue_dir, out, service=service.live(), strict=True)
    assert sorted(service.calls) == URLS


def test_fetch_dataset_reuses_cached_responses(spark, service, out):
    for years in ([2001, 2002], [2002, 2003]):
        teams_df = fetch_dataset(
            spark, service.live(), out, "teams", Scope(team_years=years)
        )
        assert collect_sorted_rows(teams_df, "id", "venue_id") == [(1, None)] * 2
    assert sorted(service.calls) == URLS[:3]


def test_fetch_listing_infers_schema_for_any_endpoint(spark, service, out):
    service.listings = {
        "/api/v1/venues": [],
        "/api/v1/venues?town=Avon": [{"id": 1}],
        "/api/v1/venues?town=Port Élan": [{"id": 2, "site": {"roofed": True}}],
    }
    town_params = [{"town": "Avon"}, {"town": "Port Élan"}]
    venues_df = fetch_listing(spark, service.live(), out, "venues", town_params)
    assert collect_sorted_rows(venues_df, "id", "`site.roofed`") == [
        (1, None),
        (2, True),
    ]
    assert fetch_listing(spark, service.live(), out, "venues").count() == 0
    with pytest.raises(FailedRequestsError):
        fetch_listing(spark, service.live(), out, "umpires")


def test_response_log_replays_with_or_without_retries(spark, data):
    responses = [
        make_response(1, "sports", status=503),
        make_response(2, "sports"),
        make_response(3, "sports", [{}]),
    ]
    data_dir = data(api_requests=[make_request(1, "sports")], api_responses=responses)
    retrying_service = RecordedService(
        read_table(spark, data_dir, "api_responses"), with_retries=True
    )
    assert collect_sorted_rows(
        fetch_requests(spark, data_dir), "outcome", "n_records"
    ) == [("bad_status", None)]
    fetched_df = fetch_requests(spark, data_dir, service=retrying_service)
    assert collect_sorted_rows(fetched_df, "outcome", "n_records") == [("ok", 0)]
