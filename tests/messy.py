"""Generate small random tables with nulls, ties, duplicates, orphaned keys and malformed text.

All data, including the corrupted response bodies, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from dugout.functions.urls import format_request_url
from dugout.ingest.scope import Scope
from tests import support
from tests.support import INPUT_SCHEMAS, START

YEARS = range(2017, 2027)
TOWNS = ["Avon", "avon", "Brill", "", "Élan", "E\u0301lan", "～", "\U0001f600", None]

EDGE_CASE_NUMBERS = [
    None,
    None,
    -1,
    0,
    1,
    10,
    99,
    2**31,
    2**32 - 1,
    2**32,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_SEASONS = [
    *(
        None,
        "",
        " 2020",
        "2020\n",
        "2020.1",
        "+2020",
        "-0",
        "02020",
        "0999",
        "２０２０",
        "2026",
    ),
    *("4294967295", "4294967296", "9" * 30),
]
EDGE_CASE_DATES = [
    *(
        None,
        None,
        None,
        "",
        "TBD",
        "2021",
        "2021-3-1",
        "2021-02-30",
        "2021-04-01\n",
        " 2021-04-01",
    ),
    *(
        "2021-04-01T00:00:00Z",
        "2020-02-29",
        "1500-01-01",
        "2050-06-15",
        "2021-07-19",
        "2021-11-02",
    ),
]
EDGE_CASE_LINKS = [
    *(None, "", "/api/v1", "/api/v10/teams/1", "/API/v1/teams/1", "/api/v1/teams/1"),
    *("x/api/v1.1/teams/2?y", "/api/v/x/api/v2/leagues/10/", "/api/v1/sports/1/extra"),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "ééé",
    "L10",
    "Copa CONCEBE",
    "League 10(100)",
    "a | b",
    "it's \\",
]


def generate_messy_tables(seed):
    rng = random.Random(seed)
    listings = _generate_listings(rng)
    responses = _generate_responses(rng, _generate_listings(rng))
    return {f"raw_{dataset}": records for dataset, records in listings.items()} | {
        "team_refreshes": _generate_refreshes(rng, listings["teams"]),
        "api_requests": _generate_requests(rng, responses),
        "api_responses": responses,
        **_generate_order_tables(rng),
        "backfill_responses": _generate_pages(rng, listings),
    }


def _generate_listings(rng):
    league_ids = range(10, 26)
    clean_listings = {
        "sports": [support.make_sport(sport_id) for sport_id in range(1, 13)],
        "leagues": [_generate_league(rng, league_id) for league_id in league_ids],
        "seasons": [
            _generate_calendar(rng, league_id, year)
            for league_id in [*league_ids, 99]
            for year in _sample_years(rng)
        ],
        "divisions": [
            support.division(
                division_id,
                year,
                league_id=10 + division_id % 17,
                name=rng.choice([f"East {division_id}", f"West {division_id}", None]),
            )
            for division_id in range(100, 134)
            for year in _sample_years(rng)
        ],
        "teams": [
            row
            for team_id in range(1, 120)
            for row in _generate_team_history(rng, team_id)
        ],
    }
    return {
        name: _corrupt_records(rng, f"raw_{name}", records)
        for name, records in clean_listings.items()
    }


def _sample_years(rng):
    first_year = rng.choice(YEARS)
    last_year = min(first_year + rng.choice([0, 1, 2, 9]), YEARS[-1])
    return [year for year in range(first_year, last_year + 1) if rng.random() < 0.9]


def _generate_league(rng, league_id):
    abbreviation = rng.choice([f"L{league_id}"] * 3 + ["NL"])
    season = str(rng.choice(YEARS))
    return support.make_league(league_id, abbreviation=abbreviation, season=season)


def _generate_calendar(rng, league_id, year):
    overrides = rng.choice(
        [
            {},
            {"pre_season_end_date": None, "offseason_start_date": None},
            {"regular_season_end_date": f"{year}-11-15", "has_split_season": None},
            {"last_date_1st_half": f"{year}-07-25", "num_wildcard_teams": None},
            {"off_season_end_date": f"{year}-01-15"},
            {"regular_season_start_date": f"{year}-09-29"},
            {
                "regular_season_end_date": f"{year}-04-30",
                "offseason_start_date": f"{year}-05-01",
            },
            {"regular_season_end_date": f"{year + 1}-03-28"},
            {"num_games": None},
        ]
    )
    return support.make_calendar(
        league_id, year, sport_id=rng.choice([1, 2, 3, 4, 77]), **overrides
    )


def _generate_team_history(rng, team_id):
    state = {}
    for year in _sample_years(rng):
        if not state or rng.random() < 0.3:
            division_id = rng.randrange(100, 136)
            state = {
                "name": f"Team {team_id}{rng.choice('aAb')}",
                "league_id": rng.choice([10 + division_id % 17] * 4 + [10, None, -1]),
                "sport_id": rng.randint(1, 5),
                "division_id": rng.choice([division_id, None, None]),
                "venue_id": rng.choice([900, 900, 901, 1000 + team_id]),
                "spring_league_id": rng.choice([None, None, 10, 98]),
                "parent_org_id": rng.choice(
                    [None, None, team_id - 1, rng.randint(1, 12)]
                ),
            }
        for league_id in [state["league_id"]] + [11] * (rng.random() < 0.1):
            overrides = {
                "league_id": league_id,
                "location_name": rng.choice(TOWNS + ["Avon"] * 6),
            }
            yield support.team(team_id, year, **state | overrides)


def _corrupt_records(rng, table, records, rate=0.02):
    def corrupt_record(record):
        return {
            name: (
                rng.choice(_get_edge_case_values(name, dtype))
                if rng.random() < rate
                else record.get(name)
            )
            for name, dtype in INPUT_SCHEMAS[table].items()
        }

    corrupted = [corrupt_record(record) for record in records]
    corrupted += [
        corrupt_record(record)
        for record in rng.choices(corrupted, k=len(corrupted) // 12)
    ]
    rng.shuffle(corrupted)
    return corrupted


def _get_edge_case_values(column_name, dtype):
    if dtype != "string":
        return EDGE_CASE_NUMBERS if dtype == "bigint" else [None, True, False]
    if "date" in column_name:
        return EDGE_CASE_DATES
    return {"season": EDGE_CASE_SEASONS, "link": EDGE_CASE_LINKS}.get(
        column_name, EDGE_CASE_STRINGS
    )


def _generate_refreshes(rng, teams):
    team_pool = rng.sample(teams, 60) + [support.team(500 + n, 2027) for n in range(5)]
    records = _corrupt_records(
        rng, "raw_teams", rng.choices(team_pool, k=150), rate=0.06
    )
    refreshes = [
        support.make_refresh(n, rng.randrange(6), row) for n, row in enumerate(records)
    ]
    return _simulate_redelivery(rng, refreshes)


def _simulate_redelivery(rng, records):
    records = records + rng.choices(records, k=len(records) // 8)
    rng.shuffle(records)
    return records


def _generate_responses(rng, listings):
    requests = [
        ("sports", {}),
        ("sports", {"sportId": 15}),
        ("sports", {"season": 2020}),
    ]
    requests += [("leagues", {"slice": n}) for n in range(3)] + [("venues", {})]
    requests += [("seasons", {"hydrate": "schedule", "slice": n}) for n in range(4)]
    requests += [("seasons", {"hydrate": "schedule", "sportId": 1})]
    for year in (1870, 1871, 1962, 1963, *YEARS, 2027):
        requests += [("divisions", {"season": year}), ("teams", {"season": year})]
        filter_params = rng.choice(
            [{"sportId": 1}, {"sportId": 2}, {"fields": "teams,id"}]
        )
        requests.append(
            (rng.choice(["divisions", "teams"]), {"season": year} | filter_params)
        )
    attempts = [request for request in requests for _ in range(rng.randint(1, 4))]
    rng.shuffle(attempts)

    responses = []
    for response_id, (dataset, params) in enumerate(attempts):
        sampled_records = rng.sample(
            listings.get(dataset, listings["teams"]), rng.randint(0, 8)
        )
        records = [
            _generate_json_record(rng, dataset, record) for record in sampled_records
        ]
        offset = timedelta(
            days=rng.choice([0, 7, 14]),
            seconds=rng.choice([0, 1, 59, 60, 61, 3599, 3600, rng.randrange(200)]),
            microseconds=rng.choice([0, 0, 1, 999_999]),
        )
        overrides = {
            "run_id": rng.choice([1, 1, 1, 2, 100 + response_id]),
            "requested_at": START + offset,
            "elapsed_ms": rng.choice([None, 5, 70, 2**31 - 1]),
            "status": rng.choice([200] * 12 + [None, 206, 429, 500]),
            "body": _generate_body(rng, support.get_endpoint(dataset), records),
        }
        responses.append(
            support.make_response(response_id, dataset, params=params, **overrides)
        )
    return _simulate_redelivery(rng, responses)


def _generate_pages(rng, listings):
    pages = []
    for dataset, source_records in listings.items():
        endpoint = support.get_endpoint(dataset)
        for params in Scope(division_years=YEARS, team_years=YEARS).requests(dataset):
            for filter_params in ({}, {"sportId": "1"}, {"sportId": "2"}):
                for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
                    records = [
                        _generate_json_record(rng, dataset, r)
                        for r in rng.sample(source_records, 8)
                    ]
                    page = {
                        "url": format_request_url(endpoint, params | filter_params),
                        "status": rng.choice([200] * 30 + [None, 500]),
                        "body": _generate_body(rng, endpoint, records),
                    }
                    pages.append(page | {"response_id": len(pages)})
    return rng.sample(pages, len(pages))


def _generate_json_record(rng, dataset, record):
    json_record = support.to_json_record(
        "teams" if dataset == "venues" else dataset, record
    )
    schema_drift_cases = [
        {"id": rng.choice(["7", 1.5, True, None, 10**19])},
        {"season": 2020, "numGames": "TBD", "active": "yes"},
        {"league": rng.choice([None, 5, "x", [], {}, {"id": "10"}])},
        {
            "Name": "other case",
            "colors": ["red", {"a": 1}],
            "size": rng.choice([1, 2.5]),
        },
        {"a": {"b": {"c": {"d": {"e": {"f": False}, "g": {}}}}}},
    ]
    if rng.random() < 0.03:
        return rng.choice([None, 5, '{"id": 1}', [json_record], {}])
    return json_record | rng.choice(schema_drift_cases + [{}] * 20)


def _generate_body(rng, endpoint, records):
    valid_body = json.dumps(
        {"notice": "made up", endpoint: records},
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    invalid_bodies = [
        *(
            None,
            "",
            " ",
            valid_body[:-1],
            valid_body + "}",
            valid_body + "]",
            f"{valid_body},{valid_body}",
            "<html></html>",
        ),
        *("null", "5", json.dumps(records), json.dumps({endpoint: None})),
        json.dumps({endpoint.upper(): records}),
        json.dumps({endpoint: "[]", "inner": {endpoint: []}}),
    ]
    return rng.choice(invalid_bodies) if rng.random() < 0.2 else valid_body


def _generate_requests(rng, responses):
    requests = [support.make_request(0, "teams", season=1800)]
    for response in rng.choices(responses, k=120):
        pairs = [
            pair.split("=")
            for pair in response["url"].partition("?")[2].split("&")
            if pair
        ]
        params = [{"name": name, "value": value} for name, value in pairs]
        params += rng.choice([[], [], [None], [{"name": "x"}], [{"value": "y"}]])
        rng.shuffle(params)
        queued_at = rng.choice(
            [START, START + timedelta(seconds=60), response["requested_at"]]
        )
        overrides = {"params": params or rng.choice([None, []]), "queued_at": queued_at}
        requests.append(
            support.make_request(len(requests), response["dataset"]) | overrides
        )
    return requests


def _generate_order_tables(rng):
    amounts = [5.0] * 8 + [0.0, -0.0, -1.0, None, float("nan")]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([1] * 9 + [None]),
            "o_totalprice": rng.choice(amounts),
            "o_orderdate": rng.choice([datetime(2020, 1, 1)] * 9 + [None]),
        }
        for key in range(40)
    ]
    line_items = [
        {
            "l_orderkey": rng.randrange(45),
            "l_partkey": rng.choice([1] * 9 + [None]),
            "l_linenumber": rng.choice([1, 2, 3, 4, 5, 6, None]),
            "l_quantity": rng.choice(amounts),
        }
        for _ in range(100)
    ]
    return {"orders": orders, "lineitem": line_items}
