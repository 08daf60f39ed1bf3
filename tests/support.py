"""Helpers to write input tables and to compare results."""

import hashlib
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dugout.sources.datasets import DATASETS
from dugout.sources.tables import SCHEMAS

START = datetime(2026, 6, 1, tzinfo=UTC)

INPUT_SCHEMAS = SCHEMAS | {
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["api_requests"]["params"]: pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
}


def write_file(path, table_name, records):
    """Write dict records to one Parquet file using the table's schema; omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_SCHEMAS[table_name].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_data(data_dir, **tables):
    for table_name in INPUT_SCHEMAS:
        write_file(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted in ascending order with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches an Arrow table's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def _to_row_multiset(table):
    def normalize(value):
        if isinstance(value, float):
            return f"{value:.9g}"
        return tuple(value) if isinstance(value, list) else value

    columns = [map(normalize, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns))


@contextmanager
def settings(spark, overrides):
    """Temporarily override the shared Spark session's config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fingerprint_folder(folder):
    """Map every file under ``folder`` to its modification time and SHA-256 checksum."""
    return {
        str(path): (
            path.stat().st_mtime_ns,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_sport(sport_id, **changes):
    names = {
        "code": f"s{sport_id}",
        "name": f"Sport {sport_id}",
        "abbreviation": f"S{sport_id}",
    }
    return (
        _make_record("sports", sport_id)
        | names
        | {"sort_order": 10 * sport_id}
        | changes
    )


def make_league(league_id, **changes):
    names = {"name": f"League {league_id}", "abbreviation": f"L{league_id}"}
    attributes = {"season": "2026", "active": True, "sort_order": 10 * league_id}
    return _make_record("leagues", league_id) | names | attributes | changes


def make_calendar(league_id, year=2024, **changes):
    dates = {
        "pre_season_start_date": "01-01",
        "pre_season_end_date": "02-20",
        "season_start_date": "02-21",
        "regular_season_start_date": "03-28",
        "last_date_1st_half": "07-14",
        "first_date_2nd_half": "07-19",
        "regular_season_end_date": "09-29",
        "season_end_date": "10-30",
        "offseason_start_date": "11-02",
        "off_season_end_date": "12-31",
    }
    key = {"id": league_id, "season": str(year), "sport_id": 1}
    counts = {"num_games": 162, "num_teams": 4, "num_wildcard_teams": 1}
    flags = {"divisions_in_use": True, "has_split_season": True}
    return (
        key
        | counts
        | flags
        | {name: f"{year}-{month_day}" for name, month_day in dates.items()}
        | changes
    )


def division(division_id, year=2024, **changes):
    attributes = {
        "name": f"Division {division_id}",
        "season": str(year),
        "active": True,
    }
    return (
        _make_record("divisions", division_id)
        | attributes
        | {"league_id": 10, "sport_id": 1}
        | changes
    )


def team(team_id, year=2024, **changes):
    names = {"name": f"Team {team_id}", "team_code": "tm", "location_name": "Avon"}
    attributes = {"season": str(year), "league_id": 10, "sport_id": 1, "active": True}
    return _make_record("teams", team_id) | names | attributes | changes


def make_refresh(refresh_id, hour, record):
    return record | {
        "refresh_id": refresh_id,
        "fetched_at": START + timedelta(hours=hour),
    }


def make_request(request_id, dataset, **params):
    return {
        "request_id": request_id,
        "dataset": dataset,
        "endpoint": get_endpoint(dataset),
        "params": [
            {"name": name, "value": str(value)} for name, value in params.items()
        ],
        "queued_at": START,
    }


def make_response(response_id, dataset, records=(), params=None, **changes):
    """Build a 200 response with ``records``, requested ``response_id`` seconds after ``START``."""
    params, endpoint = params or {}, get_endpoint(dataset)
    query = "&".join(f"{name}={value}" for name, value in sorted(params.items()))
    return {
        "response_id": response_id,
        "run_id": 1,
        "dataset": dataset,
        "endpoint": endpoint,
        "url": f"/api/v1/{endpoint}" + (f"?{query}" if query else ""),
        "season": params.get("season"),
        "sport_id": params.get("sportId"),
        "field_list": params.get("fields"),
        "requested_at": START + timedelta(seconds=response_id),
        "elapsed_ms": 40,
        "status": 200,
        "body": json.dumps({endpoint: list(records)}),
    } | changes


def to_json_record(dataset, record):
    """Convert a flat raw row to the API's nested JSON structure, omitting null fields."""
    nested = {}
    for column in DATASETS[dataset].columns:
        if record.get(column.name) is not None:
            *parents, name = column.path.split(".")
            node = nested
            for parent in parents:
                node = node.setdefault(parent, {})
            node[name] = record[column.name]
    return nested


def get_endpoint(dataset):
    return DATASETS[dataset].endpoint if dataset in DATASETS else dataset


def _make_record(endpoint, record_id):
    return {"id": record_id, "link": f"/api/v1/{endpoint}/{record_id}"}
