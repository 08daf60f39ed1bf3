"""Build canonical URLs, which identify requests in every queue, log and store."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    sort_array,
    split,
    transform,
)

API_ROOT = "/api/v1/"


def request_url(
    endpoint: Column | str = "endpoint", params: Column | str = "params"
) -> Column:
    """Return ``/api/v1/ENDPOINT?name=value&...``, unescaped and without incomplete parameters.

    Parameters are sorted by name and value, so the URL does not depend on their input order.
    """
    pairs = transform(
        _normalize_params(params), lambda p: concat_ws("=", p["name"], p["value"])
    )
    query = nullif(array_join(pairs, "&"), lit(""))
    return concat_ws("?", concat(lit(API_ROOT), endpoint), query)


def format_request_url(endpoint: str, params: Mapping[str, str]) -> str:
    """Build the same URL as ``request_url`` for a single request, in plain Python."""
    query = "&".join(f"{name}={value}" for name, value in sorted(params.items()))
    return f"{API_ROOT}{endpoint}?{query}" if query else f"{API_ROOT}{endpoint}"


def url_has_param(name: str, value: str, url: Column | str = "url") -> Column:
    """Check whether a URL has the given query parameter with exactly this value."""
    return array_contains(split(url, "[?&]"), f"{name}={value}")


def param_value(name: str, params: Column | str = "params") -> Column:
    """Return the value of a request parameter, or null if it is missing."""
    return get(F.filter(_normalize_params(params), lambda p: p["name"] == name), 0)[
        "value"
    ]


def _normalize_params(params: Column | str) -> Column:
    non_null_params = F.filter(
        params, lambda p: p["name"].isNotNull() & p["value"].isNotNull()
    )
    return sort_array(non_null_params)
