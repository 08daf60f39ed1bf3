"""Strict string parsers, built as SQL expressions that return null for malformed input.

Spark's casts are lenient: they trim whitespace and accept ``2024`` or ``2024-3-1`` as dates.
These parsers validate the exact format first. Inputs and results are SQL expression strings.
"""

from dugout.functions.sqltext import literal


def contains_match(text: str, pattern: str) -> str:
    """Check whether a regular expression matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def is_digits(text: str) -> str:
    """Check whether the text is one or more ASCII digits, regardless of magnitude."""
    return _is_full_match(text, "[0-9]+")


def parse_integer(text: str, signed: bool = False) -> str:
    """Parse ASCII digits as a BIGINT, allowing a leading minus sign only if ``signed``."""
    return _cast_if_matches(text, "-?[0-9]+" if signed else "[0-9]+", "BIGINT")


def parse_year(text: str) -> str:
    """Parse a year of exactly four ASCII digits."""
    return _cast_if_matches(text, "[0-9]{4}", "INT")


def iso_date(text: str) -> str:
    """Parse a valid calendar date in the exact format ``yyyy-MM-dd``."""
    return _cast_if_matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(IF({_is_full_match(text, pattern)}, {text}, NULL) AS {data_type})"


def _is_full_match(text: str, pattern: str) -> str:
    # Unlike $, \z does not allow a trailing newline.
    return contains_match(text, rf"\A{pattern}\z")
