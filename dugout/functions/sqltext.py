"""Helpers for building safely escaped Spark SQL fragments.

Wide projections, such as data contract rules, are built as SQL strings: a string reaches
the JVM in one call, whereas the equivalent ``Column`` tree takes one call per node.
"""

from collections.abc import Mapping


def quote(name: str) -> str:
    """Quote a column name as an identifier, so dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape text as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for an array of the names whose condition is true. Null counts as false."""
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    if not conditions:
        return empty_array
    exprs = [
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    # Most rows match no condition, so skip building the array for them.
    any_true = " OR ".join(f"({condition})" for condition in conditions.values())
    return f"IF({any_true}, array_compact(array({', '.join(exprs)})), {empty_array})"
