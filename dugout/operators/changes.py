"""Say how one version of a keyed table differs from another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.sqltext import literal, quote

_CHANGE = (
    "STRUCT<change: STRING, column_name: STRING, old_value: STRING, new_value: STRING>"
)


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key with ``change``, ``column_name``, ``old_value`` and ``new_value``.

    A key that only one version has gives one ``insert`` or ``delete``. A key in both gives an
    ``update`` for each column that differs, with its values as text; nulls are equal. The key must
    be unique and not null.
    """
    names = [quote(column) for column in key]
    values = {column: quote(column) for column in new.columns if column not in key}
    before, after = (
        version.selectExpr(
            *names, f"struct({', '.join(['true', *values.values()])}) AS {name}"
        )
        for name, version in (("_old", old), ("_new", new))
    )

    def change(*parts: str) -> str:
        return f"CAST(struct({', '.join([*parts, 'NULL', 'NULL', 'NULL'][:4])}) AS {_CHANGE})"

    updates = [
        f"IF(_old.{name} <=> _new.{name}, NULL,"
        f" {change(literal('update'), literal(column), f'_old.{name}', f'_new.{name}')})"
        for column, name in values.items()
    ]
    changes = f"""CASE
        WHEN _old IS NULL THEN array({change(literal("insert"))})
        WHEN _new IS NULL THEN array({change(literal("delete"))})
        ELSE array_compact(array({", ".join(updates)}))
    END"""
    differing = before.join(after, list(key), "full").filter("NOT _old <=> _new")
    return differing.selectExpr(*names, f"inline({changes})")
