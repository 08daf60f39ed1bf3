"""Detect rows with duplicate keys.

Only the key columns are aggregated, and the duplicate keys are staged. Spark then knows their size
and can broadcast them instead of shuffling full rows. A window function would need that shuffle
and would also sort a hot key in a single task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dugout.functions.sqltext import quote
from dugout.operators.joins import lookup_join
from dugout.sources.storage import stage


def flag_repeats(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a flag column per entry in ``keys``: true if the row's key is duplicated, else null.

    Nulls compare equal and every occurrence is flagged. All keys share one scan and aggregation.
    """
    if not keys:
        return df
    for (flag, key), duplicate_keys in zip(
        keys.items(), _find_duplicate_keys(df, keys.values())
    ):
        df = lookup_join(
            df, duplicate_keys.withColumn(flag, lit(True)), key, nulls_match=True
        )
    return df


def split_duplicates(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into unique-key and duplicate-key rows, so only the latter need deduplication."""
    [duplicate_keys] = _find_duplicate_keys(df, [key])
    return (
        lookup_join(df, duplicate_keys, key, "left_anti", nulls_match=True),
        lookup_join(df, duplicate_keys, key, "left_semi", nulls_match=True),
    )


def _find_duplicate_keys(
    df: DataFrame, keys: Iterable[Sequence[str]]
) -> list[DataFrame]:
    grouping_sets = [tuple(sorted(map(quote, key))) for key in keys]
    columns = sorted({column for key in grouping_sets for column in key})
    counts = df.groupingSets(sorted(set(grouping_sets)), *columns).agg(
        expr("count(*) AS _n_rows"), expr("grouping_id() AS _left_out")
    )
    duplicate_keys = stage(
        counts.filter("_n_rows > 1").drop("_n_rows"), "repeated-keys"
    )

    def select_duplicates(key: tuple[str, ...]) -> DataFrame:
        grouping_id = int(
            "".join("0" if column in key else "1" for column in columns), 2
        )
        return duplicate_keys.filter(f"_left_out = {grouping_id}").select(*key)

    return list(map(select_duplicates, grouping_sets))
