import pytest

from dugout.errors import ContractViolationError
from dugout.operators.integrity import (
    check_foreign_key,
    filter_collection,
    keys_with_sentinel,
    shared_keys,
    validate_foreign_keys,
)
from tests.support import collect_sorted_rows


def make_checked_df(spark, passing, failing=()):
    records = [(key, []) for key in passing] + [(key, ["own"]) for key in failing]
    return spark.createDataFrame(records, "key bigint, failed_rules array<string>")


def test_shared_keys_occur_in_every_table(spark):
    dfs = [
        make_checked_df(spark, keys)
        for keys in ([1, 1, 2, None], [1, 2, 2, None], [1, 3, None])
    ]
    assert collect_sorted_rows(shared_keys(dfs, "key")) == [(1,)]


def test_filter_collection_flags_keys_without_valid_row_in_every_table(spark):
    tables = {
        "a": make_checked_df(spark, [1, 2, 3]),
        "b": make_checked_df(spark, [1, 1, 4], failing=[2]),
    }
    filtered = filter_collection(tables, "key")
    assert collect_sorted_rows(filtered["a"]) == [
        (1, []),
        (2, ["shared_key"]),
        (3, ["shared_key"]),
    ]
    assert collect_sorted_rows(filtered["b"]) == [
        (1, []),
        (1, []),
        (2, ["own"]),
        (4, ["shared_key"]),
    ]


def test_null_foreign_key_is_orphan_unless_exempted(spark):
    df = make_checked_df(spark, [1, None])
    keys_df = make_checked_df(spark, [1, None])
    assert collect_sorted_rows(check_foreign_key(df, keys_df, "key", "orphan")) == [
        (1, []),
        (None, ["orphan"]),
    ]
    exempted_df = check_foreign_key(df, keys_df, "key", "orphan", unless="key IS NULL")
    assert collect_sorted_rows(exempted_df) == [(1, []), (None, [])]


def test_validate_foreign_keys_allows_sentinel_and_raises_on_unknown_key(spark):
    keys_df = keys_with_sentinel(make_checked_df(spark, [10]), "key", -1)
    validate_foreign_keys({"teams": make_checked_df(spark, [10, -1])}, keys_df, "key")
    with pytest.raises(ContractViolationError) as exc_info:
        validate_foreign_keys(
            {"teams": make_checked_df(spark, [10, -1, 99])}, keys_df, "key"
        )
    assert exc_info.value.counts == {("teams", "foreign_key:key"): 1}
