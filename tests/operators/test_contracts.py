from datetime import date

import pytest

from dugout.errors import ContractViolationError, MissingColumnsError
from dugout.operators.contracts import (
    DATE,
    INT32,
    STRING,
    UINT32,
    Contract,
    Field,
    FieldType,
    check_table,
    passing_rows,
    quarantine_rows,
    validate_table,
)
from dugout.plans.contracts import LINK_PATTERN
from tests.support import collect_sorted_rows

PERIODS_CONTRACT = Contract(
    "periods",
    fields=(
        Field("id", UINT32),
        Field("start", DATE),
        Field("end", DATE, nullable=True),
    ),
    primary_key=("id",),
    row_rules={"in_order": "start <= `end`"},
)


def check_values(spark, field, values, stored_as="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"n int, `{field.name}` {stored_as}"
    )
    checked_df = check_table(df, Contract("values", (Field("n", UINT32), field)))
    return [row[1:] for row in collect_sorted_rows(checked_df)]


def make_periods_df(spark, *records):
    return spark.createDataFrame(
        list(records), "extra int, end string, start string, id int"
    )


def test_unsigned_integer_requires_ascii_digits_within_range(spark):
    # Synthetic values, each covering a different kind of invalid input.
    malformed = ["-1", "4294967296", "x", " 7", "7\n", "7.0", "+7", "٧", ""]
    results = check_values(
        spark, Field("v", UINT32), ["0", "007", "4294967295", *malformed]
    )
    assert results[:3] == [(0, []), (7, []), (4294967295, [])]
    assert results[3:] == [(None, ["type:v"])] * len(malformed)


def test_signed_integer_accepts_negatives_and_rejects_overflow(spark):
    results = check_values(
        spark, Field("v", INT32), ["-1", "-2147483649", "2147483648"]
    )
    assert results == [(-1, []), (None, ["type:v"]), (None, ["type:v"])]


def test_date_rejects_partial_and_invalid_values(spark):
    date_strings = ["1871-05-04", "2024", "2024-3-1", "2023-02-29"]
    results = check_values(spark, Field("v", DATE), date_strings)
    assert results == [(date(1871, 5, 4), [])] + [(None, ["type:v"])] * 3


def test_null_and_type_violations_are_reported_separately(spark):
    results = check_values(spark, Field("a.b", UINT32), [None, -1], stored_as="bigint")
    assert results == [(None, ["null:a.b"]), (None, ["type:a.b"])]


def test_length_is_counted_in_bytes(spark):
    results = check_values(
        spark, Field("v", STRING, max_bytes=3), ["abc", "abcd", "éé"]
    )
    assert [rules for _, rules in results] == [[], ["length:v"], ["length:v"]]


def test_pattern_match_is_unanchored(spark):
    links = ["/api/v1/x/1", "junk/api/v1.1/x?y", None, "/api/v1", "/api/v10/x"]
    results = check_values(
        spark, Field("v", STRING, nullable=True, pattern=LINK_PATTERN), links
    )
    assert [rules for _, rules in results] == [[], [], [], ["pattern:v"], ["pattern:v"]]


def test_unique_constraint_flags_all_duplicates_including_nulls(spark):
    field = Field("v", STRING, nullable=True, unique=True)
    results = check_values(spark, field, ["A", "a", "a", None, None])
    assert [rules for _, rules in results] == [[]] + [["unique:v"]] * 4


def test_row_rule_passes_when_result_is_null(spark):
    df = make_periods_df(
        spark, (0, None, "2024-01-02", 1), (0, "2024-01-01", "2024-01-02", 2)
    )
    assert collect_sorted_rows(
        check_table(df, PERIODS_CONTRACT), "id", "failed_rules"
    ) == [(1, []), (2, ["in_order"])]


def test_every_row_either_passes_or_is_quarantined(spark):
    start_date = "2024-01-02"
    df = make_periods_df(
        spark, (0, None, start_date, 1), (0, "x", None, 2), (0, None, start_date, 2)
    )
    checked_df = check_table(df, PERIODS_CONTRACT)
    assert collect_sorted_rows(passing_rows(checked_df)) == [
        (1, date(2024, 1, 2), None)
    ]
    assert collect_sorted_rows(quarantine_rows(checked_df), "failed_rules") == [
        (["null:start", "primary_key", "type:end"],),
        (["primary_key"],),
    ]


def test_validate_table_casts_columns_or_raises_with_violation_counts(spark):
    valid_row = (0, None, "2024-01-02", 1)
    valid_df = validate_table(make_periods_df(spark, valid_row), PERIODS_CONTRACT)
    assert valid_df.dtypes == [("id", "bigint"), ("start", "date"), ("end", "date")]
    with pytest.raises(ContractViolationError) as exc_info:
        validate_table(
            make_periods_df(spark, valid_row, valid_row, (0, None, None, 2)),
            PERIODS_CONTRACT,
        )
    assert exc_info.value.counts == {
        ("periods", "null:start"): 1,
        ("periods", "primary_key"): 2,
    }


def test_missing_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="start"):
        check_table(make_periods_df(spark).drop("start"), PERIODS_CONTRACT)


def test_undeclared_primary_key_column_raises():
    with pytest.raises(ValueError, match="undeclared"):
        Contract("values", (Field("v", STRING),), primary_key=("id",))


@pytest.mark.parametrize("integer", [UINT32, FieldType("int")])
def test_lossy_integer_cast_fails_type_check(spark, integer):
    results = check_values(
        spark, Field("v", integer), [2.0, 1.9, float("nan"), 1e30], "double"
    )
    assert results == [(2, [])] + [(None, ["type:v"])] * 3


def test_primary_key_can_also_have_unique_constraint(spark):
    contract = Contract("ids", (Field("id", UINT32, unique=True),), primary_key=("id",))
    checked_df = check_table(
        spark.createDataFrame([(1,), (2,), (2,)], "id int"), contract
    )
    assert (
        collect_sorted_rows(checked_df)
        == [(1, [])] + [(2, ["primary_key", "unique:id"])] * 2
    )
