from datetime import date

from dugout.operators.shape import (
    cast_by_pattern,
    flatten_structs,
    select_rename,
    union_by_name,
    union_labelled,
)
from tests.support import collect_sorted_rows


def test_nested_structs_flatten_to_dotted_columns_that_can_be_renamed(spark):
    schema = "id int, venue struct<name: string, site: struct<roofed: boolean>>, tags array<int>"
    nested_df = spark.createDataFrame(
        [(1, ("Oval", (True,)), [7]), (2, None, [])], schema
    )
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["id", "venue.name", "venue.site.roofed", "tags"]
    renamed_df = select_rename(
        flat_df, {"venue.site.roofed": "roofed", "id": "team_id"}
    )
    assert renamed_df.columns == ["roofed", "team_id"]
    assert collect_sorted_rows(renamed_df) == [(True, 1), (None, 2)]


def test_union_by_name_fills_missing_columns_with_null(spark):
    old_df = spark.createDataFrame([(1, "a")], "id int, name string")
    new_df = spark.createDataFrame([(9, 2)], "venue int, id int")
    assert collect_sorted_rows(union_by_name([old_df, new_df])) == [
        (1, "a", None),
        (2, None, 9),
    ]


def test_cast_by_pattern_casts_only_matching_columns(spark):
    df = spark.createDataFrame([("2024-03-01",) * 2], "pre_start string, note string")
    assert collect_sorted_rows(cast_by_pattern(df, "_start")) == [
        (date(2024, 3, 1), "2024-03-01")
    ]


def test_union_labelled_preserves_special_characters_in_labels(spark):
    label = "it's \\ ${env:PATH} \\$"
    assert collect_sorted_rows(union_labelled({label: spark.range(1)}, "source")) == [
        (label, 0)
    ]
