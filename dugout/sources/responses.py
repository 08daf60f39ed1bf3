"""Validate API responses and parse the usable ones into flat records.

A response is *usable* if its status is 200 and its body is a JSON object with an array under
the key named by its endpoint. An empty array counts as usable.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_distinct, expr

from dugout.errors import FailedRequestsError
from dugout.functions.sqltext import literal, quote
from dugout.operators.repeats import split_duplicates
from dugout.operators.shape import flatten_structs, select_rename
from dugout.sources.datasets import Dataset

# Spark's JSON parser ignores trailing content after the first value. To detect it, wrap the body
# in an array with its hash as a sentinel. The body is valid only if the sentinel is parsed second.
_BODY_WITH_SENTINEL_SQL = """'[' || body || ', {"seal": [' || xxhash64(body) || ']}]'"""

# Keep only each element's top-level arrays, with null in place of each record. Variant parsing is
# the fast path; from_json handles bodies that have duplicate keys or exceed the variant size limit.
_BODY_PARTS_SQL = f"""coalesce(
    try_cast(try_parse_json({_BODY_WITH_SENTINEL_SQL}) AS ARRAY<MAP<STRING, ARRAY<BIGINT>>>),
    transform(
        from_json(
            {_BODY_WITH_SENTINEL_SQL},
            'ARRAY<MAP<STRING, STRING>>',
            map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')),
        part -> transform_values(
            part, (name, text) -> try_cast(from_json(text, 'ARRAY<STRING>') AS ARRAY<BIGINT>))))"""

_FAULT_SQL = """CASE
    WHEN status IS NULL THEN 'no_status'
    WHEN status <> 200 THEN 'bad_status'
    WHEN body IS NULL OR body = '' THEN 'empty_body'
    WHEN NOT get(_parts, 1)['seal'] <=> array(xxhash64(body)) THEN 'not_json'
    WHEN get(_parts, 0)[endpoint] IS NULL THEN 'no_list'
END"""


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding ``fault`` (null if usable) and ``n_records`` (null if unusable).

    ``fault`` is the first failed check, in order: ``no_status``, ``bad_status``, ``empty_body``,
    ``not_json``, ``no_list``.
    """
    # Exploding a one-element array blocks predicate pushdown, which would parse the body again.
    parsed_df = responses.selectExpr(
        "*", f"explode(array({_BODY_PARTS_SQL})) AS _parts"
    )
    n_records_sql = (
        "CAST(IF(fault IS NULL, size(get(_parts, 0)[endpoint]), NULL) AS BIGINT)"
    )
    validated_df = parsed_df.withColumn("fault", expr(_FAULT_SQL)).withColumn(
        "n_records", expr(n_records_sql)
    )
    return validated_df.drop("_parts")


def get_usable_responses(responses: DataFrame) -> DataFrame:
    """Return usable responses, deduplicated by ``response_id``. Only duplicates are shuffled."""
    unique_df, duplicates_df = split_duplicates(
        responses.filter("status = 200"), ["response_id"]
    )
    deduplicated_df = unique_df.unionByName(
        duplicates_df.dropDuplicates(["response_id"])
    )
    return judge_responses(deduplicated_df).filter("fault IS NULL")


def get_first_usable_responses(
    validated_df: DataFrame, group_by: Sequence[str] = ("url",)
) -> DataFrame:
    """Return each group's usable response with the lowest ID, or nulls if it has none."""
    columns_sql = ", ".join(
        quote(column) for column in validated_df.columns if column not in group_by
    )
    first_usable = expr(
        f"min_by(struct({columns_sql}), IF(fault IS NULL, response_id, NULL)) AS answer"
    )
    return (
        validated_df.groupBy(*group_by).agg(first_usable).select(*group_by, "answer.*")
    )


def raise_on_unanswered(failed_requests_df: DataFrame) -> None:
    """Raise ``FailedRequestsError`` if the DataFrame of failed URLs is not empty."""
    n_urls, example_url = failed_requests_df.selectExpr("count(*)", "min(url)").first()
    if n_urls:
        raise FailedRequestsError(n_urls, example_url)


def parse_json_records(
    usable_df: DataFrame, dataset: Dataset, keep: Iterable[str] = ()
) -> DataFrame:
    """Parse usable responses into one row per array element, with the dataset's raw columns.

    Rows include the ``keep`` columns, ``response_id`` and the zero-based index ``record_no``.
    Missing fields and type mismatches become null, except that string columns accept any value.
    Numbers in string columns are normalized to their shortest form: ``2019.10`` becomes ``2019.1``.
    """
    passthrough_columns = [*keep, "response_id"]
    records_sql = _record_array_sql(
        {c.path: c.type for c in dataset.columns}, dataset.endpoint
    )
    nested_df = usable_df.selectExpr(
        *passthrough_columns, f"posexplode({records_sql}) AS (record_no, record)"
    )
    flat_df = flatten_structs(
        nested_df.select(*passthrough_columns, "record_no", "record.*")
    )
    column_mapping = {column: column for column in [*passthrough_columns, "record_no"]}
    return select_rename(
        flat_df,
        column_mapping | {column.path: column.name for column in dataset.columns},
    )


def extract_record_ids() -> Column:
    """Return the distinct top-level integer ``id`` values of a usable response's records."""
    return array_compact(
        array_distinct(expr(_record_array_sql({"id": "bigint"}))["id"])
    )


def _record_array_sql(
    types_by_path: dict[str, str], expected_endpoint: str | None = None
) -> str:
    """Return SQL that parses a usable body into an array of records.

    Tries up to three strategies, from fastest to most general: a single pass, which needs a known
    key; parsing the whole array, which fails on non-object elements; and parsing each element.
    """
    record_ddl = _struct_type(types_by_path)
    array_json_sql = "from_json(body, 'MAP<STRING, STRING>')[endpoint]"
    # Blank out string literals to distinguish JSON objects from strings that contain JSON.
    no_escapes_sql = rf"regexp_replace({array_json_sql}, r'\\.', '')"
    masked_elements_sql = f"""from_json(regexp_replace({no_escapes_sql}, '"[^"]*"', '""'), 'ARRAY<STRING>')"""
    parse_element_sql = f"(text, outline) -> IF(outline LIKE '{{%', from_json(text, {literal(record_ddl)}), NULL)"
    strategies = [
        f"from_json({array_json_sql}, {literal(f'ARRAY<{record_ddl}>')})",
        f"zip_with(from_json({array_json_sql}, 'ARRAY<STRING>'), {masked_elements_sql}, {parse_element_sql})",
    ]
    if expected_endpoint:
        key = quote(expected_endpoint)
        single_pass_sql = (
            f"from_json(body, {literal(f'{key} ARRAY<{record_ddl}>')}).{key}"
        )
        strategies.insert(
            0, f"IF(endpoint = {literal(expected_endpoint)}, {single_pass_sql}, NULL)"
        )
    return f"coalesce({', '.join(strategies)})"


def _struct_type(types_by_path: dict[str, str]) -> str:
    """Build the DDL string for a nested struct from dotted field paths."""
    children: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name, {})[subpath] = data_type
    fields = [
        f"{quote(name)}: {child_types.get('') or _struct_type(child_types)}"
        for name, child_types in children.items()
    ]
    return f"STRUCT<{', '.join(fields)}>"
