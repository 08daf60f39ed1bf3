"""Validate an arbitrary collection of tables against user-defined contracts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dugout.curation.publish import publish
from dugout.functions.sqltext import quote
from dugout.operators.contracts import (
    FAILED_RULES,
    Contract,
    Field,
    FieldType,
    check_table,
    quarantine_rows,
)
from dugout.operators.integrity import filter_collection
from dugout.operators.shape import union_labelled
from dugout.session import run_concurrently
from dugout.sources.storage import output_folder, stage
from dugout.sources.tables import table_path


@dataclass(frozen=True)
class Collection:
    """Related tables, each with its own contract, that must have matching ``shared_key`` values.

    Each contract is named after its table. ``renames`` maps source column names to contract
    column names, so that the shared key has the same name in every table.
    """

    contracts: tuple[Contract, ...]
    shared_key: str
    renames: Mapping[str, str] = field(default_factory=dict)


def _nullable_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, FieldType(dtype), nullable=True) for name, dtype in types.items()
    )


ORDERS_AND_LINES = Collection(
    contracts=(
        Contract(
            "orders",
            fields=_nullable_fields(
                order_key="bigint",
                o_custkey="bigint",
                o_orderstatus="string",
                o_totalprice="double",
                o_orderdate="timestamp_ntz",
                o_orderpriority="string",
            ),
            row_rules={
                "required": "o_custkey IS NOT NULL AND o_orderdate IS NOT NULL",
                "row_rule": "o_totalprice > 0",
            },
        ),
        Contract(
            "lineitem",
            fields=_nullable_fields(
                order_key="bigint",
                l_partkey="bigint",
                l_suppkey="bigint",
                line_number="int",
                l_quantity="double",
                l_extendedprice="double",
                l_discount="double",
                l_tax="double",
                l_returnflag="string",
                l_linestatus="string",
                l_shipdate="timestamp_ntz",
            ),
            primary_key=("order_key", "line_number"),
            row_rules={
                "required": "line_number IS NOT NULL AND l_partkey IS NOT NULL",
                "row_rule": "l_quantity > 0",
            },
        ),
    ),
    shared_key="order_key",
    renames={
        "o_orderkey": "order_key",
        "l_orderkey": "order_key",
        "l_linenumber": "line_number",
    },
)


def validate_custom_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: Collection = ORDERS_AND_LINES,
    strict: bool = False,
) -> DataFrame:
    """Validate a collection's contracts, then its shared key, and publish every table.

    A valid row fails ``shared_key`` if another table has no valid row with the same key. Returns
    the failing rows with their key columns. Defaults to the orders and line items collection.
    """
    out_dir = output_folder(spark, out_dir, "collection")
    contracts = {contract.name: contract for contract in collection.contracts}

    def validate_table(name: str) -> DataFrame:
        source_df = spark.read.parquet(table_path(data_dir, name))
        renamed_df = source_df.withColumnsRenamed(dict(collection.renames))
        return stage(check_table(renamed_df, contracts[name]), "checked-member")

    checked_tables = run_concurrently(spark, validate_table, contracts)
    matched_tables = filter_collection(checked_tables, collection.shared_key)
    published = publish(spark, matched_tables, out_dir, strict, stage_first=False)

    keys = [
        collection.shared_key,
        *(key for c in collection.contracts for key in c.primary_key),
    ]
    output_cols = [*dict.fromkeys(keys), FAILED_RULES]
    rejected_tables = {
        name: quarantine_rows(df).drop(*(set(df.columns) - set(output_cols)))
        for name, df in published.items()
    }
    return union_labelled(rejected_tables, "table_name").select(
        "table_name", *map(quote, output_cols)
    )
