"""Define data contracts and validate tables against them.

Checks never drop rows. They return a *checked* table: the typed columns plus ``failed_rules``,
the sorted names of the rules that each row violates.

====================  =====================================================================
``type:COLUMN``       the value cannot be cast exactly, or is out of range; it becomes null
``null:COLUMN``       a required value is null, and not because it failed its type rule
``length:COLUMN``     the string exceeds the maximum length in UTF-8 bytes
``pattern:COLUMN``    the string contains no match for the pattern
``unique:COLUMN``     the value is duplicated; nulls compare equal and all occurrences fail
``primary_key``       the key is duplicated, with the same semantics as ``unique``
any other name        the contract's row rule of that name is false; a null result passes
====================  =====================================================================
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from dugout.errors import ContractViolationError
from dugout.functions.parsing import contains_match, iso_date, parse_integer
from dugout.functions.sqltext import literal, true_condition_names, quote
from dugout.operators.repeats import flag_repeats
from dugout.operators.shape import require_columns, union_labelled

FAILED_RULES = "failed_rules"
PASSES = f"size({FAILED_RULES}) = 0"
FAILS = f"size({FAILED_RULES}) > 0"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTION_TYPES = ("float", "double", "decimal")


@dataclass(frozen=True)
class FieldType:
    """A Spark type with optional inclusive bounds for integer values."""

    spark_type: str
    bounds: tuple[int, int] | None = None

    def convert(self, value: str, source_type: str) -> str:
        """Return SQL that casts ``value`` to this type, yielding null for invalid values."""
        if source_type == "string" and self.spark_type == "date":
            return iso_date(value)
        if (
            source_type.startswith(_FRACTION_TYPES)
            and self.spark_type in _INTEGER_TYPES
        ):
            value = f"IF({value} % 1 = 0, {value}, NULL)"
        if self.bounds is None:
            return f"try_cast({value} AS {self.spark_type})"
        low, high = self.bounds
        if source_type == "string":
            value = parse_integer(value, signed=low < 0)
        cast_expr = f"try_cast({value} AS {self.spark_type})"
        return f"IF({cast_expr} >= {low} AND {cast_expr} <= {high}, {cast_expr}, NULL)"


UINT32 = FieldType("bigint", (0, 2**32 - 1))
INT32 = FieldType("bigint", (-(2**31), 2**31 - 1))
STRING = FieldType("string")
BOOLEAN = FieldType("boolean")
DATE = FieldType("date")


@dataclass(frozen=True)
class Field:
    """A column definition in a contract. ``pattern`` is a Java regular expression."""

    name: str
    type: FieldType
    _: KW_ONLY
    nullable: bool = False
    unique: bool = False
    max_bytes: int | None = None
    pattern: str | None = None


@dataclass(frozen=True)
class Contract:
    """A table's ordered fields, primary key and named row rules (Spark SQL conditions)."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    row_rules: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        undeclared = sorted(set(self.primary_key) - set(self.columns))
        if undeclared:
            raise ValueError(
                f"the key of {self.name} uses undeclared columns: {undeclared}"
            )

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return [column.name for column in self.fields if column.unique]


def check_table(
    df: DataFrame, contract: Contract, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns to the contract's types and evaluate all its rules."""
    return check_rules(conform_schema(df, contract, extra_cols), contract)


def conform_schema(
    df: DataFrame, contract: Contract, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the contract's columns in order, evaluating only the type rules.

    Other columns are dropped unless listed in ``extra_cols``. Raises ``MissingColumnsError`` if a
    contract column is missing.
    """
    require_columns(df, contract.columns, contract.name)
    source_types = dict(df.dtypes)
    select_exprs, failure_conditions = [], {}
    for index, column in enumerate(contract.fields):
        name = quote(column.name)
        source_type = source_types[column.name]
        select_exprs.append(f"{column.type.convert(name, source_type)} AS {name}")
        if column.type != FieldType(source_type):
            select_exprs.append(f"{name} IS NOT NULL AS _given_{index}")
            failure_conditions[f"type:{column.name}"] = (
                f"_given_{index} AND {name} IS NULL"
            )
    failed_rules_expr = (
        f"sort_array({true_condition_names(failure_conditions)}) AS {FAILED_RULES}"
    )
    typed = df.selectExpr(*select_exprs, *map(quote, extra_cols))
    return typed.selectExpr(
        *map(quote, [*contract.columns, *extra_cols]), failed_rules_expr
    )


def check_rules(conformed: DataFrame, contract: Contract) -> DataFrame:
    """Evaluate all rules except the type rules on the output of ``conform_schema``.

    Apply repairs that need typed values between the two calls.
    """
    keys = {f"unique:{column}": (column,) for column in contract.unique_columns}
    if contract.primary_key:
        keys["primary_key"] = contract.primary_key
    flagged = flag_repeats(conformed, {f"_{rule}": key for rule, key in keys.items()})
    conditions = row_failure_conditions(contract) | {
        rule: quote(f"_{rule}") for rule in keys
    }
    return flagged.selectExpr(
        *(quote(column) for column in conformed.columns if column != FAILED_RULES),
        f"sort_array(concat({FAILED_RULES}, {true_condition_names(conditions)})) AS {FAILED_RULES}",
    )


def row_failure_conditions(contract: Contract) -> dict[str, str]:
    """Map each row-level rule to the SQL condition under which a conformed row fails it."""
    conditions = {}
    for column in contract.fields:
        name = quote(column.name)
        if not column.nullable:
            cast_failed = (
                f"array_contains({FAILED_RULES}, {literal(f'type:{column.name}')})"
            )
            conditions[f"null:{column.name}"] = f"{name} IS NULL AND NOT {cast_failed}"
        if column.max_bytes is not None:
            conditions[f"length:{column.name}"] = (
                f"octet_length({name}) > {column.max_bytes}"
            )
        if column.pattern is not None:
            conditions[f"pattern:{column.name}"] = (
                f"NOT {contains_match(name, column.pattern)}"
            )
    return conditions | {
        name: f"NOT ({rule})" for name, rule in contract.row_rules.items()
    }


def fails_any(rules: Iterable[str]) -> str:
    """Return a SQL condition that is true when a checked row violates any of ``rules``."""
    return f"arrays_overlap({FAILED_RULES}, array({', '.join(map(literal, rules))}))"


def as_checked(valid_df: DataFrame) -> DataFrame:
    """Add an empty ``failed_rules`` column to already validated rows, such as a published table."""
    return valid_df.withColumn(FAILED_RULES, expr(true_condition_names({})))


def passing_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without the ``failed_rules`` column."""
    return checked.filter(PASSES).drop(FAILED_RULES)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that violate at least one rule, with their ``failed_rules``."""
    return checked.filter(FAILS)


def raise_on_failures(
    tables: Mapping[str, DataFrame], ignored_rules: Collection[str] = ()
) -> None:
    """Raise ``ContractViolationError`` if any checked row violates a rule not in ``ignored_rules``.

    Only one count per table and rule is collected to the driver.
    """
    rule_results = {
        name: checked.select(FAILED_RULES) for name, checked in tables.items()
    }
    failures = union_labelled(rule_results, "table").select(
        "table", explode(FAILED_RULES)
    )
    totals = failures.groupBy(*failures.columns).count().collect()
    counts = {
        (table, rule): n_rows
        for table, rule, n_rows in totals
        if rule not in ignored_rules
    }
    if counts:
        raise ContractViolationError(counts)


def validate_table(df: DataFrame, contract: Contract) -> DataFrame:
    """Return the typed table, or raise ``ContractViolationError`` if any row fails."""
    raise_on_failures({contract.name: check_table(df, contract)})
    return conform_schema(df, contract).drop(FAILED_RULES)
