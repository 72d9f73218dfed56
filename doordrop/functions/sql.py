"""Helpers for building Spark SQL expression strings.

Scoring applies a few expressions to dozens of columns. Every ``Column`` operator is a round trip to
the JVM, which adds up to seconds for such a plan, whereas an expression string needs only one call.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Sql = str

# Tolerance for floating-point comparisons.
EPSILON = 1e-9


def literal(value: object) -> Sql:
    """Convert a Python value to a SQL literal. Sequences become arrays and dictionaries become maps."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case float():
            return f"{value!r}D"
        case int():
            return str(value)
        case datetime():
            return f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case dict():
            return f"map({', '.join(literal(part) for item in value.items() for part in item)})"
        case list() | tuple():
            return array(map(literal, value))
    raise TypeError(f"No SQL literal for {type(value).__name__}.")


def array(items: Iterable[Sql]) -> Sql:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: Sql) -> Sql:
    """Build a struct from named expressions, preserving field order."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def total(terms: Iterable[Sql]) -> Sql:
    """Sum the terms from left to right so that floating-point rounding is deterministic."""
    return f"({' + '.join(terms)})"


def case_when(*cases: tuple[Sql, object], otherwise: object = None) -> Sql:
    """Build a CASE expression that returns the constant for the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if cases
        else literal(otherwise)
    )


def lookup(key: Sql, mapping: Mapping[str, object], otherwise: object = None) -> Sql:
    """Build a CASE expression that looks up ``key`` in ``mapping``."""
    cases = ((f"{key} = {literal(name)}", value) for name, value in mapping.items())
    return case_when(*cases, otherwise=otherwise)


def is_in_null_safe(value: Sql, choices: Iterable[str]) -> Sql:
    """Check whether ``value`` is in ``choices``. Unlike ``IN``, this returns false for null."""
    in_list = ", ".join(map(literal, choices))
    return f"coalesce({value} IN ({in_list}), false)" if in_list else "false"


def is_in(column: str, values: Iterable[object]) -> Sql:
    """Build an ``IN`` predicate that Spark can push down to the scan."""
    in_list = ", ".join(map(literal, sorted(values)))
    return f"{column} IN ({in_list})" if in_list else "false"


def clamp(value: Sql, low: Sql, high: Sql) -> Sql:
    """Clamp ``value`` to a range. Null bounds are ignored, and a null value returns one of the bounds."""
    return f"least(greatest({value}, {low}), {high})"


def to_columns(exprs: Mapping[str, Sql]) -> list[Column]:
    """Convert named expressions to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in exprs.items()]


def with_columns(df: DataFrame, /, **exprs: Sql) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def aggregate_by(df: DataFrame, keys: Iterable[str], /, **aggregates: Sql) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*to_columns(aggregates))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Sql) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter. Spark does
    not inline generator output, so the expression is wrapped in ``explode``.
    """
    return df.withColumn(name, F.expr(f"explode(array({expr}))"))
