"""Clip outliers at Tukey's fences and min-max scale values to [0, 1] within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    EPSILON,
    Sql,
    array,
    clamp,
    with_columns,
    literal,
    struct,
)
from doordrop.operators.groups import GroupStrategy
from doordrop.schema import HEADINGS, SCALABLE_COLUMNS

# Positions in a ``<column>_quartiles`` array: minimum, first quartile, third quartile, maximum.
QUARTILES = (0, 0.25, 0.75, 1)
# The fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def fences(q1: Sql, q3: Sql) -> tuple[Sql, Sql]:
    """Return the lower and upper fences, or nulls for a near-zero IQR, which would make any other value an outlier."""
    margin = (
        f"IF({q3} - {q1} > {EPSILON}, {literal(IQR_MULTIPLIER)} * ({q3} - {q1}), NULL)"
    )
    return f"{q1} - {margin}", f"{q3} + {margin}"


def with_quartiles(
    rows: DataFrame, per_group: GroupStrategy, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_quartiles``, computed per group, to every row."""
    return per_group.with_quantiles(
        rows, {f"{column}_quartiles": column for column in columns}, QUARTILES
    )


def column_fences(column: str) -> tuple[Sql, Sql]:
    """Return expressions that compute a column's fences from its quartiles."""
    return fences(f"{column}_quartiles[1]", f"{column}_quartiles[2]")


def stored_fences(column: str) -> tuple[Sql, Sql]:
    """Look up a column's fences in the ``fences`` array, which holds a lower and upper fence per scalable column."""
    offset = 2 * SCALABLE_COLUMNS.index(column)
    return f"fences[{offset}]", f"fences[{offset + 1}]"


def is_clipped(column: str) -> Sql:
    """Return a predicate that matches values outside the column's :func:`stored_fences`."""
    lower, upper = stored_fences(column)
    return f"({column} < {lower} - {EPSILON} OR {column} > {upper} + {EPSILON})"


def _clipped_cell(column: str) -> Sql:
    cell = struct(
        heading=literal(HEADINGS[column]),
        original_value=f"double({column})",
        clipped_value=clamp(f"double({column})", *stored_fences(column)),
    )
    return f"IF({is_clipped(column)}, {cell}, NULL)"


# The original and clipped value of each outlier cell in a route. Requires the ``fences`` column.
CLIPPED_CELLS = f"array_compact({array(map(_clipped_cell, SCALABLE_COLUMNS))})"


def scale_range_exprs(columns: Sequence[str]) -> dict[str, Sql]:
    """Build ``<column>_low`` and ``<column>_high``, the minimum and maximum after clipping, from the quartiles."""
    ranges = {}
    for column in columns:
        lower, upper = column_fences(column)
        ranges[f"{column}_low"] = f"greatest({column}_quartiles[0], {lower})"
        ranges[f"{column}_high"] = f"least({column}_quartiles[3], {upper})"
    return ranges


def scaled(column: str) -> Sql:
    """Return an expression that min-max scales the clipped value. Nulls and constant columns map to 0."""
    width = f"({column}_high - {column}_low)"
    return clamp(
        f"IF({width} > {EPSILON}, ({column} - {column}_low) / {width}, 0D)", "0D", "1D"
    )


def scale(
    rows: DataFrame, per_group: GroupStrategy, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_norm``: the value clipped and min-max scaled within its group."""
    rows_with_ranges = with_columns(
        with_quartiles(per_group.pin(rows), per_group, columns),
        **scale_range_exprs(columns),
    )
    return with_columns(
        rows_with_ranges, **{f"{column}_norm": scaled(column) for column in columns}
    )


def winsorize(
    rows: DataFrame, per_group: GroupStrategy, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_clipped``: the value clipped to its group's fences. Nulls are preserved."""
    clipped_exprs = {
        f"{column}_clipped": f"IF({column} IS NULL, NULL, {clamp(f'double({column})', *column_fences(column))})"
        for column in columns
    }
    return with_columns(
        with_quartiles(per_group.pin(rows), per_group, columns), **clipped_exprs
    )


def outlier_fences(
    rows: DataFrame, per_group: GroupStrategy, columns: Sequence[str]
) -> DataFrame:
    """Return the quartiles, fences and scaling range, one row per group and column with non-null values."""
    group_stats = per_group.quantiles(
        per_group.pin(rows),
        {f"{column}_quartiles": column for column in columns},
        QUARTILES,
        **{f"{column}_count": f"count({column})" for column in columns},
    )
    column_structs = array(
        struct(
            heading=literal(HEADINGS[column]),
            value_count=f"{column}_count",
            scale_quartiles=f"{column}_quartiles",
        )
        for column in columns
    )
    unpivoted = group_stats.selectExpr(
        per_group.key, f"inline({column_structs})"
    ).filter("value_count > 0")
    lower, upper = column_fences("scale")
    return with_columns(
        unpivoted,
        q1="scale_quartiles[1]",
        q3="scale_quartiles[2]",
        lower_fence=lower,
        upper_fence=upper,
        **scale_range_exprs(["scale"]),
    ).drop("scale_quartiles")
