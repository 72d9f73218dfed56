"""Aggregate route measures by household-income and home-value bracket."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doordrop.functions.cells import plain_number
from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    case_when,
    literal,
    struct,
    aggregate_by,
)
from doordrop.operators.specs import has

# Inclusive lower bound of each report bracket, in dollars.
BRACKET_LOWER_BOUNDS = {
    "income": (0, 40_000, 75_000, 150_000, 175_000, 250_000),
    "home_value": (0, 150_000, 250_000, 400_000, 750_000, 1_000_000),
}

# Source columns for each series; the first one present in the uploaded file is summed. A report's
# revenue always comes from a single column and is never coalesced row by row.
_SERIES_SOURCES = {
    "revenue": ("total_spend", "revenue"),
    "customers": ("customer_count",),
}
SERIES = tuple(_SERIES_SOURCES)


@dataclass(frozen=True)
class Bracket:
    """An inclusive range with whole-dollar bounds. A value such as 39,999.50 falls between two brackets."""

    dimension: str
    place: int
    start: int
    end: int | None

    @property
    def label(self) -> str:
        return (
            f"${self.start:,}+"
            if self.end is None
            else f"${self.start:,}-${self.end:,}"
        )

    @property
    def holds_route(self) -> Sql:
        if self.end is None:
            return f"{self.dimension} >= {self.start}"
        return f"{self.dimension} BETWEEN {self.start} AND {self.end}"


def build_consecutive_brackets(dimension: str, starts: Sequence[int]) -> list[Bracket]:
    """Build brackets for a route column, each ending one below the next start. The last has no upper bound."""
    ends = [start - 1 for start in starts[1:]] + [None]
    return [
        Bracket(dimension, position, *bounds)
        for position, bounds in enumerate(zip(starts, ends, strict=True), start=1)
    ]


BRACKETS = tuple(
    bracket
    for item in BRACKET_LOWER_BOUNDS.items()
    for bracket in build_consecutive_brackets(*item)
)


def assign_brackets(
    routes: DataFrame, brackets: Sequence[Bracket] = BRACKETS
) -> DataFrame:
    """Add ``<dimension>_bracket`` to cleaned routes: the label of the first matching bracket, or null."""
    cases = defaultdict(list)
    for bracket in brackets:
        cases[f"{bracket.dimension}_bracket"].append(
            (bracket.holds_route, bracket.label)
        )
    return with_columns(
        routes, **{name: case_when(*branches) for name, branches in cases.items()}
    )


def aggregate_by_bracket(
    routes: DataFrame, brackets: Sequence[Bracket] = BRACKETS, **measures: Sql
) -> DataFrame:
    """Compute ``route_count`` and sum the measures of cleaned routes per upload and non-empty ``bracket``.

    Brackets may overlap; a route is counted in every bracket it matches.
    """
    match_flags = array(bracket.holds_route for bracket in brackets)
    exploded = with_columns(routes, **measures).selectExpr(
        "*", f"posexplode({match_flags}) AS (bracket, holds)"
    )
    sums = {name: f"sum({name})" for name in measures}
    return aggregate_by(
        exploded.filter("holds"),
        ["upload_id", "bracket"],
        route_count="count(*)",
        **sums,
    )


def fill_missing_brackets(
    jobs: DataFrame,
    totals: DataFrame,
    amount: Sql,
    *passthrough_columns: str,
    brackets: Sequence[Bracket] = BRACKETS,
) -> DataFrame:
    """Return every bracket of each dimension in a job's ``headers``, zero-filling those missing from ``totals``."""
    bracket_structs = array(
        struct(
            bracket=literal(index),
            dimension=literal(bracket.dimension),
            place=literal(bracket.place),
            label=literal(bracket.label),
            present=has(bracket.dimension),
        )
        for index, bracket in enumerate(brackets)
    )
    return (
        jobs.selectExpr("*", f"inline({bracket_structs})")
        .filter("present")
        .join(totals, ["upload_id", "bracket"], "left")
        .selectExpr(
            "upload_id",
            "dimension",
            "place",
            "label",
            f"coalesce({amount}, 0) AS amount",
            "coalesce(route_count, 0) AS route_count",
            *passthrough_columns,
        )
    )


def build_bracket_series(
    routes: DataFrame,
    jobs: DataFrame,
    series: Sequence[str] = SERIES,
    brackets: Sequence[Bracket] = BRACKETS,
) -> DataFrame:
    """Sum revenue and existing customers by bracket, for jobs whose files have a matching source column."""
    source_columns = [column for name in series for column in _SERIES_SOURCES[name]]
    measures = {
        column: plain_number(column) if column == "revenue" else column
        for column in source_columns
    }
    series_structs = array(
        struct(
            series=literal(name),
            source=case_when(
                *((has(column), column) for column in _SERIES_SOURCES[name])
            ),
        )
        for name in series
    )
    job_series = jobs.selectExpr(
        "upload_id", "headers", f"inline({series_structs})"
    ).filter("source IS NOT NULL")
    amount = f"CASE source {' '.join(f'WHEN {literal(name)} THEN {name}' for name in source_columns)} END"
    return fill_missing_brackets(
        job_series,
        aggregate_by_bracket(routes, brackets, **measures),
        amount,
        "series",
        brackets=brackets,
    )
