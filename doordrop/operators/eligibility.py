"""Apply a client's eligibility filters. They label routes without dropping rows or changing scores."""

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    literal,
    struct,
    aggregate_by,
    total,
)
from doordrop.operators.specs import LIMITS, has

INCLUDED = "Included"
EXCLUDED = "Excluded"
PENETRATION_WARNING = "⚠️ Above Max Penetration"

# The route column that each limit applies to.
LIMIT_COLUMNS = {
    "min_income": "income",
    "max_income": "income",
    "max_distance": "distance_miles",
    "min_owner": "owner_occupied",
    "max_penetration": "house_penetration",
}
# The comparison a value must satisfy for each limit that can exclude a route. Penetration only sets a flag.
FILTER_OPERATORS = {
    "min_income": ">=",
    "max_income": "<=",
    "max_distance": "<=",
    "min_owner": ">=",
}

# Job-level columns that routes need to evaluate the limits.
LIMIT_CONTEXT = (*LIMITS, f"{has('house_penetration')} AS has_house_penetration")


def _fails_filter(name: str) -> Sql:
    """Build a filter's failure predicate. A null limit disables the filter; a null value fails an active one."""
    return f"({name} IS NOT NULL AND ({LIMIT_COLUMNS[name]} {FILTER_OPERATORS[name]} {name}) IS NOT TRUE)"


def mark_eligibility(routes: DataFrame) -> DataFrame:
    """Add ``status`` and ``penetration_flag`` to cleaned routes that include the ``LIMIT_CONTEXT`` columns."""
    return with_columns(
        routes,
        status=f"IF({' OR '.join(map(_fails_filter, FILTER_OPERATORS))}, '{EXCLUDED}', '{INCLUDED}')",
        penetration_flag=f"""CASE
            WHEN max_penetration IS NULL OR NOT has_house_penetration THEN NULL
            WHEN house_penetration > max_penetration THEN {literal(PENETRATION_WARNING)}
            ELSE ''
        END""",
    )


def eligibility_funnel(routes: DataFrame, jobs: DataFrame) -> DataFrame:
    """For each job and active filter, count the routes that fail it and those that fail only that filter.

    ``routes`` must be cleaned and include the ``LIMIT_CONTEXT`` columns.
    """
    failure_aggregates = {
        f"{name}_tally": struct(
            failed=f"count_if({_fails_filter(name)})",
            blank=f"count_if({_fails_filter(name)} AND {LIMIT_COLUMNS[name]} IS NULL)",
            sole=f"count_if({_fails_filter(name)} AND failures = 1)",
            selected=f"sum(IF({_fails_filter(name)} AND failures = 1, selected, NULL))",
        )
        for name in FILTER_OPERATORS
    }
    checked_routes = with_columns(
        routes,
        failures=total(f"int({_fails_filter(name)})" for name in FILTER_OPERATORS),
    )
    filters = array(
        struct(filter_name=literal(name), limit_value=name, tally=f"{name}_tally")
        for name in FILTER_OPERATORS
    )
    return (
        jobs.join(
            aggregate_by(checked_routes, ["upload_id"], **failure_aggregates),
            "upload_id",
            "left",
        )
        .selectExpr("upload_id", f"inline({filters})")
        .filter("limit_value IS NOT NULL")
        .selectExpr(
            "upload_id",
            "filter_name",
            "limit_value",
            "coalesce(tally.failed, 0) AS failed_count",
            "coalesce(tally.blank, 0) AS null_count",
            "coalesce(tally.sole, 0) AS sole_count",
            "coalesce(tally.selected, 0) AS sole_selected",
        )
    )
