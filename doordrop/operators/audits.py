"""Audit a run's scaling: each column's outlier fences and the cells clipped to them."""

from pyspark.sql import DataFrame

from doordrop.functions.sql import array, literal, struct, aggregate_by
from doordrop.operators.groups import GroupStrategy
from doordrop.operators.joins import cogroup_by_key
from doordrop.operators.scaling import CLIPPED_CELLS, is_clipped, stored_fences
from doordrop.operators.scoring import with_score_terms
from doordrop.schema import HEADINGS, SCALABLE_COLUMNS

PREVIEW_LENGTH = 10
AUDIT_COLUMNS = ("geocode", "clipped")
# Aggregate expressions over a run's routes. They require the ``fences`` column.
CLIPPED_COUNTS = {
    f"{column}_clipped": f"count_if({is_clipped(column)})"
    for column in SCALABLE_COLUMNS
}


def build_routes_with_fences(route_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the routes of planned runs with ``fences`` and ``AUDIT_COLUMNS``, for audits that don't need scores."""

    def select_audit_columns(routes: DataFrame, _: GroupStrategy) -> DataFrame:
        return routes.selectExpr(
            "upload_id",
            "row_no",
            "route.geocode",
            *SCALABLE_COLUMNS,
            "fences",
            f"{CLIPPED_CELLS} AS clipped",
        )

    return with_score_terms(
        route_rows, runs, select_audit_columns, ["geocode"], fenced=True
    )


def audit_details(routes: DataFrame) -> DataFrame:
    """Return one row per clipped cell. ``routes`` must include the ``AUDIT_COLUMNS``."""
    cells = routes.selectExpr("upload_id", "row_no", "geocode", "inline(clipped)")
    return cells.select(
        "upload_id", "heading", "row_no", "geocode", "original_value", "clipped_value"
    )


def audit_previews(details: DataFrame) -> DataFrame:
    """Build a ``preview`` of the first geocodes with clipped cells, per run and column."""
    # Spark pushes the row_number limit below the shuffle, so no task receives all of a column's outliers.
    ranked = details.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY upload_id, heading ORDER BY row_no) AS place",
    )
    return aggregate_by(
        ranked.filter(f"place <= {PREVIEW_LENGTH}"),
        ["upload_id", "heading"],
        preview="array_join(sort_array(collect_list(struct(place, geocode))).geocode, ', ')",
    )


def build_audited_runs(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the input to :func:`audit_summary` from planned runs and their :func:`build_routes_with_fences` output."""
    return cogroup_by_key(
        "upload_id",
        settings=runs.select("upload_id", "scaled"),
        totals=aggregate_by(
            routes,
            ["upload_id"],
            fences="first(fences)",
            counts=array(CLIPPED_COUNTS.values()),
        ),
        previews=audit_previews(audit_details(routes)),
    ).selectExpr(
        "upload_id",
        "settings[0].scaled AS scaled",
        "get(totals, 0).fences AS fences",
        "get(totals, 0).counts AS clipped_counts",
        "previews",
    )


def audit_summary(runs: DataFrame) -> DataFrame:
    """Return one row per audited run and scaled column, with its fences, clipped count and geocode preview."""
    column_stats = array(
        struct(
            heading=literal(HEADINGS[column]),
            lower_fence=stored_fences(column)[0],
            upper_fence=stored_fences(column)[1],
            clipped_count=f"coalesce(clipped_counts[{index}], 0)",
        )
        for index, column in enumerate(SCALABLE_COLUMNS)
    )
    return (
        runs.selectExpr("upload_id", "scaled", "previews", f"inline({column_stats})")
        .filter("array_contains(scaled, heading)")
        .selectExpr(
            "upload_id",
            "heading",
            "clipped_count > 0 AS has_outliers",
            "lower_fence",
            "upper_fence",
            "clipped_count",
            "coalesce(map_from_entries(previews)[heading], '') AS preview",
        )
    )
