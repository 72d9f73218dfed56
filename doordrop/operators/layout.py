"""Apply each report's column layout to its scored routes.

Uploads have different columns, so layouts are represented as data: each run has a list of
headings that determines which cells are selected for its routes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    with_column_no_pushdown,
    case_when,
    literal,
    lookup,
    struct,
)
from doordrop.operators.joins import join_runs_by_page
from doordrop.operators.profiles import HAS_USABLE_IDEAL
from doordrop.operators.specs import has
from doordrop.schema import HEADINGS, headings
from doordrop.settings import ReportLayout

# Maps a column's name and Spark type to a SQL expression that renders it as text for an output format.
CellFormatter = Callable[[str, str], Sql]


def with_headings(runs: DataFrame, layouts: Sequence[ReportLayout]) -> DataFrame:
    """Add the ordered ``placed`` headings and the ``unplaced`` headings to runs with resolved ideals.

    Sheets show only placed headings, while JSON records keep both. ``available`` also includes the headings
    that the layout drops, and ``computed`` lists those populated by scoring.
    """
    optional_headings = array(
        [
            case_when((HAS_USABLE_IDEAL, HEADINGS["match_score"])),
            case_when(
                (
                    f"{has('house_penetration')} AND max_penetration IS NOT NULL",
                    HEADINGS["penetration_flag"],
                )
            ),
        ]
    )
    fixed_headings = literal(
        headings(("penetration_score_norm", "composite_score", "status"))
    )
    norm_headings = "transform(scaled, heading -> concat(heading, '_Norm'))"
    computed = with_columns(
        runs,
        computed=f"array_compact(concat(scaled, {norm_headings}, {optional_headings}, {fixed_headings}))",
    )
    placed_headings = lookup(
        "category", {layout.category: layout.placed for layout in layouts}, []
    )
    layout_headings = lookup(
        "category",
        {layout.category: layout.placed + layout.dropped for layout in layouts},
        [],
    )
    return with_columns(
        with_columns(
            computed, available="array_union(array_compact(headers), computed)"
        ),
        placed=f"array_intersect({placed_headings}, available)",
        unplaced=f"array_except(available, {layout_headings})",
    )


def list_headings(reports: DataFrame) -> DataFrame:
    """Return one row per run and heading, with its 1-based position (null if unplaced)."""
    exploded = reports.selectExpr(
        "upload_id",
        "size(placed) AS places",
        "posexplode(concat(placed, unplaced)) AS (at, heading)",
    )
    return exploded.selectExpr(
        "upload_id", "heading", "IF(at < places, at + 1, NULL) AS place"
    )


def with_cells(
    routes: DataFrame,
    report_headings: DataFrame,
    format_cell: CellFormatter,
    page_size: int | None = None,
) -> DataFrame:
    """Add ``cells``: each route's values as text, ordered by its upload's ``headings`` in ``report_headings``.

    Headings with no matching route column yield null. ``report_headings`` must also have each upload's ``route_count``.
    Text is several times larger than the raw values, so it is formatted last, in the tasks of :func:`join_runs_by_page`.
    """
    dtypes = dict(routes.dtypes)
    columns = tuple(column for column in HEADINGS if column in dtypes)
    known_headings = literal(headings(columns))
    column_mappings = with_columns(
        report_headings,
        _shown=f"transform({known_headings}, heading -> array_contains(headings, heading))",
        _slots=f"transform(headings, heading -> int(array_position({known_headings}, heading)) - 1)",
    )
    text_array = array(
        f"IF(_shown[{i}], {format_cell(column, dtypes[column])}, NULL)"
        for i, column in enumerate(columns)
    )
    formatted = with_column_no_pushdown(
        join_runs_by_page(routes, column_mappings.drop("headings"), page_size),
        "_texts",
        text_array,
    )
    return with_columns(
        formatted, cells="transform(_slots, slot -> get(_texts, slot))"
    ).drop("_shown", "_slots", "_texts")


def build_ranked_sheet(
    routes: DataFrame, reports: DataFrame, layouts: Sequence[ReportLayout]
) -> DataFrame:
    """Return each route with a ``cells`` struct of typed values. Columns that its report doesn't show are null."""
    columns = get_layout_columns(layouts)
    visibility_mask = f"transform({literal(headings(columns))}, heading -> array_contains(placed, heading)) AS _shown"
    cells = struct(
        **{
            column: f"IF(_shown[{i}], {column}, NULL)"
            for i, column in enumerate(columns)
        }
    )
    return join_runs_by_page(
        routes, reports.selectExpr("upload_id", "route_count", visibility_mask)
    ).selectExpr("upload_id", "route_rank", "row_no", "geocode", f"{cells} AS cells")


def get_layout_columns(layouts: Sequence[ReportLayout]) -> tuple[str, ...]:
    """Return ``geocode`` and the route columns shown by at least one layout."""
    placed_headings = {HEADINGS["geocode"]} | {
        heading for layout in layouts for heading in layout.placed
    }
    return tuple(
        column for column, heading in HEADINGS.items() if heading in placed_headings
    )
