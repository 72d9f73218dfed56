"""Data quality checks for uploads: rejected cells, duplicate routes and inconsistent header spellings."""

from pyspark.sql import DataFrame

from doordrop.functions.cells import trim_whitespace
from doordrop.functions.labels import snake_case, title_case
from doordrop.functions.sql import array, with_columns, literal, struct, aggregate_by
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.joins import prepare_for_skew_join
from doordrop.schema import HEADINGS, PREDICTORS


def compute_cell_quality(route_rows: DataFrame) -> DataFrame:
    """Count the raw cells that are blank, rejected by cleaning, or usable, per upload and predictor."""
    routes_with_raw = route_rows.selectExpr(
        "upload_id",
        "row_no",
        *PREDICTORS,
        *(f"{name} AS raw_{name}" for name in PREDICTORS),
    )
    predictor_structs = array(
        struct(
            heading=literal(HEADINGS[name]),
            raw=f"raw_{name}",
            usable=f"{name} IS NOT NULL",
        )
        for name in PREDICTORS
    )
    cells = clean_routes(routes_with_raw).selectExpr(
        "upload_id", "row_no", f"inline({predictor_structs})"
    )
    # Group by the rejected text first to keep strings out of the large aggregation's buffer.
    # Otherwise Spark would fall back to a sort-based aggregation over every cell.
    partial_counts = aggregate_by(
        with_columns(
            cells,
            rejected=f"IF(NOT usable AND {trim_whitespace('raw')} != '', raw, NULL)",
        ),
        ["upload_id", "heading", "rejected"],
        cells="count(*)",
        usable="count_if(usable)",
        first_row="min(row_no)",
    )
    return aggregate_by(
        partial_counts,
        ["upload_id", "heading"],
        row_count="sum(cells)",
        blank_count="sum(IF(rejected IS NULL, cells - usable, 0))",
        rejected_count="sum(IF(rejected IS NULL, 0, cells))",
        usable_count="sum(usable)",
        first_rejected="min_by(rejected, first_row) FILTER (WHERE rejected IS NOT NULL)",
    )


def repeated_geocodes(routes: DataFrame) -> DataFrame:
    """Find duplicate geocodes in each upload's cleaned routes and count their distinct sets of predictor values."""
    variants = aggregate_by(
        routes.filter("geocode IS NOT NULL"),
        ["upload_id", "geocode", *PREDICTORS],
        row_count="count(*)",
        first_row_no="min(row_no)",
        last_row_no="max(row_no)",
    )
    return aggregate_by(
        variants,
        ["upload_id", "geocode"],
        row_count="sum(row_count)",
        first_row_no="min(first_row_no)",
        last_row_no="max(last_row_no)",
        variant_count="count(*)",
    ).filter("row_count > 1")


def canonical_headers(uploads: DataFrame) -> DataFrame:
    """Return each distinct header with its snake-case name and the number of spellings that share that name."""
    headers = uploads.selectExpr(
        "explode(array_distinct(array_compact(headers))) AS heading"
    )
    spellings = with_columns(
        aggregate_by(headers, ["heading"], upload_count="count(*)"),
        snake_name=snake_case("heading"),
    )
    spelling_counts = aggregate_by(spellings, ["snake_name"], spelling_count="count(*)")
    return spellings.join(
        prepare_for_skew_join(spelling_counts), "snake_name"
    ).selectExpr(
        "heading",
        "snake_name",
        f"{title_case('snake_name')} AS title_name",
        "upload_count",
        "spelling_count",
    )
