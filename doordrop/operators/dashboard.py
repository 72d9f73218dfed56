"""Compute a report's dashboard metrics. Excluded and duplicate routes count towards all of them."""

from functools import reduce

from pyspark.sql import DataFrame

from doordrop.functions.labels import two_decimals
from doordrop.functions.sql import (
    EPSILON,
    Sql,
    array,
    with_columns,
    literal,
    struct,
    aggregate_by,
)
from doordrop.operators.brackets import BRACKET_LOWER_BOUNDS, build_bracket_series
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.profiles import profile_notes
from doordrop.operators.specs import has
from doordrop.sources.scratch import materialize

METRICS = ("selected", "house_count", "total_spend")
KPIS = ("house_count", "total_spend", "zip_count", "geocode_count", "city_count")
TOP_N = 10
HISTOGRAM_BINS = 20
DASHBOARD_COLUMNS = (
    "geocode",
    "zip_code",
    "city",
    *METRICS,
    *BRACKET_LOWER_BOUNDS,
    "customer_count",
    "revenue",
    "score_range",
)

_METRIC_SUMS = {metric: f"coalesce(sum({metric}), 0)" for metric in METRICS}


def compute_kpis(routes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute each job's five KPIs. House count and spend include only routes that have a ZIP code."""
    totals = aggregate_by(
        routes,
        ["upload_id"],
        house_count="round(sum(IF(zip_code IS NULL, NULL, house_count)), 9)",
        total_spend="sum(IF(zip_code IS NULL, NULL, total_spend))",
        zip_count="count(DISTINCT zip_code)",
        geocode_count="count(*)",
        city_count="count(DISTINCT city)",
    )
    truncated_totals = with_columns(totals, house_count="house_count - house_count % 1")
    return (
        jobs.select("upload_id")
        .join(truncated_totals, "upload_id", "left")
        .selectExpr("upload_id", *(f"coalesce({name}, 0) AS {name}" for name in KPIS))
    )


def aggregate_by_zip(routes: DataFrame) -> DataFrame:
    """Aggregate ranked routes by ZIP code, taking the city from the best-ranked route that has one."""
    totals = aggregate_by(
        routes.filter("zip_code IS NOT NULL"),
        ["upload_id", "zip_code"],
        city="min_by(city, route_rank) FILTER (WHERE city IS NOT NULL)",
        **_METRIC_SUMS,
    )

    def rank_zips(zips: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return strategy.with_rank(zips, "place", ["-round(selected, 4)", "zip_code"])

    ranked = apply_by_group_size(materialize(totals), "upload_id", rank_zips)
    return with_columns(ranked, place="int(place)").drop("group_size")


def top_zips(routes: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each upload's top ZIP codes by each metric."""
    totals = aggregate_by(routes, ["upload_id", "zip_code"], **_METRIC_SUMS).filter(
        "zip_code IS NOT NULL"
    )
    ranked = _top_n_per_upload(
        with_columns(totals, label="zip_code"), "round(amount, 4) DESC, label", top_n
    )
    return ranked.select("upload_id", "metric", "place", "label", "amount")


def top_routes(routes: DataFrame, jobs: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top routes by each metric, for jobs whose files have a geocode column."""
    labelled = with_columns(routes, label="coalesce(geocode, '')")
    return (
        _top_n_per_upload(labelled, "amount DESC, label, row_no", top_n)
        .join(jobs.filter(has("geocode")), "upload_id", "semi")
        .select("upload_id", "metric", "place", "row_no", "label", "amount")
    )


def _top_n_per_upload(rows: DataFrame, order_by: Sql, top_n: int) -> DataFrame:
    """Return the top rows per upload and metric.

    Spark applies the limit within each task before the shuffle, so large uploads don't cause skew.
    """
    amounts = array(
        struct(metric=literal(name), amount=f"coalesce({name}, 0D)") for name in METRICS
    )
    return with_columns(
        rows.selectExpr("*", f"inline({amounts})"),
        place=f"row_number() OVER (PARTITION BY upload_id, metric ORDER BY {order_by})",
    ).filter(f"place <= {top_n}")


def score_histogram(scores: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each upload's ``composite_score`` values in equal-width bins across its ``score_range``."""
    scores_with_range = scores.select("upload_id", "composite_score", "score_range.*")
    margin = f"IF(high - low > {EPSILON}, 0D, 0.5D)"
    bin_width = f"((high - low) / {bins})"
    binned = with_columns(
        with_columns(scores_with_range, low=f"low - {margin}", high=f"high + {margin}"),
        place=f"least(floor((composite_score + {EPSILON} - low) / {bin_width}) + 1, {bins})",
    )
    counts = array(
        f"count_if(place = {bin_number})" for bin_number in range(1, bins + 1)
    )
    histogram = with_columns(
        aggregate_by(binned, ["upload_id", "low", "high"], counts=counts).selectExpr(
            "*", "posexplode(counts) AS (before, route_count)"
        ),
        lower_edge=f"low + before * {bin_width}",
        upper_edge=f"IF(before + 1 = {bins}, high, low + (before + 1) * {bin_width})",
    )
    return histogram.selectExpr(
        "upload_id",
        "before + 1 AS place",
        "lower_edge",
        "upper_edge",
        f"concat({two_decimals('lower_edge')}, '-', {two_decimals('upper_edge')}) AS label",
        "route_count",
    )


def to_panel_rows(
    rows: DataFrame,
    panel: Sql,
    label: Sql = "label",
    amount: Sql = "amount",
    detail: Sql = "NULL",
) -> DataFrame:
    """Project rows that have a ``place`` column onto the schema shared by all dashboard panels."""
    return rows.selectExpr(
        "upload_id",
        f"{panel} AS panel",
        "place",
        f"{label} AS label",
        f"double({amount}) AS amount",
        f"string({detail}) AS detail",
    )


def dashboard(routes: DataFrame, runs: DataFrame) -> DataFrame:
    """Build all panels for each run, with one row per value. ``routes`` must include ``DASHBOARD_COLUMNS``."""
    kpi_structs = array(
        struct(place=literal(position), label=literal(name), amount=f"double({name})")
        for position, name in enumerate(KPIS, start=1)
    )
    panels = [
        to_panel_rows(
            compute_kpis(routes, runs).selectExpr(
                "upload_id", f"inline({kpi_structs})"
            ),
            "'kpis'",
        ),
        to_panel_rows(top_zips(routes), "concat('zip_', metric)"),
        to_panel_rows(top_routes(routes, runs), "concat('route_', metric)"),
        to_panel_rows(
            build_bracket_series(routes, runs), "concat(series, '_', dimension)"
        ),
        to_panel_rows(score_histogram(routes), "'histogram'", amount="route_count"),
        to_panel_rows(
            profile_notes(runs),
            "'profile'",
            label="note",
            amount="ideal",
            detail="profile_mode",
        ),
    ]
    return reduce(DataFrame.unionByName, panels)
