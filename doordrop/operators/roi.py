"""Aggregate campaign results per route and compare them with the ranking used to select the routes.

``campaigns`` is always a table of accepted campaign files, with ``upload_id`` and ``parent_id``.
Campaign files are never merged, even if they share a parent run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    with_columns,
    case_when,
    literal,
    to_columns,
    aggregate_by,
)
from doordrop.operators.brackets import (
    BRACKET_LOWER_BOUNDS,
    aggregate_by_bracket,
    fill_missing_brackets,
)
from doordrop.operators.cleaning import clean_mailings
from doordrop.operators.groups import prefilter_by_key_hash
from doordrop.operators.joins import SaltedJoin, join_uploads, prepare_for_skew_join
from doordrop.operators.specs import has
from doordrop.schema import HEADINGS, MAILING_MEASURES, RESULT_HEADINGS

ROUTE_KEY = ["upload_id", "geocode"]
RATE_INPUTS = ("mailing_qty", "responded", "revenue", "expense")
MEASURED_COLUMNS = (
    "row_no",
    "parent_id",
    "geocode",
    "route_rank",
    "composite_score",
    "status",
    *RESULT_HEADINGS,
)


def sum_exprs(*measures: str) -> dict[str, Sql]:
    """Build a sum expression for each measure that returns 0 instead of null."""
    return {measure: f"coalesce(sum({measure}), 0)" for measure in measures}


def with_rates(totals: DataFrame) -> DataFrame:
    """Add response rate and return on ad spend. Both are null where nothing was mailed."""
    return with_columns(
        totals,
        response_rate="IF(mailing_qty > 0, responded / mailing_qty, NULL)",
        roas="IF(mailing_qty > 0 AND expense > 0, revenue / expense, NULL)",
    )


def add_up_routes(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates by file and route. The result can itself be merged with other partials."""
    return aggregate_by(
        parts,
        ROUTE_KEY,
        times_mailed="sum(times_mailed)",
        **sum_exprs(*MAILING_MEASURES),
        mailed_at="max(mailed_at)",
    )


def route_parts(mailings: DataFrame) -> DataFrame:
    """Convert cleaned mailings to partial aggregates for :func:`add_up_routes`, dropping rows with a null geocode."""
    return mailings.filter("geocode IS NOT NULL").selectExpr(
        *ROUTE_KEY, "1L AS times_mailed", *MAILING_MEASURES, "mailed_at"
    )


def format_route_totals(totals: DataFrame) -> DataFrame:
    """Format route totals for reporting, with the latest mail date as text, the response rate and ROAS."""
    formatted = with_columns(totals, mailed_at="date_format(mailed_at, 'MM-dd-yyyy')")
    return with_rates(formatted.withColumnRenamed("mailed_at", "last_mailed"))


def campaign_summary(mailings: DataFrame) -> DataFrame:
    """Aggregate cleaned mailings by file and route, including routes that appear in no report."""
    return format_route_totals(add_up_routes(route_parts(mailings)))


def summarize_campaign_mailings(campaigns: DataFrame, mailings: DataFrame) -> DataFrame:
    """Compute the :func:`campaign_summary` from the raw mailings of ``campaigns`` and join that table's columns."""
    totals = campaign_summary(
        clean_mailings(prefilter_by_key_hash(mailings, "upload_id", campaigns))
    )
    return join_uploads(totals, campaigns, spread_by="geocode", sized_like=mailings)


def add_up_weeks(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates by delivery week. The result can itself be merged with other partials."""
    return aggregate_by(
        parts,
        ["week_start"],
        line_count="sum(line_count)",
        **sum_exprs(*RATE_INPUTS),
        last_received_at="max(last_received_at)",
    )


def week_parts(mailings: DataFrame) -> DataFrame:
    """Convert cleaned mailings with a date to partial aggregates for :func:`add_up_weeks`. Weeks start on Monday."""
    return mailings.filter("mailed_at IS NOT NULL").selectExpr(
        "date_sub(date(mailed_at), weekday(mailed_at)) AS week_start",
        "1L AS line_count",
        *RATE_INPUTS,
        "received_at AS last_received_at",
    )


def make_campaign_joiner(
    size_proxy: DataFrame, campaigns: DataFrame, row_count: Sql = "count(*)"
) -> Callable[..., DataFrame]:
    """Return a function that fans out a parent run's rows to each campaign file, keyed by the file's ``upload_id``.

    It suits any table with at most about ``row_count`` rows per run, where ``row_count`` is an aggregate over
    ``size_proxy``. Saved runs store their route count, so their routes don't need to be counted.
    """
    campaign_keys = campaigns.select("upload_id", "parent_id")
    salted_join = SaltedJoin(
        "parent_id",
        size_proxy.withColumnRenamed("upload_id", "parent_id"),
        campaign_keys,
        row_count,
    )

    def join_campaigns(parent_rows: DataFrame, spread_by: Sql = "*") -> DataFrame:
        return salted_join(
            parent_rows.withColumnRenamed("upload_id", "parent_id"),
            campaign_keys,
            spread_by,
        )

    return join_campaigns


def with_campaign_results(routes: DataFrame, summary: DataFrame) -> DataFrame:
    """Add campaign results to routes fanned out by :func:`make_campaign_joiner`. Unmailed routes get nulls."""
    # Null geocodes never match. Salt them by rank so they don't all end up in one partition.
    salted_routes = with_columns(
        routes, _keyless="IF(geocode IS NULL, route_rank, -1L)"
    )
    totals = with_columns(summary, _keyless="IF(geocode IS NULL, NULL, -1L)")
    joined = salted_routes.join(totals, [*ROUTE_KEY, "_keyless"], "left").drop(
        "_keyless"
    )
    return with_columns(joined, response_pct="rint(response_rate * 100 * 100) / 100")


def mailed_routes(
    routes: DataFrame, campaigns: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Return one row per campaign file and mailed route of its parent run, with the results and ``category``.

    The parent's routes are deduplicated by geocode, keeping the best-ranked row.
    """
    deduplicated = with_columns(
        routes.filter("geocode IS NOT NULL").withColumnRenamed(
            "upload_id", "parent_id"
        ),
        _listing="row_number() OVER (PARTITION BY parent_id, geocode ORDER BY route_rank)",
    ).filter("_listing = 1")
    results = summarize_campaign_mailings(
        campaigns.select("upload_id", "parent_id", "category", "created_at"), mailings
    )
    return results.join(deduplicated.drop("_listing"), ["parent_id", "geocode"])


def aggregate_by_rank_decile(route_results: DataFrame) -> DataFrame:
    """Aggregate results by category and rank decile, where decile 1 is the best."""
    deciles = with_columns(
        route_results, decile="int(10 * (route_rank - 1) DIV route_count) + 1"
    )
    return with_rates(
        aggregate_by(
            deciles,
            ["category", "decile"],
            route_count="count(*)",
            **sum_exprs(*RATE_INPUTS),
        )
    )


def aggregate_by_geography(route_results: DataFrame) -> DataFrame:
    """Roll up results across all clients to ZIP code, state and overall totals."""
    geo_columns = {
        "state_code": "coalesce(state_code, '')",
        "zip_code": "coalesce(zip_code, '')",
    }
    grain = "CASE grouping_id() WHEN 0 THEN 'zip' WHEN 1 THEN 'state' ELSE 'all' END"
    totals = (
        with_columns(route_results, **geo_columns)
        .rollup(*geo_columns)
        .agg(
            *to_columns(
                {"grain": grain, "route_count": "count(*)", **sum_exprs(*RATE_INPUTS)}
            )
        )
    )
    return with_rates(
        with_columns(totals, **geo_columns).select(
            "grain", *geo_columns, "route_count", *RATE_INPUTS
        )
    )


def reconcile_mailings(
    mailings: DataFrame, routes: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Reconcile cleaned mailings with the parent run's routes, totalling matched, unmatched and null-key rows."""
    measures = sum_exprs("mailing_qty", "revenue", "expense")
    route_totals = aggregate_by(mailings, ROUTE_KEY, line_count="count(*)", **measures)
    parent_geocodes = routes.selectExpr(
        "upload_id AS parent_id", "geocode", "true AS is_listed"
    ).distinct()
    outcome = case_when(
        ("geocode IS NULL", "no_key"), ("is_listed", "matched"), otherwise="unmatched"
    )
    campaign_keys = campaigns.select("upload_id", "parent_id")
    joined = join_uploads(
        route_totals, campaign_keys, spread_by="geocode", sized_like=mailings
    ).join(parent_geocodes, ["parent_id", "geocode"], "left")
    return aggregate_by(
        with_columns(joined, outcome=outcome),
        ["upload_id", "outcome"],
        line_count="sum(line_count)",
        key_count="count(geocode)",
        **measures,
    )


def revenue_brackets(
    routes: DataFrame, campaigns: DataFrame, summary: DataFrame
) -> DataFrame:
    """Aggregate past spend (or campaign revenue if absent) by bracket for routes from :func:`make_campaign_joiner`."""
    spend_heading = HEADINGS["total_spend"]
    revenue_heading = RESULT_HEADINGS["revenue"]
    route_results = routes.select(
        *ROUTE_KEY, *BRACKET_LOWER_BOUNDS, "total_spend"
    ).join(prepare_for_skew_join(summary), ROUTE_KEY, "left")
    return fill_missing_brackets(
        with_columns(
            campaigns,
            revenue_source=case_when(
                (has("total_spend"), spend_heading), otherwise=revenue_heading
            ),
        ),
        aggregate_by_bracket(
            route_results, total_spend="total_spend", revenue="revenue"
        ),
        f"IF(revenue_source = {literal(spend_heading)}, total_spend, revenue)",
        "revenue_source",
    )
