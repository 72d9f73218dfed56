"""Jobs that build a report's full dashboard or individual panels."""

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators import brackets, dashboard
from doordrop.operators.brackets import BRACKET_LOWER_BOUNDS
from doordrop.operators.dashboard import DASHBOARD_COLUMNS, METRICS
from doordrop.operators.groups import GroupStrategy
from doordrop.operators.runs import score_runs
from doordrop.operators.scoring import (
    COMPOSITE_SCORE,
    score,
    with_score_range,
    with_score_terms,
)
from doordrop.operators.specs import filter_score_uploads
from doordrop.plans.inputs import cleaned_routes, planned_runs
from doordrop.sources.scratch import clears_scratch
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables


@clears_scratch
def build_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each run's dashboard from a single scoring pass and write it to the ``dashboards`` store."""
    tables = Tables(spark, data_dir)
    scored = score_runs(tables.route_rows, planned_runs(tables), DASHBOARD_COLUMNS)
    with Store(output_folder(spark, output_dir) / "dashboards").batch() as batch:
        saved_tables = batch.write_all(
            jobs=filter_score_uploads(tables.uploads).select("upload_id"),
            panels=dashboard.dashboard(scored.routes, scored.runs),
        )
    return saved_tables["panels"]


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's KPIs: customer homes, spend, and ZIP code, route and city counts."""
    tables = Tables(spark, data_dir)
    routes = cleaned_routes(tables, "zip_code", "city", "house_count", "total_spend")
    return dashboard.compute_kpis(routes, filter_score_uploads(tables.uploads))


def zip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's addresses, customer homes and spend by ZIP code, largest mailing first."""
    tables = Tables(spark, data_dir)
    return dashboard.aggregate_by_zip(
        score(tables.route_rows, planned_runs(tables), ("zip_code", "city", *METRICS))
    )


def top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's top ten ZIP codes by selected addresses, by customer homes and by spend."""
    return dashboard.top_zips(
        cleaned_routes(Tables(spark, data_dir), "zip_code", *METRICS)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's top ten routes by selected addresses, by customer homes and by spend."""
    tables = Tables(spark, data_dir)
    return dashboard.top_routes(
        cleaned_routes(tables, "geocode", *METRICS),
        filter_score_uploads(tables.uploads),
    )


def assign_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each route to an income bracket and a home-value bracket, for chart drill-down."""
    return brackets.assign_brackets(
        cleaned_routes(Tables(spark, data_dir), *BRACKET_LOWER_BOUNDS)
    ).drop(*BRACKET_LOWER_BOUNDS)


def revenue_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report's revenue by income bracket and by home-value bracket."""
    return _build_single_series(
        Tables(spark, data_dir), "revenue", "total_spend", "revenue"
    )


def customers_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report's existing customers by income bracket and by home-value bracket."""
    return _build_single_series(Tables(spark, data_dir), "customers", "customer_count")


def _build_single_series(tables: Tables, series: str, *columns: str) -> DataFrame:
    routes = cleaned_routes(tables, *BRACKET_LOWER_BOUNDS, *columns)
    return brackets.build_bracket_series(
        routes, filter_score_uploads(tables.uploads), [series]
    ).drop("series")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each run's scores with twenty equal-width bins."""
    tables = Tables(spark, data_dir)

    def build_histogram(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
        scores = routes.selectExpr("upload_id", f"{COMPOSITE_SCORE} AS composite_score")
        return dashboard.score_histogram(
            with_score_range(strategy.pin(scores), strategy)
        )

    return with_score_terms(tables.route_rows, planned_runs(tables), build_histogram)
