"""Incrementally update campaign totals as mailing lines arrive. Late data is never dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators import roi
from doordrop.operators.cleaning import clean_mailings
from doordrop.sources.scratch import clears_scratch
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables
from doordrop.streaming.journal import iter_pending_deliveries

Transform = Callable[[DataFrame], DataFrame]


@clears_scratch
def stream_campaign_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update totals, response rate and return on ad spend per file and route in the ``route_totals`` store."""
    store = Store(
        output_folder(spark, output_dir) / "route_totals",
        key=roi.ROUTE_KEY,
        index="totals",
    )
    return roi.format_route_totals(
        _update_running_totals(
            Tables(spark, data_dir), store, roi.route_parts, roi.add_up_routes
        )
    )


@clears_scratch
def stream_weekly_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update mail volume, response and ROAS per mail delivery week across all files in the ``week_totals`` store."""
    store = Store(
        output_folder(spark, output_dir) / "week_totals",
        key=["week_start"],
        index="totals",
    )
    totals_df = _update_running_totals(
        Tables(spark, data_dir), store, roi.week_parts, roi.add_up_weeks
    )
    return roi.with_rates(totals_df).select(
        "week_start",
        "line_count",
        *roi.RATE_INPUTS,
        "response_rate",
        "roas",
        "last_received_at"
    )


def _update_running_totals(
    tables: Tables, store: Store, to_partials: Transform, aggregate: Transform
) -> DataFrame:
    """Merge new mailing lines into the stored totals, upserting only the affected keys."""
    for delivery in iter_pending_deliveries(
        to_partials(clean_mailings(tables.stream("mailings"))), store
    ):
        totals_df = aggregate(delivery.rows)
        if not store.is_empty():
            previous_df = (
                store.only(delivery.rows)
                .read("totals")
                .join(totals_df, list(store.key), "semi")
            )
            totals_df = aggregate(totals_df.unionByName(previous_df))
        with store.batch(delivery.label) as batch:
            batch.write("totals", totals_df)
    return store.read("totals")
