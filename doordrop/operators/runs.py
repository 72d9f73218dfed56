"""Scored runs: materialized ranked routes and one metadata row per run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doordrop.categories import DYNAMIC_MODE
from doordrop.functions.sql import Sql, array, with_columns, case_when, literal, struct
from doordrop.operators.audits import (
    CLIPPED_COUNTS,
    audit_details,
    audit_previews,
    audit_summary,
)
from doordrop.operators.groups import GroupStrategy
from doordrop.operators.joins import cogroup_by_key
from doordrop.operators.profiles import (
    HAS_USABLE_IDEAL,
    MEDIAN,
    top_route_exprs_by_driver,
    learned_profiles,
    profile_notes,
)
from doordrop.operators.scoring import SCORE_RANGE, is_preset, score, while_scoring
from doordrop.operators.specs import LIMITS, has
from doordrop.operators.weights import (
    is_available_component,
    available_weight_totals,
    normalized_weight,
)
from doordrop.schema import HEADINGS, PENETRATION_INPUTS
from doordrop.settings import Preset
from doordrop.sources.scratch import materialize

# Route columns shown in a report, plus the inputs to its audit, histogram and profiles.
REPORT_COLUMNS = (*HEADINGS, "clipped", "score_range", "leaders")
SAVED_COLUMNS = (*REPORT_COLUMNS, "digest")

_SETTINGS_COLUMNS = (
    "upload_id",
    "category",
    "preset",
    "created_at",
    "report_label",
    "headers",
    "weights",
    *LIMITS,
    "profile_mode",
    "driver",
    "driver_no",
    "scaled",
)


@dataclass(frozen=True)
class ScoredRuns:
    """DataFrames backed by materialized tables, so multiple reports can reuse the same rows.

    For runs loaded from a store, ``saved`` holds the persisted supporting tables.
    """

    runs: DataFrame
    routes: DataFrame
    saved: Mapping[str, DataFrame] | None = None

    def supporting_tables(self) -> dict[str, DataFrame]:
        """Return the audits, profile notes and learned profiles. Requires runs scored with ``REPORT_COLUMNS``."""
        if self.saved:
            return dict(self.saved)
        return build_summary_tables(self.runs) | {"clipped": audit_details(self.routes)}


def build_summary_tables(runs: DataFrame) -> dict[str, DataFrame]:
    """Build the supporting tables that depend only on run metadata."""
    return {
        "notes": profile_notes(runs),
        "audit": audit_summary(runs),
        "profiles": learned_profiles(runs),
    }


def content_digest(column_expr: Callable[[str], Sql] = str) -> Sql:
    """Return an aggregate expression that checksums a run's route values, independent of row order."""
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    hash_inputs = ", ".join(
        f"{column_expr(column)}, {column_expr(column)} IS NULL" for column in HEADINGS
    )
    return f"bit_xor(xxhash64(row_no, {hash_inputs}))"


def ranked_routes(
    route_rows: DataFrame,
    planned_runs: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Return scored routes with ``columns``, plus run-level statistics in ``findings`` on each run's first row.

    The statistics are computed while the rows are partitioned for scoring, which avoids another shuffle. They always
    include ``route_count`` and ``ideals``. Requesting ``clipped`` adds ``fences`` and ``clipped_counts``,
    ``leaders`` adds the medians and counts of the top routes per driver, and ``digest`` adds the run's checksum.
    Requesting ``score_range`` adds the run's score range to every route.
    """
    # Prefer arrays: on the remaining rows, Parquet writes one null per struct field but only one per array.
    aggregates = {"first_row": "min(row_no)", "route_count": "count(*)", **SCORE_RANGE}
    run_stats, medians = {"route_count": "route_count", "ideals": "ideals"}, {}
    if "clipped" in columns:
        aggregates |= CLIPPED_COUNTS
        run_stats |= {"fences": "fences", "clipped_counts": array(CLIPPED_COUNTS)}
    if "leaders" in columns:
        medians, counts = top_route_exprs_by_driver(
            "IF(driver_no IS NULL, NULL, {}_quartiles[2])"
        )
        aggregates |= counts
        run_stats["leaders"] = struct(
            medians=array(f"{name}[0]" for name in medians), counts=array(counts)
        )
    if "digest" in columns:
        aggregates["digest"], run_stats["digest"] = (
            content_digest(while_scoring),
            "digest",
        )

    def add_run_stats(routes: DataFrame, per_upload: GroupStrategy) -> DataFrame:
        return with_columns(
            per_upload.with_quantiles(routes, medians, [MEDIAN], **aggregates),
            score_range="struct(low, high)",
            findings=f"IF(row_no = first_row, {struct(**run_stats)}, NULL)",
        )

    route_columns = [column for column in columns if column not in run_stats]
    return score(
        route_rows, planned_runs, (*route_columns, "findings"), add_run_stats
    ).drop("route_count")


def build_run_metadata(planned_runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Combine each run's settings with its run-level statistics from :func:`ranked_routes`, if any."""
    audit_tables = (
        {"previews": audit_previews(audit_details(routes))}
        if "clipped" in routes.columns
        else {}
    )
    runs = cogroup_by_key(
        "upload_id",
        settings=planned_runs.selectExpr(*_SETTINGS_COLUMNS, "ideals AS supplied"),
        findings=routes.filter("findings.route_count > 0").select(
            "upload_id", "findings.*"
        ),
        **audit_tables,
    )
    runs = with_columns(runs, settings="settings[0]", findings="get(findings, 0)")
    runs = runs.select("upload_id", "settings.*", "findings.*", *audit_tables)
    return with_columns(
        runs,
        ideals="coalesce(ideals, supplied)",
        route_count="coalesce(route_count, 0)",
    ).drop("supplied")


def score_runs(
    route_rows: DataFrame,
    planned_runs: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> ScoredRuns:
    """Score planned runs and materialize them as scratch tables with the requested route ``columns``."""
    settings = materialize(planned_runs)
    routes = materialize(ranked_routes(route_rows, settings, columns))
    return ScoredRuns(materialize(build_run_metadata(settings, routes)), routes)


def with_warnings(runs: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Add a ``warnings`` column listing non-fatal scoring issues. Requires runs with resolved ideals."""
    has_term = f"""(array_contains(scaled, key)
        OR (key = {literal(HEADINGS["match_score"])} AND {HAS_USABLE_IDEAL}))"""
    is_unused_weight = f"{normalized_weight('weights[key]', '_kept.total', '_kept.count')} > 0 AND NOT {has_term}"
    weight_warning_code = case_when(
        (f"NOT {is_available_component('key')}", "WEIGHT_DROPPED"),
        (is_unused_weight, "IDLE_WEIGHT"),
    )
    weight_warnings = f"transform(map_keys(weights), key -> {struct(warning=weight_warning_code, subject='key')})"
    checks = [
        *(
            ("NO_PENETRATION_INPUT", f"NOT {has(c)}", literal(HEADINGS[c]))
            for c in PENETRATION_INPUTS
        ),
        (
            "UNKNOWN_PRESET",
            f"NOT ({' OR '.join(['false', *map(is_preset, presets)])})",
            "preset",
        ),
        (
            "DRIVER_UNAVAILABLE",
            f"profile_mode = '{DYNAMIC_MODE}' AND driver_no IS NULL",
            "driver",
        ),
    ]
    settings_warnings = array(
        struct(
            warning=case_when((condition, warning)), subject=f"coalesce({subject}, '')"
        )
        for warning, condition, subject in checks
    )
    warnings = f"filter(concat({weight_warnings}, {settings_warnings}), finding -> finding.warning IS NOT NULL)"
    return with_columns(
        with_columns(runs, _kept=available_weight_totals("weights")), warnings=warnings
    ).drop("_kept")
