"""Validate uploads. Rejected uploads are returned as rows with an error code instead of failing the job."""

from pyspark.sql import DataFrame

from doordrop.categories import (
    HISTORY_COLUMNS,
    PRESETS_WITH_HISTORY,
    KNOWN_CATEGORY,
    category_value,
)
from doordrop.errors import ErrorCode
from doordrop.functions.labels import file_format
from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    with_column_no_pushdown,
    case_when,
    literal,
    is_in_null_safe,
)
from doordrop.operators.eligibility import LIMIT_COLUMNS
from doordrop.operators.joins import SaltedJoin
from doordrop.operators.specs import (
    has,
    parse_specs,
    filter_roi_uploads,
    filter_score_uploads,
    weight_total,
)
from doordrop.operators.weights import is_available_component, weights_error
from doordrop.schema import DRIVERS, MAILING_HEADERS, MAILING_MEASURES, headings

AVAILABLE_DRIVERS = f"array_intersect({literal(headings(DRIVERS))}, headers)"

_UNKNOWN_CATEGORY_ERROR = case_when(
    (f"NOT {KNOWN_CATEGORY}", ErrorCode.UNKNOWN_CATEGORY)
)
_INVALID_SPEC_ERROR = case_when(("NOT spec_ok", ErrorCode.WORKER_ERROR))
_CAMPAIGN_HEADERS = [
    MAILING_HEADERS[column] for column in ("campaigns", *MAILING_MEASURES)
]


def validate(uploads: DataFrame) -> DataFrame:
    """Validate report headers and list available drivers and disabled filters. Requires a ``row_count`` column."""
    reports = with_columns(
        filter_score_uploads(uploads),
        error_code=f"coalesce({_UNKNOWN_CATEGORY_ERROR}, {_file_error(uploads)})",
    )
    disabled_filters = (
        f"IF({has(column)}, NULL, '{limit}')" for limit, column in LIMIT_COLUMNS.items()
    )
    result_exprs = {
        "missing_columns": _missing_columns("preset"),
        "available_drivers": AVAILABLE_DRIVERS,
        "disabled_filters": f"array_compact({array(disabled_filters)})",
        "row_count": "coalesce(row_count, 0)",
    }
    return reports.selectExpr(
        "upload_id",
        "error_code",
        f"error_code IS NULL AND size({result_exprs['missing_columns']}) = 0 AS ok",
        *(
            f"IF(error_code IS NULL, {sql}, NULL) AS {name}"
            for name, sql in result_exprs.items()
        ),
    )


def validate_reports(uploads: DataFrame) -> DataFrame:
    """Return route reports with their parsed specs and an ``error_code``, which is null if they can be scored.

    ``missing_columns`` and ``weight_sum`` are populated only for the corresponding error codes.
    """
    error_exprs = [
        _INVALID_SPEC_ERROR,
        _UNKNOWN_CATEGORY_ERROR,
        _file_error(uploads),
        settings_error("preset", "weights"),
    ]
    jobs = parse_specs(filter_score_uploads(uploads))
    return with_columns(
        with_column_no_pushdown(
            jobs, "error_code", f"coalesce({', '.join(error_exprs)})"
        ),
        accepted="error_code IS NULL",
        missing_columns=(
            f"IF(error_code = '{ErrorCode.MISSING_COLUMNS}', {_missing_columns('preset')}, NULL)"
        ),
        weight_sum=f"IF(error_code = '{ErrorCode.WEIGHTS_SUM}', weight_sum, NULL)",
    )


def accepted_reports(uploads: DataFrame) -> DataFrame:
    """Return the route reports that pass validation, with their parsed specs."""
    return validate_reports(uploads).filter("accepted")


def settings_error(preset: Sql, weights: Sql) -> Sql:
    """Return the error code expression for a readable report given a preset and weights map; null if valid."""
    no_scorable_weights = f"NOT exists(map_keys({weights}), component -> {is_available_component('component')})"
    return f"""coalesce(
        {case_when((f"size({_missing_columns(preset)}) > 0", ErrorCode.MISSING_COLUMNS))},
        {weights_error(f"size({weights})", weight_total(weights))},
        {case_when((no_scorable_weights, ErrorCode.NO_SCORABLE_WEIGHTS))})"""


def validate_campaigns(uploads: DataFrame, runs: DataFrame) -> DataFrame:
    """Validate campaign files against their parent ``runs``, adding an ``error_code`` that is null if valid.

    ``category``, ``headers`` and ``report_label`` come from the parent run, since it determines
    the layout of the ROI report.
    """
    parent_runs = runs.selectExpr(
        "upload_id AS parent_id",
        f"struct(category, headers, report_label, {has('geocode')} AS has_geocode) AS parent",
    )
    campaign_files = filter_roi_uploads(uploads)
    jobs = SaltedJoin("parent_id", campaign_files)(
        parse_specs(campaign_files), parent_runs, "upload_id", "left"
    )
    has_missing_headers = (
        f"size(array_except({literal(_CAMPAIGN_HEADERS)}, headers)) > 0"
    )
    error_code = f"""coalesce(
        {case_when(("parent_id IS NULL", ErrorCode.ROI_NO_PARENT))},
        {_INVALID_SPEC_ERROR},
        {case_when(("parent.has_geocode IS NULL", ErrorCode.RANKED_NOT_FOUND))},
        {_file_error(uploads)},
        {case_when((f"{has_missing_headers} OR NOT parent.has_geocode", ErrorCode.ROI_MERGE_FAILED))})"""
    return with_columns(jobs, error_code=error_code).selectExpr(
        "upload_id",
        "parent_id",
        "error_code IS NULL AS accepted",
        "error_code",
        "created_at",
        "parent.category",
        "parent.headers",
        "parent.report_label",
    )


def _file_error(uploads: DataFrame) -> Sql:
    """Use ``read_error`` for files decoded by this library; otherwise infer the error from headers and file format."""
    if "read_error" in uploads.columns:
        return "read_error"
    return case_when(
        ("headers IS NULL", ErrorCode.FILE_NOT_FOUND),
        (f"{file_format('input_ref')} IS NULL", ErrorCode.UNSUPPORTED_FILE),
    )


def _missing_columns(preset: Sql) -> Sql:
    required_headings = category_value(lambda category: headings(category.required))
    history_headings = f"IF({is_in_null_safe(preset, PRESETS_WITH_HISTORY)}, {literal(headings(HISTORY_COLUMNS))}, array())"
    return f"array_except(concat({required_headings}, {history_headings}), headers)"
