"""Parse each upload's JSON spec into typed job parameters."""

from pyspark.sql import DataFrame

from doordrop.functions.cells import trim_whitespace
from doordrop.functions.labels import file_stem
from doordrop.functions.sql import Sql, with_columns, with_column_no_pushdown, literal
from doordrop.schema import HEADINGS

LIMITS = ("min_income", "max_income", "max_distance", "min_owner", "max_penetration")

IS_ROI = r"coalesce(kind RLIKE '(?i)^roi\\z', false)"

# Matches JSON escapes, capturing unpaired surrogates in separate groups.
_JSON_ESCAPE_PATTERN = (
    r"(?i)(\\[^u]|\\ud[89ab]\w\w\\ud[c-f]\w\w)|(\\)(ud[89a-f]\p{XDigit}{2})"
)


def filter_score_uploads(uploads: DataFrame) -> DataFrame:
    """Return the route reports, i.e. uploads not marked as campaign files."""
    return uploads.filter(f"NOT {IS_ROI}")


def filter_roi_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads marked as campaign (ROI) files."""
    return uploads.filter(IS_ROI)


def has(column: str) -> Sql:
    """Check whether an upload's headers include a route column. A missing column differs from a blank one."""
    return f"coalesce(array_contains(headers, {literal(HEADINGS[column])}), false)"


def parse_specs(uploads: DataFrame) -> DataFrame:
    """Replace ``job_spec`` with typed parameter columns and add a report label.

    A missing spec is treated as an empty object. ``spec_ok`` is false if the text isn't a JSON object.
    Values of the wrong JSON type are treated as missing, and no defaults are applied. Unpaired
    surrogate escapes don't encode a character, so they are preserved as literal text.
    """
    spec_json = "coalesce(nullif(job_spec, ''), '{}')"
    # The parser ignores trailing text after the first value. To detect it, wrap the spec in an array
    # followed by its hash: the hash is the second element only if the spec is exactly one value.
    escaped_json = (
        f"regexp_replace({spec_json}, {literal(_JSON_ESCAPE_PATTERN)}, '$1$2$2$3')"
    )
    wrapped = with_column_no_pushdown(
        uploads,
        "_framed",
        f"""try_parse_json(concat('[', {escaped_json}, ',"', md5({spec_json}), '"]'))""",
    )
    is_single_value = f"try_variant_get(_framed, '$[1]', 'string') = md5({spec_json})"
    specs = with_columns(
        wrapped, _spec=f"IF({is_single_value}, try_variant_get(_framed, '$[0]'), NULL)"
    )
    file_name = f"coalesce(nullif({_spec_string('originalName')}, ''), input_ref)"
    parsed = with_columns(
        specs,
        job_mode=f"IF({IS_ROI}, 'roi', 'score')",
        spec_ok="try_cast(_spec AS map<string, variant>) IS NOT NULL",
        weights=_spec_number_map("weights"),
        **{limit: _number(_spec_field(f"failFilters.{limit}")) for limit in LIMITS},
        profile_mode=_spec_string("profile.mode"),
        driver=_spec_string("profile.driver"),
        ideal_values=_spec_number_map("profile.idealValues"),
        report_label=f"coalesce(nullif({trim_whitespace(_spec_string('clientName'))}, ''), {file_stem(file_name)})",
    )
    return parsed.selectExpr(
        "* EXCEPT (job_spec, _framed, _spec)",
        "size(weights) AS weight_count",
        f"{weight_total('weights')} AS weight_sum",
    )


def weight_total(weights: Sql) -> Sql:
    """Sum the values of a weight map."""
    return f"aggregate(map_values({weights}), 0D, (so_far, weight) -> so_far + weight)"


def _spec_field(path: str) -> Sql:
    return f"try_variant_get(_spec, '$.{path}')"


def _number(value: Sql) -> Sql:
    """Cast to double via JSON text to accept only numbers; a direct cast would also accept "5" and true."""
    return f"try_cast(to_json({value}) AS double)"


def _spec_string(path: str) -> Sql:
    return f"IF(schema_of_variant({_spec_field(path)}) = 'STRING', string({_spec_field(path)}), NULL)"


def _spec_number_map(path: str) -> Sql:
    """Extract the numeric entries of a JSON object as a non-null map."""
    entries = f"try_cast({_spec_field(path)} AS map<string, variant>)"
    numbers = f"transform_values({entries}, (name, value) -> {_number('value')})"
    return f"coalesce(map_filter({numbers}, (name, value) -> value IS NOT NULL), map())"
