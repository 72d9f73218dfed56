"""Parse the raw text cells of route reports and campaign files into typed columns."""

from datetime import date

from pyspark.sql import DataFrame

from doordrop.categories import category_matches
from doordrop.functions.cells import (
    MIN_YEAR,
    MAX_YEAR,
    formatted_number,
    identifier,
    moment,
    plain_number,
    valid_year_or_null,
)
from doordrop.functions.sql import EPSILON, with_columns, case_when, literal
from doordrop.schema import IDENTIFIERS, MAILING_MEASURES, NUMERIC_COLUMNS, SHARES

# Spreadsheet serial dates count days from this epoch; numbers above the maximum aren't treated as serials.
_SERIAL_EPOCH = date(1899, 12, 30)
_MAX_DATE_SERIAL = 60_000
# Mail dates outside these years are treated as data entry errors.
_MAIL_YEAR_RANGE = (1678, 2261)


def clean_routes(route_rows: DataFrame, last_year: int = MAX_YEAR) -> DataFrame:
    """Parse the route columns present in ``route_rows``. No rows are dropped; invalid values become null."""
    input_columns = set(route_rows.columns)
    parse_exprs = {column: identifier(column) for column in IDENTIFIERS}
    parse_exprs |= {
        column: formatted_number(column)
        for column in NUMERIC_COLUMNS
        if column != "year_built"
    }
    routes = with_columns(
        route_rows,
        **{name: sql for name, sql in parse_exprs.items() if name in input_columns},
    )
    if "year_built" in input_columns:
        routes = parse_year_built(routes, last_year).drop("read_as")
    return routes


def convert_shares_to_fractions(routes: DataFrame) -> DataFrame:
    """Convert the share columns of cleaned routes to fractions where their ``category`` uses percentages."""
    divisor = (
        f"IF({category_matches(lambda category: category.shares_in_percent)}, 100D, 1D)"
    )
    return with_columns(
        routes,
        **{
            column: f"{column} / {divisor}"
            for column in routes.columns
            if column in SHARES
        },
    )


def parse_year_built(route_rows: DataFrame, last_year: int = MAX_YEAR) -> DataFrame:
    """Parse ``year_built`` from a year, serial date or date string, recording the detected format in ``read_as``."""
    is_year = f"_number BETWEEN {MIN_YEAR} AND {last_year}"
    max_serial = min(
        _MAX_DATE_SERIAL, (date(last_year + 1, 1, 1) - _SERIAL_EPOCH).days - EPSILON
    )
    is_serial = f"_number BETWEEN 1 AND {literal(max_serial)}"
    # The lambda disables whole-stage codegen for the projection that cleans all the columns. Otherwise Spark emits one
    # method of over 8,000 bytes, which the JVM never JIT-compiles; a standalone projection is split into small methods.
    number_expr = f"transform(array(year_built), cell -> {plain_number('cell')})[0]"
    parsed = with_columns(
        with_columns(route_rows, _number=number_expr),
        year_built=f"""int(CASE
            WHEN {is_year} THEN rint(_number)
            WHEN {is_serial} THEN year(date_add(DATE '{_SERIAL_EPOCH}', int(_number)))
            ELSE {valid_year_or_null(f"year({moment('year_built')})", last_year)}
        END)""",
    )
    detected_format = case_when(
        ("year_built IS NULL", None),
        (is_year, "year"),
        (is_serial, "serial"),
        otherwise="date",
    )
    return with_columns(parsed, read_as=detected_format).drop("_number")


def clean_mailings(mailings: DataFrame, strip_symbols: bool = False) -> DataFrame:
    """Parse campaign rows, renaming ``campaigns`` to ``geocode`` and ``in_homes_week`` to ``mailed_at``.

    Measures must be plain numbers, so ``$1,200`` becomes null unless ``strip_symbols`` is set.
    """
    parse_number = formatted_number if strip_symbols else plain_number
    parsed = with_columns(
        mailings,
        campaigns=identifier("campaigns"),
        **{column: parse_number(column) for column in (*MAILING_MEASURES, "response")},
        in_homes_week=moment("in_homes_week"),
    ).withColumnsRenamed({"campaigns": "geocode", "in_homes_week": "mailed_at"})
    min_year, max_year = _MAIL_YEAR_RANGE
    return with_columns(
        parsed,
        mailed_at=f"IF(year(mailed_at) BETWEEN {min_year} AND {max_year}, mailed_at, NULL)",
    )
