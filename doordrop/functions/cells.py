"""Parse spreadsheet cell text as an identifier, number or date. Invalid values become null."""

import string

from doordrop.functions.sql import Sql, literal

MIN_YEAR = 1800
MAX_YEAR = 2028

# Number formatting symbols used in reports.
_NUMBER_SYMBOLS = ",$%"
_ISO_DATETIME = r"^\s*\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\s*\z"
_MONTH_FIRST_DATE = r"^\s*(\d\d?)/(\d\d?)/(\d{4})\s*\z"
_ZERO_FRACTION = r"^(\d+)\.0+\z"


def trim_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({text}, {literal(string.whitespace)})"


def identifier(text: Sql) -> Sql:
    """Trim a geocode or ZIP code and strip the ``.0`` suffix added by spreadsheets. Empty values become null."""
    trimmed = trim_whitespace(text)
    return f"""CASE
        WHEN contains({text}, '.') THEN regexp_replace({trimmed}, {literal(_ZERO_FRACTION)}, '$1')
        WHEN {trimmed} != '' THEN {trimmed}
    END"""


def finite_or_null(number: Sql) -> Sql:
    """Replace NaN and infinity with null.

    Taking the value modulo infinity preserves finite numbers and turns the rest into NaN, so
    ``number`` is evaluated only once.
    """
    return f"nanvl(({number}) % double('Infinity'), NULL)"


def plain_number(text: Sql, ignoring: str = "") -> Sql:
    """Parse a finite decimal number with optional sign and exponent, after removing the characters in ``ignoring``.

    A cast alone would also accept ``12d``, ``5f`` and ``0x1p3``, so a character check rejects them first.
    """
    # Listing the characters individually lets the regex compile to a single table lookup.
    pattern = literal(rf"^[{string.digits}{string.whitespace}{ignoring}.eE+-]+\z")
    cleaned = text
    for symbol in ignoring:
        cleaned = f"replace({cleaned}, {literal(symbol)})"
    return f"IF({text} RLIKE {pattern}, {finite_or_null(f'try_cast({cleaned} AS double)')}, NULL)"


def formatted_number(text: Sql) -> Sql:
    """Parse a number that may include formatting, such as ``$72,000`` or ``4.2%``."""
    return plain_number(text, ignoring=_NUMBER_SYMBOLS)


def moment(text: Sql) -> Sql:
    """Parse yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or M/d/yyyy as ``timestamp_ntz``. Invalid dates become null."""
    month_first = literal(_MONTH_FIRST_DATE)
    return f"""try_cast(CASE
        WHEN {text} RLIKE {literal(_ISO_DATETIME)} THEN {text}
        WHEN {text} RLIKE {month_first} THEN regexp_replace({text}, {month_first}, '$3-$1-$2')
    END AS timestamp_ntz)"""


def valid_year_or_null(number: Sql, max_year: int = MAX_YEAR) -> Sql:
    """Round half-even to a whole year, returning null outside the plausible range of construction years."""
    year = f"rint({number})"
    return f"IF({year} >= {MIN_YEAR} AND {year} <= {max_year}, {year}, NULL)"
