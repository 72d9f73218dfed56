"""Names and labels for files, columns and charts."""

from doordrop.functions.cells import trim_whitespace
from doordrop.functions.sql import Sql, case_when, literal

FILE_FORMATS = ("csv", "xlsx")


def _regexp_replace(text: Sql, pattern: str, replacement: str = "") -> Sql:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def file_format(path: Sql) -> Sql:
    """Detect ``csv`` or ``xlsx`` from the file extension (case-insensitive). Other extensions return null."""
    patterns = {name: literal(rf"(?i)\.{name}\z") for name in FILE_FORMATS}
    return case_when(
        *((f"{path} RLIKE {pattern}", name) for name, pattern in patterns.items())
    )


def file_stem(path: Sql) -> Sql:
    """Return the file name without its directory or extension. Leading dots don't start an extension."""
    return _regexp_replace(
        f"substring_index({path}, '/', -1)", r"(?s)^(\.*+.+)\.[^.]*\z", "$1"
    )


def driver_label(header: Sql) -> Sql:
    """Format a profile driver's header for use in a sentence by stripping leading ``$`` and trailing ``%``."""
    return trim_whitespace(_regexp_replace(trim_whitespace(header), r"^\$+|%\z"))


def snake_case(heading: Sql) -> Sql:
    """Convert to snake case, collapsing each run of characters other than ASCII letters and digits to ``_``."""
    return f"btrim({_regexp_replace(f'lower({heading})', '[^a-z0-9]+', '_')}, '_')"


def title_case(snake_name: Sql) -> Sql:
    """Convert a snake-case name to title case."""
    return f"initcap(replace({snake_name}, '_', ' '))"


def two_decimals(number: Sql) -> Sql:
    """Format a number to two decimal places, rounding half-even after removing floating-point noise."""
    return f"string(bround(cast({number} AS decimal(27, 9)), 2))"
