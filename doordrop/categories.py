"""Supported business categories and their scoring configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from doordrop.functions.sql import Sql, lookup, is_in_null_safe
from doordrop.schema import DEMOGRAPHICS, DRIVERS, VEHICLES

DEFAULT_PRESET = "Manual"
# A profile can't be learned without customer history, so this preset uses fixed ideal values.
NO_HISTORY_PRESET = "No History"
PRESETS_WITH_HISTORY = ("History + Suppression", "History, No Suppression")
HISTORY_COLUMNS = (*DRIVERS, "selected")

FIXED_MODE = "Fixed Standard"
DYNAMIC_MODE = "Dynamic (from file)"


@dataclass(frozen=True)
class Category:
    """Validation, scoring and export settings for a business category's reports."""

    name: str
    required: tuple[str, ...]
    attributes: tuple[str, ...]
    derived_scores: tuple[str, ...]
    shares_in_percent: bool
    exports_clipped_rows: bool


CATEGORIES = (
    Category(
        name="Home Services",
        required=(*DEMOGRAPHICS, "distance_miles"),
        attributes=(*DEMOGRAPHICS, "distance_miles"),
        derived_scores=("penetration_score", "match_score"),
        shares_in_percent=False,
        exports_clipped_rows=False,
    ),
    Category(
        name="Automotive",
        required=("distance_miles", "income", "owner_occupied", *VEHICLES),
        attributes=(
            "income",
            "home_value",
            "owner_occupied",
            "distance_miles",
            "vehicle_score",
            "children",
        ),
        derived_scores=("penetration_score", "vehicle_score", "match_score"),
        shares_in_percent=True,
        exports_clipped_rows=True,
    ),
)


def category_matches(predicate: Callable[[Category], bool]) -> Sql:
    """Check whether the row's ``category`` is known and satisfies ``predicate``."""
    return is_in_null_safe(
        "category", [category.name for category in CATEGORIES if predicate(category)]
    )


def category_value(getter: Callable[[Category], object]) -> Sql:
    """Map the row's ``category`` to the constant returned by ``getter``, or null if the category is unknown."""
    return lookup(
        "category", {category.name: getter(category) for category in CATEGORIES}
    )


KNOWN_CATEGORY = is_in_null_safe("category", [category.name for category in CATEGORIES])
USES_VEHICLE_SCORE = category_matches(
    lambda category: "vehicle_score" in category.derived_scores
)
