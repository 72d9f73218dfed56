"""Penetration and vehicle scores, derived from each route's own columns before any scaling."""

from doordrop.categories import USES_VEHICLE_SCORE
from doordrop.functions.cells import finite_or_null
from doordrop.functions.sql import struct, total
from doordrop.operators.specs import has
from doordrop.schema import VEHICLES

# Weights applied to the share of households with each vehicle count.
VEHICLE_POINTS = {
    "vehicles_5": 5,
    "vehicles_4": 4,
    "vehicles_3": 3,
    "vehicles_2": 2,
    "vehicles_1": 1,
    "vehicles_0": -5,
}

# Spend plus visits per selected address. An undefined ratio defaults to 0 and is included in scaling.
PENETRATION_SCORE = f"coalesce({finite_or_null('try_divide(total_spend + total_visits, selected)')}, 0D)"

# Upload-level columns that routes need for the vehicle score.
VEHICLE_CONTEXT = (
    "category",
    f"{struct(**{column: has(column) for column in VEHICLES})} AS reported",
)

# A column missing from the file contributes 0, but a null in an existing column makes the score null.
_VEHICLE_TERMS = (
    f"IF(reported.{name}, {weight} * {name}, 0D)"
    for name, weight in VEHICLE_POINTS.items()
)
VEHICLE_SCORE = f"IF({USES_VEHICLE_SCORE}, {total(_VEHICLE_TERMS)}, NULL)"
