"""Column names, their file headers and report headings, and the input table schemas."""

# Maps route report columns to their headers in an uploaded file.
ROUTE_HEADERS = {
    "geocode": "Geocode",
    "zip_code": "Zip Code",
    "state_code": "State",
    "city": "City",
    "income": "$ Income",
    "home_value": "$ Home Value",
    "owner_occupied": "Owner Occupied",
    "year_built": "Median Year Structure Built",
    "house_count": "House Count",
    "house_penetration": "House Penetration%",
    "total_spend": "$ Total Spend",
    "total_visits": "Total Visits",
    "average_order": "$ Average Order",
    "distance_miles": "Distance",
    "vehicles_5": "5+ Vehicles",
    "vehicles_4": "% 4 Vehicles",
    "vehicles_3": "% 3 Vehicles",
    "vehicles_2": "% 2 Vehicles",
    "vehicles_1": "% 1 Vehicle",
    "vehicles_0": "% No Vehicle",
    "children": "% Children",
    "selected": "Selected",
    "customer_count": "Customer Count",
    "available": "Available",
    "potential": "Potential",
    "sfdu": "SFDU",
    "po_box_res": "PO Box Res",
    "seasonal": "Seasonal",
    "customer_penetration": "Customer Penetration%",
    "residence_count": "Residence Count",
    "business_count": "Business Count",
    "postal_rates": "Postal Rates",
    "addl_postage": "$ Add’l Postage",
    "renter_occupied": "%Renter Occupied",
    "mfdu": "MFDU",
    "trailers": "Trailers",
    "segment_name": "Segment Name",
    "residence": "Residence",
    "married": "% Married, Spouse Present",
    "revenue": "Revenue",
    "notes": "Notes",
}

# Maps campaign file columns to their headers. "Campaigns" holds the geocode that was mailed.
MAILING_HEADERS = {
    "campaigns": "Campaigns",
    "mailing_qty": "Mailing Qty",
    "ros": "RO's",
    "responded": "Responded",
    "revenue": "Revenue",
    "expense": "Expense",
    "in_homes_week": "In Homes Week Of",
    "response": "Response",
}

IDENTIFIERS = ("geocode", "zip_code")
DEMOGRAPHICS = ("income", "home_value", "owner_occupied", "year_built")
# Customer history columns. The top routes by one of these define the ideal customer profile.
DRIVERS = (
    "house_count",
    "house_penetration",
    "total_spend",
    "total_visits",
    "average_order",
)
PREDICTORS = (*DEMOGRAPHICS, *DRIVERS, "distance_miles")
VEHICLES = (
    "vehicles_5",
    "vehicles_4",
    "vehicles_3",
    "vehicles_2",
    "vehicles_1",
    "vehicles_0",
)
SHARES = (*VEHICLES, "children")
COUNTS = (
    "selected",
    "customer_count",
    "available",
    "potential",
    "sfdu",
    "po_box_res",
    "seasonal",
    "customer_penetration",
    "residence_count",
    "business_count",
)
NUMERIC_COLUMNS = (*PREDICTORS, *SHARES, *COUNTS)
PENETRATION_INPUTS = ("total_spend", "total_visits", "selected")
# Columns that can be clipped and scaled, and score components that can be weighted.
SCALABLE_COLUMNS = (*PREDICTORS, "penetration_score", "vehicle_score")
COMPONENTS = (*SCALABLE_COLUMNS, "match_score")
MAILING_MEASURES = ("mailing_qty", "ros", "responded", "revenue", "expense")

_DERIVED_HEADINGS = {
    "penetration_score": "Weighted Penetration Score",
    "vehicle_score": "Vehicle Density Score",
    "match_score": "Customer Profile Match Score",
    "composite_score": "Composite Score",
    "penetration_flag": "Penetration Flag",
    "status": "Status",
}

# Report headings for all scored route columns.
HEADINGS = ROUTE_HEADERS | _DERIVED_HEADINGS
HEADINGS |= {
    f"{column}_norm": f"{HEADINGS[column]}_Norm" for column in SCALABLE_COLUMNS
}

# Report headings for the campaign results that the ROI job adds to a route.
RESULT_HEADINGS = {
    "times_mailed": "Times Mailed To",
    "mailing_qty": "Overall Mailing Qty",
    "ros": "Overall RO's",
    "responded": "Overall Responded",
    "revenue": "Overall Revenue",
    "expense": "Overall Expense",
    "last_mailed": "Most Recent Mailed To",
    "response_rate": "Response Rate",
    "roas": "Overall ROAS",
    "response_pct": "Response Rate %",
}


def headings(columns: tuple[str, ...]) -> list[str]:
    """Return the report headings for the given route columns, preserving order."""
    return [HEADINGS[column] for column in columns]


def _string_fields_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


_JOB_FIELDS = (
    "kind string, parent_id bigint, category string, preset string, input_ref string, "
    "job_spec string, created_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "uploads": (
        f"upload_id bigint, {_JOB_FIELDS}, headers array<string>, job_status string, "
        "attempts int, max_attempts int, locked_until timestamp_ntz"
    ),
    "route_rows": f"upload_id bigint, row_no bigint, {_string_fields_ddl(ROUTE_HEADERS)}",
    "mailings": f"upload_id bigint, {_string_fields_ddl(MAILING_HEADERS)}, received_at timestamp_ntz",
    "inbox_files": f"file_id bigint, {_JOB_FIELDS}, file_bytes binary",
    "scenarios": (
        "scenario_id bigint, upload_id bigint, target_sum double, min_weight double, "
        "max_weight double, step_size double"
    ),
    "scenario_weights": (
        "scenario_id bigint, place int, component string, weight double, is_locked boolean"
    ),
    "run_pairs": "pair_id bigint, original_id bigint, current_id bigint, float_tolerance double",
    "preset_weights": (
        "category string, preset string, preset_no int, component string, weight double"
    ),
    "report_layouts": "category string, heading string, place int",
}
