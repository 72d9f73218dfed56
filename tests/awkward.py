"""Generate edge-case uploads that fit the table schemas. All data, including malformed values, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from doordrop.categories import DYNAMIC_MODE, FIXED_MODE, PRESETS_WITH_HISTORY
from doordrop.schema import (
    COMPONENTS,
    DRIVERS,
    MAILING_HEADERS,
    MAILING_MEASURES,
    NUMERIC_COLUMNS,
    ROUTE_HEADERS,
    headings,
)
from tests.helpers import make_campaign, make_report

INVALID_NUMBERS = (
    *(
        None,
        "",
        " ",
        "n/a",
        "#DIV/0!",
        "NaN",
        "inf",
        "-Infinity",
        "12d",
        "5f",
        "0x1p3",
        "(5)",
        "1e999",
        "１２",
    ),
    *("1.2.3", "--1", "1 2", ".", "e5", "\x0112", "12\N{NO-BREAK SPACE}", "$", "1_000"),
)
EDGE_CASE_NUMBERS = (
    "0",
    "-0",
    "-7",
    "1e6",
    " 12\t",
    "$1,200.50",
    "4.2%",
    ".5",
    "5.",
    "+3",
    "39999.5",
    "$ 40,000",
    "1,e2",
)
DATES = (
    *(
        "2004-06-01",
        " 2026-03-08 02:30:00\n",
        "6/1/2004",
        "12/31/2025",
        "2003-02-30",
        "13/1/2004",
        "2004-6-1",
    ),
    *(
        "1677-12-31",
        "2262-01-01",
        "2026-01-04",
        "2026-01-05",
        "2026-01-05T10:00:00",
        "2026-01-05 10:61:00",
    ),
)
YEARS = (
    "1998",
    "1994.5",
    "1995.5",
    "35000",
    "1799",
    "2028.4",
    "60000",
    "0",
    "1,984",
    "1800",
    "2028",
    *DATES,
)
KEYS = (
    None,
    "",
    " ",
    "100",
    "100.0",
    " 100.00 ",
    "0100",
    "100.5",
    "a1",
    "A1",
    "ü\N{GRINNING FACE}",
    'q"<&>',
)
TEXTS = (
    None,
    "",
    "Elm",
    "elm ",
    'a,"b"\r\nc\\',
    "<&>",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "[x]",
    "12",
)
INVALID_SPECS = (
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    '{"weights": {"$ Income": 1}} x',
    '{"weights": {"$ In',
    "7",
)

_FIRST_ID = 900_000


def make_edge_case_tables(seed: int = 0, reports: int = 48) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    report_ids = list(range(_FIRST_ID, _FIRST_ID + reports))
    campaign_ids = [upload_id + reports for upload_id in report_ids[: reports // 2]]
    unknown_id = _FIRST_ID - 1
    scenarios = [
        {"scenario_id": n, "upload_id": rng.choice([*report_ids, None, unknown_id])}
        for n in report_ids
    ]
    return {
        "uploads": [_random_report(rng, n) for n in report_ids]
        + [_random_campaign(rng, n, [*report_ids, None, n]) for n in campaign_ids],
        "route_rows": [
            row
            for n in (*report_ids, unknown_id, campaign_ids[0])
            for row in _routes(rng, n)
        ],
        "mailings": [
            row
            for n in (*campaign_ids, unknown_id, report_ids[0])
            for row in _random_mailings(rng, n)
        ],
        "scenarios": scenarios,
        "scenario_weights": [
            {
                "scenario_id": n,
                "place": 1,
                "component": name,
                "weight": weight * rng.choice((1, 1, 3, 0, -1)),
            }
            for n in report_ids[1:]
            for name, weight in _random_weights(rng).items()
        ],
        "run_pairs": [
            {
                "pair_id": n,
                "original_id": n,
                "current_id": rng.choice((n, unknown_id, *rng.sample(report_ids, 6))),
                "float_tolerance": rng.choice((None, 0.0, 50.0)),
            }
            for n in report_ids
        ],
    }


def _biased_choice(rng: random.Random, default, *alternatives):
    return default if rng.random() < 0.92 else rng.choice(alternatives)


def _random_weights(rng: random.Random) -> dict[str, float]:
    names = rng.sample(
        [*headings(COMPONENTS), "City", "% Children", "$ income"],
        rng.choice((1, 2, 6, 12)),
    )
    amounts = [rng.choice((0, 1, 2, 3, 5, 7, -1)) for _ in names[1:]]
    return {
        name: amount / 41
        for name, amount in zip(names, [41 - sum(amounts), *amounts], strict=True)
    }


def _random_report(rng: random.Random, upload_id: int) -> dict:
    headers = [header for header in ROUTE_HEADERS.values() if rng.random() < 0.98]
    missing_headers = rng.choice(
        ([], [], [], headings(DRIVERS), ["$ Total Spend"], ["Selected", "% Children"])
    )
    extra_headers = rng.sample(
        [
            None,
            "City",
            "Status",
            "$ Home Value_Norm",
            "Weighted Penetration Score",
            'a"b',
            "İx",
        ],
        2,
    )
    limits = {
        "min_income": 20,
        "max_income": 90,
        "max_distance": 70.5,
        "min_owner": 0,
        "max_penetration": 40,
    }
    ideals = {
        "$ Income": 60,
        "Distance": 0,
        "Median Year Structure Built": 1994.5,
        "% Children": 0.2,
        "City": 1,
    }
    spec = {
        "weights": _biased_choice(
            rng,
            _random_weights(rng),
            {"$ Income": "1"},
            {"$ Income": 0.98},
            [1],
            {"Nope": 1},
        ),
        "failFilters": {
            name: rng.choice((limit, None, str(limit), True))
            for name, limit in limits.items()
        },
        "profile": {
            "mode": rng.choice(
                (
                    FIXED_MODE,
                    DYNAMIC_MODE,
                    _biased_choice(rng, DYNAMIC_MODE, "", "dynamic", None, 3),
                )
            ),
            "driver": _biased_choice(
                rng, rng.choice(headings(DRIVERS)), None, " $$ Spend %% ", "Selected"
            ),
            "idealValues": {
                name: _biased_choice(rng, ideal, -5, 1500, "60", None)
                for name, ideal in ideals.items()
            },
        },
        "clientName": rng.choice((" Elm & Sons\n", " \t", None, 5)),
        "originalName": rng.choice(
            ("a/b.c/d.e.csv", ".hidden", "..a.b", "name.", "dir/", "", None)
        ),
    }
    return make_report(
        upload_id,
        kind=rng.choice(("score", None, "", " roi")),
        category=_biased_choice(
            rng, rng.choice(("Home Services", "Automotive")), None, "automotive"
        ),
        preset=rng.choice(
            ("Manual", "Manual", "No History", *PRESETS_WITH_HISTORY, None, "Other")
        ),
        input_ref=_biased_choice(
            rng, "in/report.CSV", "in/report.xlsx", "in/report.csv ", "in/csv"
        ),
        job_spec=_biased_choice(rng, json.dumps(spec), *INVALID_SPECS),
        created_at=datetime(2026, 1, 1) + timedelta(days=rng.randrange(3)),
        headers=_biased_choice(
            rng,
            [
                header
                for header in headers + extra_headers
                if header not in missing_headers
            ],
            None,
            [],
            headers,
        ),
        job_status=rng.choice(("QUEUED", "RUNNING", "RUNNING", "queued", "FAILED")),
        attempts=rng.randrange(5),
        locked_until=rng.choice((None, datetime(2026, 12, 31), datetime(2027, 1, 1))),
    )


def _random_campaign(rng: random.Random, upload_id: int, parent_ids: list) -> dict:
    return make_campaign(
        upload_id,
        rng.choice(parent_ids),
        kind=rng.choice(("roi", "ROI")),
        job_spec=_biased_choice(rng, None, *INVALID_SPECS),
        headers=_biased_choice(
            rng,
            [*MAILING_HEADERS.values(), None],
            None,
            list(MAILING_HEADERS.values())[1:],
        ),
    )


def _number(rng: random.Random) -> str | None:
    valid_number = str(round(rng.uniform(0, 100), rng.randrange(3)))
    return _biased_choice(
        rng, _biased_choice(rng, valid_number, *INVALID_NUMBERS), *EDGE_CASE_NUMBERS
    )


def _random_key(rng: random.Random) -> str | None:
    return rng.choice((rng.choice(KEYS), f"R{rng.randrange(25)}"))


def _routes(rng: random.Random, upload_id: int) -> list[dict]:
    constant_columns = {
        name: rng.choice((None, "7")) for name in rng.sample(NUMERIC_COLUMNS, 3)
    }
    return [
        {name: rng.choice(TEXTS) for name in ROUTE_HEADERS}
        | {name: _number(rng) for name in (*NUMERIC_COLUMNS, "revenue")}
        | {
            "geocode": _random_key(rng),
            "zip_code": _random_key(rng),
            "year_built": rng.choice(YEARS),
        }
        | constant_columns
        | {"upload_id": upload_id, "row_no": 3 * row_index}
        for row_index in range(rng.choice((0, 1, 2, 5, 12, 30, 70)))
    ]


def _random_mailings(rng: random.Random, upload_id: int) -> list[dict]:
    lines = [
        {name: _number(rng) for name in (*MAILING_MEASURES, "response")}
        | {
            "upload_id": upload_id,
            "campaigns": _random_key(rng),
            "in_homes_week": rng.choice((*DATES, None)),
        }
        | {"received_at": datetime(2025, 1, 1) + timedelta(hours=rng.randrange(20_000))}
        for _ in range(rng.choice((0, 3, 40)))
    ]
    return lines + lines[:2]
