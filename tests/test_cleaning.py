"""Test cell parsing, job spec parsing and label formatting. All malformed inputs are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest

from doordrop.functions import cells, labels
from doordrop.functions.sql import literal
from doordrop.operators.cleaning import clean_mailings, parse_year_built
from doordrop.plans.intake import parse_job_specs
from doordrop.sources.tables import Tables
from tests.awkward import INVALID_NUMBERS
from tests.helpers import column, make_mailing, make_report, rows, write_tables

EXAMPLES = {
    cells.formatted_number: {
        "$72,000": 72000,
        "4.2%": 4.2,
        " 6.5E4\n": 65000,
        "-.5": -0.5,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    cells.plain_number: {
        "12": 12,
        "\t+5. ": 5,
        "1e308": 1e308,
        "$1,200": None,
        "1,200": None,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    cells.identifier: {
        "19601.0": "19601",
        " 01234.00\n": "01234",
        "19601C001": "19601C001",
        "1.5": "1.5",
        " ": None,
    },
    cells.moment: {
        "2004-06-01": datetime(2004, 6, 1),
        " 2026-03-08 02:30:00 ": datetime(2026, 3, 8, 2, 30),
        "6/1/2004": datetime(2004, 6, 1),
        **dict.fromkeys(
            (
                "2003-02-30",
                "13/1/2004",
                "2004-6-1",
                "2004",
                "2004-06-01 24:00:00",
                "6/1/04",
            )
        ),
    },
    labels.file_stem: {
        "a/b.c/d.e.csv": "d.e",
        ".hidden": ".hidden",
        "..a.b": "..a",
        "name.": "name",
        "...": "...",
    },
    labels.file_format: {
        "a.CSV": "csv",
        "a.xlsx": "xlsx",
        "a.csv\n": None,
        "a.xls": None,
    },
    labels.driver_label: {
        "$ Total Spend": "Total Spend",
        "House Penetration%": "House Penetration",
        " $$a%% ": "a%",
    },
    labels.snake_case: {
        "$ Home Value": "home_value",
        "%": "",
        "RO's": "ro_s",
        "a__b": "a_b",
    },
    labels.title_case: {
        "home_value": "Home Value",
        "5_vehicles": "5 Vehicles",
        "2nd": "2nd",
    },
    labels.two_decimals: {
        0.125: "0.12",
        0.135: "0.14",
        0.1250000000001: "0.12",
        -0.001: "0.00",
        1.0: "1.00",
    },
}


@pytest.mark.parametrize("formula", EXAMPLES, ids=lambda formula: formula.__name__)
def test_sql_expression_returns_expected_values(spark, formula):
    input_df = spark.createDataFrame(pa.table({"cell": list(EXAMPLES[formula])}))
    assert (
        dict(input_df.selectExpr("cell", formula("cell")).collect())
        == EXAMPLES[formula]
    )


def test_sql_literals_round_trip(spark):
    values = [
        "RO's",
        "back\\slash \\n",
        'two\n"lines"',
        0.1,
        1e-300,
        7,
        True,
        None,
        ["a"],
        {"k": 1.5},
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_year_built_uses_first_matching_rule(spark):
    expected = {
        "1998": (1998, "year"),
        "1994.5": (1994, "year"),
        "35000": (1995, "serial"),
        "1799": (1904, "serial"),
        "2031": (1905, "serial"),
        "2030": (2030, "year"),
        "2004-06-01": (2004, "date"),
        **dict.fromkeys(
            ("0", "60000", "1,984", "2003-02-30", "junk", None), (None, None)
        ),
    }
    input_df = spark.createDataFrame(
        pa.table({"cell": list(expected), "year_built": list(expected)})
    )
    years = parse_year_built(input_df, last_year=2030).collect()
    assert {row.cell: (row.year_built, row.read_as) for row in years} == expected


def test_clean_mailings_strips_symbols_only_when_enabled(spark, data_dir):
    mailings_df = Tables(
        spark,
        write_tables(data_dir, mailings=[make_mailing(1, "G0", revenue="$1,200")]),
    ).mailings
    assert clean_mailings(mailings_df).first().revenue is None
    assert clean_mailings(mailings_df, strip_symbols=True).first().revenue == 1200


def test_job_spec_must_be_single_valid_json_object(spark, data_dir):
    valid = [None, "", " {}\n"]
    invalid = [
        "[]",
        "null",
        " ",
        "{} x",
        "{},{}",
        "{}]",
        '{"a": 1,}',
        "{'a': 1}",
        '"{}"',
    ]
    write_tables(
        data_dir,
        uploads=[
            make_report(n, job_spec=text) for n, text in enumerate(valid + invalid)
        ],
    )
    assert column(parse_job_specs(spark, data_dir), "spec_ok", "upload_id") == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_unpaired_surrogates_in_job_spec_remain_distinct_strings(spark, data_dir):
    spec = r'{"weights": {"\ud800": 0.5, "\uD801": 0.5}, "clientName": "\\ud800 \ud83d\ude00 \udc00"}'
    (parsed,) = parse_job_specs(
        spark, write_tables(data_dir, uploads=[make_report(1, job_spec=spec)])
    ).collect()
    assert (parsed.spec_ok, parsed.weight_count) == (True, 2)
    assert parsed.report_label == "\\ud800 \N{GRINNING FACE} \\udc00"


def test_values_with_wrong_json_type_are_ignored(spark, data_dir):
    spec = {
        "weights": {"a": 0.25, "b": "0.5", "c": True, "d": None, "e": 1},
        "failFilters": {"min_income": "1", "max_income": 0},
        "profile": {"mode": 1, "driver": ["x"]},
        "clientName": 7,
    }
    (parsed,) = rows(
        parse_job_specs(
            spark, write_tables(data_dir, uploads=[make_report(5, spec=spec)])
        )
    )
    assert {name: value for name, value in parsed.items() if value is not None} == {
        "upload_id": 5,
        "job_mode": "score",
        "spec_ok": True,
        "weight_count": 2,
        "weight_sum": 1.25,
        "max_income": 0,
        "report_label": "5",
    }
