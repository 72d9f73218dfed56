"""Tests for decoding uploaded files. The corrupt files are synthetic."""

import json
import random
import tracemalloc
import zipfile
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doordrop.plans import files
from doordrop.plans.saved import load_run
from doordrop.schema import MAILING_HEADERS, ROUTE_HEADERS, headings
from doordrop.sources.files import RANGE_BYTES_SETTING, decode_files
from doordrop.sources.grids import read_csv_grid, read_sheet_grid
from doordrop.sources.records import (
    UnreadableFileError,
    read_csv_records,
    read_sheet_records,
)
from doordrop.sources.store import open_store
from doordrop.sources.tables import Tables
from doordrop.streaming.arrivals import roi_arrivals, score_arrivals
from tests.helpers import (
    BASE_COLUMNS,
    Definitions,
    make_inbox_file,
    assert_same_rows,
    make_campaign,
    column,
    csv_bytes,
    local_path,
    make_report,
    rows,
    session_with_settings,
    build_sheet_xml,
    write_tables,
    build_xlsx_bytes,
)

CELLS = st.none() | st.text(' ,"\r\n<&aü\N{GRINNING FACE}', min_size=1)
TABLES = st.integers(1, 4).flatmap(
    lambda width: st.lists(st.lists(CELLS, min_size=width, max_size=width), min_size=1)
)


@settings(database=None, deadline=None)
@given(TABLES)
def test_csv_and_xlsx_round_trip(records):
    assert list(read_csv_records(csv_bytes(records))) == records
    header = ["heading"] * len(records[0])
    assert list(
        read_sheet_records(build_xlsx_bytes(only=build_sheet_xml([header, *records])))
    ) == [header, *filter(any, records)]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"\xef\xbb\xbfa,b\r\n\r\n1\n\n,\n", [["a", "b"], ["1", None], [None, None]]),
        (b'a,b\n5" nail, "x"', [["a", "b"], ['5" nail', ' "x"']]),
        (b'a\n""\n \nx\ry', [["a"], [None], [" "], ["x\ry"]]),
        (b'a,b\n"one\n\ntwo"!,', [["a", "b"], ["one\n\ntwo!", None]]),
    ],
)
def test_csv_edge_cases(content, expected):
    assert list(read_csv_records(content)) == expected


@pytest.mark.parametrize(
    "content", [b"", b"\n\r\n", b"a\n\xff", b'a\n"open', b'a\n"x""', b"a,b\n1,2,"]
)
def test_unreadable_csv_raises(content):
    with pytest.raises(UnreadableFileError):
        list(read_csv_grid(content).blocks)


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.text('a,,""\n\n\r\ufeff ', max_size=14).map(str.encode) | TABLES.map(csv_bytes)
)
def test_csv_grid_reader_matches_record_reader(content):
    try:
        expected = list(read_csv_records(content))
    except UnreadableFileError:
        with pytest.raises(UnreadableFileError):
            list(read_csv_grid(content).blocks)
    else:
        grid = read_csv_grid(content)
        actual = [
            row
            for block in grid.rows(range(len(grid.header)))
            for row in block.to_pylist()
        ]
        assert [grid.header, *actual] == expected


def test_csv_byte_range_reads_match_whole_file_reads(spark):
    rng = random.Random(0)
    tokens = ["a", ",", '"', '""', "\n", "\r\n", "\r", "\ufeff", "ü"]

    def random_text(length: int) -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(length)))

    tables = [
        csv_bytes(
            [[random_text(12) for _ in range(3)] for _ in range(rng.randrange(1, 6))]
        )
        for _ in range(60)
    ]
    contents = [
        *tables,
        *(("a,b,c,d,e\n" + random_text(40)).encode() for _ in range(150)),
        *(random_text(30).encode() for _ in range(100)),
        *(tables[0] + suffix for suffix in (b"\xff", b"1,2,3,4", b'"open\n\n')),
        b"\xef\xbb\xbf"
        + b"\n" * 30
        + b'"a\nb"\n'
        + b"\r\n" * 30
        + b'"'
        + b"long\n" * 30
        + b'"\nlast',
    ]
    inbox = pa.table(
        {
            "file_id": range(len(contents)),
            "input_ref": ["a.csv"] * len(contents),
            "file_bytes": contents,
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("doordrop.sources.files._MAX_TASKS", 8)
        decoded = decode_files(
            session_with_settings(spark, {RANGE_BYTES_SETTING: "5"}).createDataFrame(
                inbox
            )
        )
    actual = {
        file["file_id"]: file["headers"] and [file["headers"]]
        for file in rows(decoded.files())
    }
    for row in rows(decoded.rows(), "file_id", "row_no"):
        assert row["row_no"] == len(actual[row["file_id"]]) - 1
        actual[row["file_id"]].append(row["cells"])

    def read_whole_file(content: bytes) -> list | None:
        with suppress(UnreadableFileError):
            return list(read_csv_records(content))

    expected = list(map(read_whole_file, contents))
    assert actual == dict(enumerate(expected)) and 50 < expected.count(None) < 200
    assert column(decoded.files(), "row_count", "file_id") == [
        table and len(table) - 1 for table in expected
    ]


def test_large_csv_is_parsed_by_multiple_tasks(spark, data_dir):
    records = [
        ["Notes", "Geocode"],
        *([f'line {n}\n"goes on",\nand on', n] for n in range(6_000)),
    ]
    small_files = [
        make_inbox_file(make_report(n), csv_bytes(records[:121])) for n in range(1, 101)
    ]
    write_tables(
        data_dir,
        inbox_files=[make_inbox_file(make_report(0), csv_bytes(records)), *small_files],
    )
    inbox_df = Tables(
        session_with_settings(spark, {RANGE_BYTES_SETTING: "20000"}), data_dir
    ).inbox_files
    decoded_df = decode_files(inbox_df, ROUTE_HEADERS).rows(ROUTE_HEADERS)
    assert (
        decoded_df.filter(
            "geocode = row_no AND startswith(notes, concat('line ', row_no, chr(10)))"
        ).count()
        == 18_000
    )
    task_outputs = [
        pq.read_table(local_path(file)).to_pydict() for file in decoded_df.inputFiles()
    ]
    row_counts = [
        sum(
            n is not None
            for n, file_id in zip(task["row_no"], task["file_id"])
            if file_id == 0
        )
        for task in task_outputs
    ]
    assert sum(row_counts) == 6_000 and max(row_counts) < 2_500


def test_large_sheet_is_parsed_once_and_trailing_corruption_yields_no_rows(
    spark, data_dir, monkeypatch
):
    large_sheet = build_sheet_xml([["a"]] * 12_001)
    opened, original_open = [], zipfile.ZipFile.open
    content = build_xlsx_bytes(only=large_sheet)
    with monkeypatch.context() as patch:
        patch.setattr(
            zipfile.ZipFile,
            "open",
            lambda archive, name: opened.append(name) or original_open(archive, name),
        )
        assert sum(map(len, read_sheet_grid(content).rows([0]))) == 12_000
    assert opened.count("xl/worksheets/sheet1.xml") == 1

    contents = [content, build_xlsx_bytes(only=large_sheet + "<row><c>")]
    write_tables(
        data_dir,
        inbox_files=[
            make_inbox_file(make_report(n), content, "xlsx")
            for n, content in enumerate(contents)
        ],
    )
    assert files.scan_workbooks(spark, data_dir).groupBy(
        "file_id"
    ).count().collect() == [(0, 12_000)]
    assert column(files.triage_files(spark, data_dir), "row_count", "file_id") == [
        12_000,
        None,
    ]


def test_wide_sparse_sheet_uses_bounded_memory():
    content = build_xlsx_bytes(
        only='<row><c r="XFD1"><v>1</v></c></row>' + "<row><c><v>2</v></c></row>" * 300
    )
    tracemalloc.start()
    cells = [
        row
        for block in read_sheet_grid(content).rows([0, None])
        for row in block.to_pylist()
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cells == [["2", None]] * 300 and peak_bytes < 10e6


def test_workbook_cells_are_read_as_stored():
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    first_sheet = (
        '<row r="1"><c r="A1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
        '<row r="4"><c r="A4"><f>1+1</f><v>3.50E2</v></c><c r="C4" t="e"><v>#DIV/0!</v></c></row>'
        '<row r="9"><c r="AA9"><v>1</v></c></row>'
    )
    content = build_xlsx_bytes(
        shared_strings, first=first_sheet, second=build_sheet_xml([["other"]])
    )
    assert list(read_sheet_records(content)) == [
        [None, " a ", "rich"],
        ["3.50E2", None, "#DIV/0!"],
        [None, None, None],
    ]
    assert list(read_sheet_records(content, "second")) == [["other"]]
    for workbook, sheet in (
        (content[:-30], None),
        (b"", None),
        (content, "third"),
        (build_xlsx_bytes(empty=""), None),
    ):
        with pytest.raises(UnreadableFileError):
            read_sheet_grid(workbook, sheet)


def test_invalid_files_are_quarantined_without_blocking_valid_files(
    spark, data_dir, output_dir
):
    table = [["Geocode", None, "Geocode"], ["007", "x", "second"]]
    workbook = build_xlsx_bytes(
        first=build_sheet_xml(table), extra=build_sheet_xml([["a"], ["b"]])
    )
    contents = [
        (csv_bytes(table), "CSV"),
        (workbook, "xlsx"),
        (b"a\n", "csv"),
        (None, "pdf"),
        (b"a", "pdf"),
    ]
    contents += [(workbook, "csv"), (b"a\n1", "xlsx")]
    write_tables(
        data_dir,
        inbox_files=[
            make_inbox_file(make_report(n), *file) for n, file in enumerate(contents)
        ],
    )
    assert [
        tuple(row.values())[1:]
        for row in rows(files.triage_files(spark, data_dir, output_dir), "file_id")
    ] == [
        ("csv", None, table[0], 1),
        ("xlsx", None, table[0], 1),
        ("csv", None, ["a"], 0),
        (None, "FILE_NOT_FOUND", None, None),
        (None, "UNSUPPORTED_FILE", None, None),
        ("csv", "UNREADABLE_FILE", None, None),
        ("xlsx", "UNREADABLE_FILE", None, None),
    ]
    quarantine_df = open_store(spark, output_dir, "triage").read("rejected")
    assert column(quarantine_df, "file_id", "file_id") == [3, 4, 5, 6]
    assert files.scan_csv_files(spark, data_dir).collect() == [(0, 0, table[1])]
    assert files.scan_workbooks(spark, data_dir).collect() == [(1, 0, table[1])]
    assert files.scan_workbooks(spark, data_dir, sheet="extra").collect() == [
        (1, 0, ["b"])
    ]
    for _ in range(2):
        assert column(
            files.load_route_files(spark, data_dir, output_dir), "geocode", "file_id"
        ) == ["007", "007"]


def test_corrupt_workbooks_do_not_fail_batch_or_streaming_jobs(
    spark, data_dir, output_dir
):
    sheet_xml = build_sheet_xml([headings(BASE_COLUMNS), ["A", "1"]])
    lzma_bytes = bytearray(build_xlsx_bytes(method=zipfile.ZIP_LZMA, only=sheet_xml))
    offset = lzma_bytes.index(b"xl/worksheets/sheet1.xml") + 40
    lzma_bytes[offset : offset + 20] = bytes(20)
    contents = [
        build_xlsx_bytes(only=sheet_xml),
        bytes(lzma_bytes),
        build_xlsx_bytes(only=sheet_xml + '<row><c r="XFE3"><v>1</v></c></row>'),
        build_xlsx_bytes(only='<row><c r="ZZZZZZZ1"><v>1</v></c></row>'),
        build_xlsx_bytes(
            "<si><t>last</t></si>", only=sheet_xml + '<row><c t="s"><v>-1</v></c></row>'
        ),
    ]
    write_tables(
        data_dir,
        inbox_files=[
            make_inbox_file(make_report(n), content, "xlsx")
            for n, content in enumerate(contents)
        ],
    )
    expected_codes = [None] + ["UNREADABLE_FILE"] * 4
    assert (
        column(files.triage_files(spark, data_dir), "error_code", "file_id")
        == expected_codes
    )
    assert column(
        score_arrivals(spark, data_dir, output_dir), "geocode", "file_id"
    ) == ["A"]
    store = open_store(spark, output_dir, "file_runs")
    assert column(store.read("jobs"), "error_code", "upload_id") == expected_codes
    assert load_run(store, 0)["audit"].count() == 5


@pytest.fixture
def inbox_dir(data_dir) -> str:
    """Write an inbox with a CSV report, an XLSX copy with reversed columns, a campaign and three invalid files."""
    table = [
        [
            *headings(BASE_COLUMNS),
            "CITY",
            "Status",
            "Distance_Norm",
            "Vehicle Density Score",
        ],
        ["A", "$10", "1", "1", "1990", "5", ' "x" ', "mine", "9", "7"],
        ["A", "$30", "1", "1", "1990", "5", None, "mine", "9", "007"],
    ]
    mailing_records = [
        list(MAILING_HEADERS.values()),
        ["A", "100", "1", "2", "50", "10"],
    ]
    return write_tables(
        data_dir,
        inbox_files=[
            make_inbox_file(
                make_report(1, spec={"clientName": "Elm"}),
                csv_bytes([[*row, "CITY"] for row in table]),
            ),
            make_inbox_file(
                make_report(2),
                build_xlsx_bytes(only=build_sheet_xml([row[::-1] for row in table])),
                "xlsx",
            ),
            make_inbox_file(make_campaign(3, 1), csv_bytes(mailing_records)),
            make_inbox_file(make_report(4), b"$ Income,House Count\n"),
            make_inbox_file(make_report(5), csv_bytes(table) + b'"cut off'),
            make_inbox_file(make_report(6, category="Bakery"), None),
        ],
    )


def test_files_are_validated_by_their_own_headers(spark, inbox_dir):
    missing_headers = [
        "$ Home Value",
        "Owner Occupied",
        "Median Year Structure Built",
        "Distance",
    ]
    assert sorted(files.validate_files(spark, inbox_dir).collect()) == [
        (1, None, True, [], [], ["max_penetration"], 2),
        (2, None, True, [], [], ["max_penetration"], 2),
        (
            4,
            None,
            False,
            missing_headers,
            ["House Count"],
            ["max_distance", "min_owner", "max_penetration"],
            0,
        ),
        (5, "UNREADABLE_FILE", False, None, None, None, None),
        (6, "UNKNOWN_CATEGORY", False, None, None, None, None),
    ]


def test_loads_all_rows_of_large_file(spark, data_dir):
    records = [
        ["Revenue", "expense", "Campaigns"],
        *([str(n), "1", "G"] for n in range(25_000)),
    ]
    write_tables(
        data_dir,
        inbox_files=[make_inbox_file(make_campaign(1, None), csv_bytes(records))],
    )
    loaded_df = files.load_campaign_files(spark, data_dir)
    assert (
        loaded_df.filter(
            "revenue = row_no AND campaigns = 'G' AND expense IS NULL"
        ).count()
        == 25_000
    )


@pytest.fixture(scope="module")
def as_files(sample) -> list[dict]:
    """Serialize the sample uploads as alternating XLSX and CSV files with randomized column order."""
    rng, inbox_files = random.Random(0), []
    for upload in sample["uploads"]:
        if not upload["headers"] or not upload["input_ref"].lower().endswith(
            (".csv", ".xlsx")
        ):
            continue
        is_roi = (upload["kind"] or "").lower() == "roi"
        table, columns = (
            ("mailings", MAILING_HEADERS) if is_roi else ("route_rows", ROUTE_HEADERS)
        )
        column_by_header = {header: name for name, header in columns.items()}
        headers = rng.sample(upload["headers"], len(upload["headers"]))
        upload_rows = [
            row for row in sample[table] if row["upload_id"] == upload["upload_id"]
        ]
        upload_rows.sort(key=lambda row: row.get("row_no", 0))
        records = [
            [*headers, "Filler"],
            *(
                [*(row.get(column_by_header.get(header)) for header in headers), "x"]
                for row in upload_rows
            ),
        ]
        content = (
            (csv_bytes(records), "csv")
            if len(inbox_files) % 2
            else (build_xlsx_bytes(only=build_sheet_xml(records)), "xlsx")
        )
        inbox_files.append(make_inbox_file(upload, *content))
    return inbox_files


def expected_by_file_id(sample_dir: str, name: str):
    return Definitions(sample_dir).table(name).rename_columns({"upload_id": "file_id"})


def test_file_inputs_match_table_input_results(
    spark, sample_dir, as_files, data_dir, output_dir
):
    write_tables(data_dir, inbox_files=as_files)
    assert_same_rows(
        files.roi_files(spark, data_dir, output_dir),
        expected_by_file_id(sample_dir, "measure_roi"),
    )
    assert_same_rows(
        files.score_files(spark, data_dir, output_dir),
        expected_by_file_id(sample_dir, "score_routes"),
    )


def test_results_are_independent_of_arrival_order(
    spark, sample_dir, as_files, data_dir, output_dir
):
    parent_ids = {file["parent_id"] for file in as_files}
    for is_parent in (False, True):
        write_tables(
            data_dir,
            inbox_files=[
                file
                for file in as_files
                if (file["file_id"] in parent_ids) == is_parent
            ],
        )
        ranked_df, roi_df = (
            job(spark, data_dir, output_dir) for job in (score_arrivals, roi_arrivals)
        )
    assert_same_rows(ranked_df, expected_by_file_id(sample_dir, "score_routes"))
    assert_same_rows(roi_df, expected_by_file_id(sample_dir, "measure_roi"))
