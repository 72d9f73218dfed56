"""Compare range-based workbook parsing with streaming reads. All files and corruption are synthetic."""

import io
import random
import zipfile
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doordrop.schema import ROUTE_HEADERS
from doordrop.sources import records
from doordrop.sources.files import RANGE_BYTES_SETTING, DecodedFiles, decode_files
from doordrop.sources.records import (
    ROW,
    UnreadableFileError,
    read_sheet_records,
    stored_rows,
)
from doordrop.sources.sheet_ranges import (
    split_xml_part,
    split_workbook,
    should_split_workbook,
    read_sheet_header,
)
from tests.helpers import (
    column,
    csv_bytes,
    local_path,
    rows,
    session_with_settings,
    build_sheet_xml,
    build_xlsx_bytes,
)

SHARED_STRINGS_XML = (
    "<si><t/></si><si/><si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    '<si><t><![CDATA[</si>]]></t></si><!-- </si> --><si><t>"\\\N{GRINNING FACE}&#13;\n&lt;</t></si >'
)
CELLS = (
    "<c/>",
    "<c><v>0</v></c>",
    '<c r="C7"><f>1+1</f><v>3.50E2</v></c>',
    '<c t="inlineStr"><is><t><![CDATA[</row></sheetData>]]></t></is></c>',
    '<c t="s"><v> &#51; </v></c>',
    "<!-- </row> -->",
    "<?note </row> ?>",
    *(f'<c t="s"><v>{index}</v></c>' for index in range(6)),
)
MALFORMED_XML = (
    "<row><c>",
    "<!-- ",
    '<row><c r="XFE3"><v>1</v></c></row>',
    *(f'<row><c t="s"><v>{index}</v></c></row>' for index in (6, -1, 10**30, "x")),
)


def random_rows(rng: random.Random, count: int) -> str:
    return "".join(
        f"<row>{''.join(rng.choices(CELLS, k=rng.randrange(5)))}</row>"
        for _ in range(count)
    )


def modify_sheet(workbook: bytes, transform: Callable[[bytes], bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                (
                    transform(source.read(name))
                    if "worksheets/" in name
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


def make_route_workbook(count: int) -> bytes:
    """Build a workbook with one shared string per route geocode and a single shared string for the state."""
    strings_xml = "".join(
        f"<si><t>{text}</t></si>" for text in ("Geocode", "State", "TX", *range(count))
    )
    indices = [(0, 1), *((3 + route, 2) for route in range(count))]
    sheet = "".join(
        f'<row><c t="s"><v>{geocode}</v></c><c t="s"><v>{state}</v></c></row>'
        for geocode, state in indices
    )
    return build_xlsx_bytes(strings_xml, only=sheet)


def decode(spark, contents: list[bytes], range_bytes: int, **options) -> DecodedFiles:
    names = ["a.xlsx" if content.startswith(b"PK") else "a.csv" for content in contents]
    inbox = pa.table(
        {"file_id": range(len(contents)), "input_ref": names, "file_bytes": contents}
    )
    return decode_files(
        session_with_settings(
            spark, {RANGE_BYTES_SETTING: str(range_bytes)}
        ).createDataFrame(inbox),
        **options,
    )


@pytest.mark.parametrize("size", [1, 7, 64, 10_000])
def test_split_yields_well_formed_xml_and_preserves_rows(size):
    xml = f"""<?xml version="1.0"?><!-- <row> --><x:sheet xmlns:x="a" xmlns="a"><cols note="/>"><col/></cols>
        <x:sheetData>{random_rows(random.Random(size), 40)}<row/></x:sheetData><to><row>5</row></to></x:sheet>"""
    ranges = list(split_xml_part(io.BytesIO(xml.encode()), ROW, size))
    actual = [row for range_xml in ranges for row in stored_rows(io.BytesIO(range_xml))]
    assert actual == list(stored_rows(io.BytesIO(xml.encode())))
    assert max(map(len, ranges)) < size + 500


def test_range_parsing_matches_streaming_rows_and_errors(spark, monkeypatch):
    rng = random.Random(0)
    sheet = build_sheet_xml([["a", "b"]]) + random_rows(rng, 600)
    valid_workbook = build_xlsx_bytes(SHARED_STRINGS_XML, only=sheet)
    contents = [
        valid_workbook,
        *(
            build_xlsx_bytes(
                SHARED_STRINGS_XML, only=random_rows(rng, rng.randrange(12))
            )
            for _ in range(60)
        ),
        *(
            build_xlsx_bytes(SHARED_STRINGS_XML, only=sheet + fragment + "<row/>")
            for fragment in MALFORMED_XML
        ),
        build_xlsx_bytes(
            SHARED_STRINGS_XML + "<si><t>unused</t></si>" * 1_000 + "<si>", only=sheet
        ),
        modify_sheet(valid_workbook, lambda xml: xml[:-5]),
        modify_sheet(valid_workbook, lambda xml: xml).replace(b"3.50E2", b"3.51E2"),
        modify_sheet(
            valid_workbook,
            lambda xml: xml.decode().replace("UTF-8", "UTF-16").encode("utf-16"),
        ),
        valid_workbook[:-30],
    ]
    monkeypatch.setattr("doordrop.sources.files._MAX_TASKS", 8)
    decoded = decode(spark, contents, 100)
    actual = {
        file["file_id"]: file["headers"] and [file["headers"]]
        for file in rows(decoded.files())
    }
    for row in rows(decoded.rows(), "file_id", "row_no"):
        assert row["row_no"] == len(actual[row["file_id"]]) - 1
        actual[row["file_id"]].append(row["cells"])

    def read_unsplit(content: bytes) -> list | None:
        with suppress(UnreadableFileError):
            return list(read_sheet_records(content))

    expected = list(map(read_unsplit, contents))
    assert actual == dict(enumerate(expected))
    assert expected[-2] == expected[0] and expected[61:-2] == [None] * (
        len(MALFORMED_XML) + 3
    )
    assert column(decoded.files(), "row_count", "file_id") == [
        table and len(table) - 1 for table in expected
    ]


def test_large_workbook_is_parsed_by_multiple_tasks(spark):
    large_csv = csv_bytes(
        [["State", "Geocode"], *(["TX", route] for route in range(6_000))]
    )
    contents = [make_route_workbook(6_000), large_csv, *[make_route_workbook(120)] * 50]
    decoded_df = decode(spark, contents, 30_000, columns=ROUTE_HEADERS).rows(
        ROUTE_HEADERS
    )
    assert decoded_df.filter("geocode = row_no AND state_code = 'TX'").count() == 18_000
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
    # The first range also includes the header row.
    assert sum(row_counts) == 1 + 6_000 and max(row_counts) < 2_500


def test_splitting_workbook_parses_only_header_cells_and_strings(monkeypatch):
    content = io.BytesIO(make_route_workbook(3_000))
    calls = []
    for name in ("_stored_value", "_string_item"):
        monkeypatch.setattr(
            records,
            name,
            lambda item, reader=getattr(records, name): calls.append(1) or reader(item),
        )
    assert should_split_workbook(content, None, 20_000) and not should_split_workbook(
        content, None, 1 << 20
    )
    assert read_sheet_header(content, None) == ["Geocode", "State"]
    assert len(list(split_workbook(content, None, 20_000))) > 10 and len(calls) == 4


def test_splits_named_sheet_instead_of_first(spark):
    content = build_xlsx_bytes(
        first=build_sheet_xml([["a"], ["1"]]),
        second=build_sheet_xml([["b"], ["2"], ["3"]]),
    )
    assert sorted(decode(spark, [content], 100, sheet="second").rows().collect()) == [
        (0, 0, ["2"]),
        (0, 1, ["3"]),
    ]
