"""Compare the file queries with a naive reference parser that reads one sample file at a time."""

import csv
import html
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from dealcast.queries import files, streams
from dealcast.schema import METRIC_HEADER_PREFIXES
from tests.comparing import assert_rows

PARSE_ERRORS = (zipfile.BadZipFile, csv.Error, ValueError)


def read_sheet(content: bytes, sheet_name: str | None) -> tuple[dict, dict]:
    """Return the header and the data rows keyed by row number, each as {column: value}."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {part: archive.read(part).decode() for part in archive.namelist()}
    sheet_index = (
        re.findall('sheet name="(.*?)"', parts["xl/workbook.xml"]).index(sheet_name)
        if sheet_name
        else 0
    )
    shared_strings = re.findall(
        "(?s)<t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    sheet_xml = parts[f"xl/worksheets/sheet{sheet_index + 1}.xml"]
    rows = defaultdict(dict)
    for letters, row_no, attrs, body in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', sheet_xml
    ):
        text = re.sub("<.*?>", "", body)
        if "t=" in attrs:
            value = html.unescape(
                text if "inline" in attrs else shared_strings[int(text)]
            )
        else:
            value = (
                date(1899, 12, 30) + timedelta(int(text))
                if 's="1"' in attrs
                else float(text)
            )
        column = sum(
            (ord(letter) - 64) * 26**i for i, letter in enumerate(reversed(letters))
        )
        rows[int(row_no)][column] = value
    return rows.pop(1), rows


def read_csv(content: bytes) -> tuple[dict, dict]:
    header, *records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
    )
    if any(len(record) > len(header) for record in records):
        raise ValueError("overlong record")
    parsed_rows = [
        {
            i: float(v) if re.fullmatch(r"-?\d+(\.\d+)?", v) else v
            for i, v in enumerate(record)
            if v
        }
        for record in records
    ]
    return dict(enumerate(header)), dict(enumerate(filter(None, parsed_rows)))


def iter_readable_files(data_dir: str, table: str, parse):
    for file in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        try:
            yield file["file_path"], *parse(file["file_path"], file["file_bytes"])
        except PARSE_ERRORS:
            continue


def number(value) -> float | None:
    return value if isinstance(value, float) else None


@pytest.fixture(scope="module")
def exports(small_data):
    def parse_export(path, content):
        if not re.fullmatch(r"(?!combined)[^/]*\.(csv|xlsx)", path):
            raise ValueError("not an export")
        return read_csv(content) if path.endswith("csv") else read_sheet(content, None)

    return list(iter_readable_files(small_data, "deal_files", parse_export))


def test_combined_deals(spark, small_data, exports):
    expected = []
    for path, header, rows in exports:
        for row_no, row in enumerate(rows.values(), start=1):
            record = {
                header[column].strip().title(): value for column, value in row.items()
            }
            text_fields = map(
                record.get, ("Target Company", "Announced Date", "Completed Date")
            )
            value = number(record.get("Deal Value"))
            expected.append(
                (
                    path,
                    row_no,
                    *(text and str(text) for text in text_fields),
                    value,
                    len(row),
                )
            )
    workbooks_df = files.combine_deal_workbooks(spark, small_data)
    assert_rows(
        workbooks_df.union(files.combine_deal_csv_files(spark, small_data)), expected
    )
    assert_rows(streams.stream_deal_files(spark, small_data), expected)


def test_file_report(spark, small_data, exports):
    report_df = (
        files.deal_file_report(spark, small_data)
        .filter("headers IS NOT NULL")
        .drop("status")
    )
    expected = [
        (path, [text.strip().lower() for text in header.values()], len(rows))
        for path, header, rows in exports
    ]
    assert_rows(report_df, expected)


def test_header_drift(spark, small_data, exports):
    spellings = defaultdict(Counter)
    cells = defaultdict(list)
    for _, header, rows in exports:
        for column, text in header.items():
            spellings[text.strip().lower()][text] += 1
            cells[text.strip().lower()] += [row.get(column) for row in rows.values()]
    total_rows = sum(len(rows) for _, _, rows in exports)
    expected = [
        (
            name,
            spellings[name].total(),
            len(spellings[name]),
            sum(value is not None for value in values),
            sum(isinstance(value, float) for value in values),
            total_rows - len(values),
        )
        for name, values in cells.items()
    ]
    assert_rows(files.deal_header_drift(spark, small_data), expected)


def iter_company_rows(data_dir: str, sheet_name: str):
    workbooks = iter_readable_files(
        data_dir, "company_files", lambda _, content: read_sheet(content, sheet_name)
    )
    for path, header, rows in workbooks:
        for row_no, row in rows.items():
            record = {text: row.get(column) for column, text in header.items()}
            orgnr = record["Orgnr"]
            name = record["Juridisk selskapsnavn"]
            yield (path, row_no), (
                orgnr and int(orgnr),
                name and name.strip(),
            ), header, record


def test_workbook_amounts_and_panel(spark, small_data):
    cells = []
    for location, company, header, record in iter_company_rows(small_data, "Main"):
        nace_code = record.get("NACE-bransjekode")
        for column, text in header.items():
            year = int(text[-4:]) if re.search(r", \d{4}$", text) else None
            cells += [
                (
                    *location,
                    column,
                    *company,
                    nace_code and nace_code.strip(),
                    metric,
                    year,
                    number(record[text]),
                )
                for metric, prefix in METRIC_HEADER_PREFIXES.items()
                if text.startswith(prefix)
            ]
    assert_rows(files.load_company_workbooks(spark, small_data), cells)

    history_by_company = defaultdict(lambda: defaultdict(dict))
    for *_, orgnr, _, _, metric, year, amount in sorted(
        cells, key=lambda c: (c[0], c[2], c[1])
    ):
        if year:
            history_by_company[orgnr][year].setdefault(metric, amount)
    expected_panel = []
    for orgnr, history in history_by_company.items():
        prev_revenue = None
        for year, amounts in sorted(history.items()):
            revenue = amounts.get("revenue")
            growth = (
                (revenue / prev_revenue - 1) * 100
                if prev_revenue and revenue is not None
                else 0.0
            )
            expected_panel.append(
                (orgnr, year, *map(amounts.get, METRIC_HEADER_PREFIXES), growth)
            )
            prev_revenue = revenue
    assert_rows(files.panel_from_workbooks(spark, small_data), expected_panel)


def test_board_sheets(spark, small_data):
    expected = []
    for location, company, _, record in iter_company_rows(small_data, "Board changes"):
        try:
            appointed_date = date.fromisoformat(str(record["Tiltrådt"]))
        except ValueError:
            appointed_date = None
        expected.append((*location, *company, appointed_date))
    assert_rows(files.load_board_sheets(spark, small_data), expected)
