"""Test data builders. All companies, deals and files in these tests are synthetic."""

import io
import random
import zipfile
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealcast import schema
from dealcast.runtime import create_local_df

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw cell XML following the address attribute, such as `t="b"><v>1</v>`."""


def _render_cell(address: str, value, shared_strings: list[str]) -> str:
    if isinstance(value, RawCell):
        body = value
    elif isinstance(value, str):
        shared_strings.append(value)
        body = f't="s"><v>{len(shared_strings) - 1}</v>'
    elif isinstance(value, date):
        body = f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    else:
        body = f"><v>{value!r}</v>"
    return f'<c r="{address}" {body}</c>'


def make_workbook(
    sheets: dict[str, Sequence[Sequence]], settings_xml: str = ""
) -> bytes:
    """Build an .xlsx file from sheets of up to 26 columns. Cells set to None are omitted."""
    shared_strings: list[str] = []
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheet_entries = relationships = ""
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            sheet_path = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
            sheet_entries += f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="link{sheet_index}"/>'
            relationships += (
                f'<Relationship Id="link{sheet_index}" Target="{sheet_path}"/>'
            )
            body = ""
            for row_no, row in enumerate(rows, start=1):
                non_null = [
                    (i, value) for i, value in enumerate(row) if value is not None
                ]
                cells = (
                    _render_cell(f"{chr(65 + i)}{row_no}", value, shared_strings)
                    for i, value in non_null
                )
                body += f'<row r="{row_no}">{"".join(cells)}</row>'
            sheet_xml = f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}</sheetData></worksheet>"
            archive.writestr(f"xl/{sheet_path}", sheet_xml)
        string_items = "".join(
            f"<si><t>{escape(text)}</t></si>" for text in shared_strings
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_SPREADSHEET_XMLNS}>{string_items}</sst>"
        )
        archive.writestr("xl/styles.xml", _STYLES_XML)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
            f"{settings_xml}<sheets>{sheet_entries}</sheets></workbook>",
        )
    return buffer.getvalue()


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with nulls for missing fields. `row_no` defaults to the 1-based row index."""
    columns = StructType.fromDDL(schema_ddl).names
    numbered_rows = (
        {"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)
    )
    return create_local_df(
        spark, [tuple(map(row.get, columns)) for row in numbered_rows], schema_ddl
    )


def files(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    rows = [(path, datetime(2024, 1, 1), content) for path, content in contents.items()]
    return create_local_df(spark, rows, schema.FILES_SCHEMA)


def deal(target: str | None, announced_date: str | None = "2020-06-01", **more) -> dict:
    return {"target_company": target, "announced_date": announced_date, **more}


def deals(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schema.DEALS_SCHEMA, rows)


def make_company(orgnr: int | None, name: str | None, **more) -> dict:
    return {"orgnr": orgnr, "legal_name": name, **more}


def companies(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a company DataFrame with only the amount columns present in `rows`."""
    amount_columns = sorted(
        {name for row in rows for name in row if name[-4:].isdigit()}
    )
    base_schema = "row_no bigint, orgnr bigint, legal_name string, nace_code string"
    return make_df(
        spark,
        base_schema + "".join(f", {name} double" for name in amount_columns),
        rows,
    )


def registry(spark: SparkSession, *units: tuple[str, str | None]) -> DataFrame:
    rows = [{"organisasjonsnummer": orgnr, "navn": name} for orgnr, name in units]
    return make_df(spark, schema.REGISTRY_UNITS_SCHEMA, rows)


def board_changes(
    spark: SparkSession, *changes: tuple[int | None, str | None]
) -> DataFrame:
    rows = [
        {"orgnr": orgnr, "appointed_date": appointed_date}
        for orgnr, appointed_date in changes
    ]
    return make_df(spark, schema.BOARD_CHANGES_SCHEMA, rows)


def score_log(spark: SparkSession, **models: Sequence[tuple]) -> DataFrame:
    """Build a score log from (score, label) pairs per model, with one company per pair."""
    rows = [
        {"model_name": name, "orgnr": orgnr, "score": score, schema.LABEL: label}
        for name, pairs in models.items()
        for orgnr, (score, label) in enumerate(pairs)
    ]
    return make_df(spark, schema.SCORE_LOG_SCHEMA, rows)


SIGNAL_FEATURES = {"revenue_log", "revenue_growth", "NACE_62.010"}


def make_synthetic_rows(num_rows: int = 1500) -> list[dict]:
    """Generate training rows labelled by revenue, growth and one industry, with some invalid values."""
    rng = random.Random(7)
    rows = []
    for i in range(num_rows):
        row = {name: rng.gauss(0, 1) for name in schema.ACCOUNT_FEATURES}
        nace_code = rng.choice(["01.100", "05.070", "62.010", "", None])
        signal = (
            row["revenue_log"]
            + 0.5 * row["revenue_growth"]
            + 1.5 * (nace_code == "62.010")
        )
        row |= {
            "orgnr": i // 10,
            "legal_name": f"Firm {i // 10}",
            "nace_code": nace_code,
        }
        row |= {"fiscal_year": 2015 + i % 10, schema.LABEL: int(signal > 1.7)}
        row["wages_growth"] = rng.choice([1.0, -1.0, None, float("nan"), float("inf")])
        rows.append(row)
    return rows


def append_parquet_file(directory: Path, df: DataFrame) -> None:
    """Write `df` as a new Parquet file in `directory`."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        df.toArrow(), directory / f"part-{len(list(directory.iterdir()))}.parquet"
    )
