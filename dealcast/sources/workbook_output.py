"""Export a DataFrame as .xlsx workbooks (ECMA-376) for spreadsheet users.

Each task encodes its partition as workbooks with a bounded row count. Text is stored as inline
strings, so it keeps leading zeros and padding and is never interpreted as a formula. Text is never
truncated, even beyond the 32,767-character display limit of some spreadsheet programs.
"""

import io
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import StructType

from dealcast.runtime import register_pickle_by_value
from dealcast.sources.storage import Storage
from dealcast.sources.store import StoredTable

register_pickle_by_value(__name__)

# A sheet can hold 1,048,576 rows, but becomes slow to open well below that limit.
ROWS_PER_WORKBOOK = 200_000

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{}}" Target="{{}}"/></Relationships>'
)

# The static package parts of a single-sheet workbook, excluding the worksheet itself.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}

# Characters that XML forbids or normalizes, and underscores that would start an `_xHHHH_` escape.
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def build_sheet_cell(cell_type: str, value: Column | str) -> Column:
    """Build a 'text', 'number' or 'boolean' cell struct. Null or empty values give a blank cell."""
    value = col(value) if isinstance(value, str) else value
    return struct(lit(cell_type).alias("kind"), value.cast("string").alias("text"))


def write_workbooks(
    df: DataFrame,
    cells: dict[str, Column],
    path: str,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> str:
    """Replace the workbooks at `path` and return the new version directory.

    `cells` maps each header to a struct column with `kind` and `text`. Row order is preserved.
    """
    headers = list(cells)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            zip(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        has_output = False
        for first_record in records:
            chunk = chain([first_record], islice(records, rows_per_workbook - 1))
            yield pa.record_batch({"content": [_build_workbook(headers, chunk)]})
            has_output = True
        if not has_output and TaskContext.get().partitionId() == 0:
            yield pa.record_batch({"content": [_build_workbook(headers, [])]})

    field_arrays = {
        field: array(*(cell[field] for cell in cells.values()))
        for field in ("kind", "text")
    }
    workbooks_df = (
        df.select(*field_arrays.values())
        .toDF(*field_arrays)
        .mapInArrow(encode_partition, "content binary")
    )

    def write_files(version_dir: str) -> None:
        # The text writer copies bytes unchanged, so its commit protocol works for any file format.
        lines_df = workbooks_df.selectExpr(
            "string(substring(content, 1, length(content) - 1))"
        )
        lines_df.write.option("maxRecordsPerFile", 1).text(
            version_dir, compression="none", lineSep="\n"
        )
        storage = Storage(df.sparkSession)
        for file_number, part_file in enumerate(
            storage.glob(version_dir, "part-*"), start=1
        ):
            storage.publish(part_file, f"{version_dir}/combined_{file_number:05d}.xlsx")

    return StoredTable(df.sparkSession, path).commit(StructType(), write_files)


def _build_workbook(
    headers: Sequence[str], records: Iterable[Iterable[tuple]]
) -> bytes:
    """Serialize records to .xlsx bytes ending in a newline, stored as the ZIP archive comment."""
    buffer = io.BytesIO()
    column_letters = [_column_letters(index) for index in range(len(headers))]
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.comment = b"\n"
        for name, part in _FIXED_PARTS.items():
            archive.writestr(name, part)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8"
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
            header_row = [("text", header) for header in headers]
            for row_number, record in enumerate(chain([header_row], records), start=1):
                cells = (
                    _render_cell(f"{column}{row_number}", *cell)
                    for column, cell in zip(column_letters, record)
                )
                sheet.write(f'<row r="{row_number}">{"".join(cells)}</row>')
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _render_cell(address: str, cell_type: str | None, text: str | None) -> str:
    if not text:
        return ""
    if cell_type == "number":
        return f'<c r="{address}"><v>{text}</v></c>'
    if cell_type == "boolean":
        return f'<c r="{address}" t="b"><v>{int(text == "true")}</v></c>'
    escaped = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", escape(text))
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'
