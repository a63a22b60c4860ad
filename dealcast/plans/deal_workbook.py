"""Job that writes all exported deals, with organisation numbers, to workbooks for analysts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from dealcast.matching.registry import (
    ORG_NUMBER_COLUMN,
    attach_org_numbers,
    build_name_lookup,
)
from dealcast.plans.ingest import readable_exports
from dealcast.sources.deal_exports import TEXT_HEADERS, VALUE_HEADER, workbook_headers
from dealcast.sources.folders import read_files
from dealcast.sources.sheets import IS_DATA, cell_under, number_in, read_records
from dealcast.sources.workbook_output import build_sheet_cell, write_workbooks

log = logging.getLogger(__name__)

_MATCH_FLAG_COLUMN = "orgnr_match_found"


def export_deal_workbooks(
    files: DataFrame, registry: DataFrame, output: str
) -> DataFrame:
    """Overwrite the workbooks at `output` and return the deals read back from them.

    The output has the union of all source workbook columns, with headers trimmed and lowercased.
    Numbers stay numeric and dates are formatted as yyyy-MM-dd. If no export is readable, existing
    workbooks are left unchanged and an empty DataFrame is returned.
    """
    records, readable_count = readable_exports(files, [".xlsx"], output)
    if not readable_count:
        return _parse_exported_deals(records.limit(0))
    target_name = cell_under(TEXT_HEADERS["target_company"])["text"]
    deals = records.filter(IS_DATA).withColumns(
        {"row_no": struct("file_path", "row_in_file"), "target_company": target_name}
    )
    enriched = attach_org_numbers(deals, build_name_lookup(registry))
    output_columns = _sheet_columns(workbook_headers(records))
    folder = write_workbooks(
        enriched.orderBy("file_path", "row_in_file"), output_columns, output
    )
    log.info(
        "Wrote the deals of %d files to the workbooks in %s", readable_count, folder
    )
    return read_deal_workbooks(files.sparkSession, folder)


def read_deal_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each deal's source, target, dates, value and org number from the output workbooks."""
    return _parse_exported_deals(read_records(read_files(spark, folder)))


def _sheet_columns(headers: list[str]) -> dict[str, Column]:
    """Map normalised headers to cell expressions, appending underscores to resolve collisions."""
    match_columns = {
        ORG_NUMBER_COLUMN: build_sheet_cell("text", ORG_NUMBER_COLUMN),
        _MATCH_FLAG_COLUMN: build_sheet_cell("boolean", _MATCH_FLAG_COLUMN),
    }
    columns = {
        "file_path": build_sheet_cell("text", "file_path"),
        "row_in_file": build_sheet_cell("number", "row_in_file"),
    }
    for header in headers:
        name = header.strip().lower()
        while name in columns or name in match_columns:
            name += "_"
        columns[name] = cell_under(header)
    return columns | match_columns


def _parse_exported_deals(records: DataFrame) -> DataFrame:
    def get_cell_text(header: str) -> Column:
        return cell_under(header.lower())["text"]

    return records.filter(IS_DATA).select(
        get_cell_text("file_path").alias("file_path"),
        get_cell_text("row_in_file").cast("int").alias("row_in_file"),
        *(get_cell_text(header).alias(name) for name, header in TEXT_HEADERS.items()),
        number_in(cell_under(VALUE_HEADER.lower())).alias("deal_value"),
        get_cell_text(ORG_NUMBER_COLUMN).alias(ORG_NUMBER_COLUMN),
        get_cell_text(_MATCH_FLAG_COLUMN).cast("boolean").alias(_MATCH_FLAG_COLUMN),
    )
