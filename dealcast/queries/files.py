"""Queries over exported files."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.operators.features import with_growth
from dealcast.operators.panel import build_panel_from_cells
from dealcast.plans import deal_workbook, ingest
from dealcast.runtime import materialize, scratch_folder
from dealcast.schema import METRICS
from dealcast.sources import company_workbooks, csv_tables, deal_exports
from dealcast.sources.tables import load


def combine_deal_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union deals by column name from all readable workbooks in the landing directory."""
    output = output or scratch_folder(spark, "combined-deals")
    combined = ingest.combine_deals(
        load(spark, data_dir, "deal_files"), output, [".xlsx"]
    )
    return combined.select(*deal_exports.DEAL_COLUMNS)


def combine_deal_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union deals by column name from all well-formed CSV files in the landing directory."""
    output = output or scratch_folder(spark, "combined-deals")
    combined = ingest.combine_deals(
        load(spark, data_dir, "deal_files"), output, [".csv"]
    )
    return combined.select(*deal_exports.DEAL_COLUMNS)


def deliver_deal_workbook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all workbook deals with their org numbers for analysts, and read the export back."""
    files = load(spark, data_dir, "deal_files")
    registry = load(spark, data_dir, "registry_units")
    output = output or scratch_folder(spark, "deal-workbooks")
    return deal_workbook.export_deal_workbooks(files, registry, output)


def deal_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how ingestion would handle each file in the landing directory."""
    return deal_exports.file_report(load(spark, data_dir, "deal_files"))


def deal_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across deal exports: each column's presence, spelling and type."""
    records = deal_exports.export_records(load(spark, data_dir, "deal_files"))
    return deal_exports.header_drift(materialize(records))


def load_company_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every amount cell from the company workbooks, with its company, metric and year."""
    files = load(spark, data_dir, "company_files")
    return ingest.workbook_amounts(files, scratch_folder(spark, "amounts"))


def load_board_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all board appointments from the company workbooks."""
    files = load(spark, data_dir, "company_files")
    return ingest.workbook_board_changes(files, scratch_folder(spark, "boards")).drop(
        "board_role"
    )


def panel_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the workbooks' seven metrics to one row per company-year and add revenue growth."""
    panel = with_growth(build_panel_from_cells(load_company_workbooks(spark, data_dir)))
    return panel.select("orgnr", "fiscal_year", *METRICS, "revenue_growth")


def companies_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks' company rows in the wide format used to build the training set."""
    return company_workbooks.company_table(
        load_company_workbooks(spark, data_dir)
    ).drop("row_no")


def training_csv_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the training set to CSV and read it back as a downstream stage would."""
    output = output or scratch_folder(spark, "training-csv")
    csv_tables.write_training_csv(load(spark, data_dir, "training_rows"), output)
    return csv_tables.read_training_csv(spark, output)
