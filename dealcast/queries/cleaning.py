"""Queries that clean the raw tables or report on their data quality."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.functions.columns import union_all
from dealcast.operators import cleaning, quality
from dealcast.operators.panel import Accounts
from dealcast.plans.training_set import quarantine_broken_rows
from dealcast.runtime import scratch_folder
from dealcast.sources.store import StoredTable
from dealcast.sources.tables import load, read_table, table_path

# The columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    "companies": ("orgnr",),
    "deals": ("target_company", "announced_date", "completed_date", "bidder_company"),
    "board_changes": (
        "orgnr",
        "legal_name",
        "board_role",
        "appointed_date",
        "loaded_at",
    ),
    "training_rows": ("orgnr", "fiscal_year"),
    "score_log": ("model_name", "orgnr", "fiscal_year"),
}
DATE_COLUMNS = {
    "announced_date": "deals",
    "completed_date": "deals",
    "appointed_date": "board_changes",
}


def clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals that have a date, with parsed dates and trimmed target names."""
    return cleaning.filter_dated_deals(load(spark, data_dir, "deals")).select(
        "row_no", "target_company", "announced", "completed", "deal_date", "deal_value"
    )


def clean_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated wide company table and report each row's completeness."""
    table = StoredTable(spark, output or scratch_folder(spark, "clean-companies"))
    companies = table.replace(
        cleaning.clean_companies(load(spark, data_dir, "companies"))
    )
    amount_count = Accounts.of(companies).filled_amounts().alias("filled_amounts")
    return companies.select(
        "orgnr", "row_no", "legal_name", "nace_code", "source_rows", amount_count
    )


def clean_board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all board changes, with parsed dates and trimmed names."""
    return cleaning.clean_board_changes(load(spark, data_dir, "board_changes")).select(
        "orgnr", "legal_name", "board_role", "appointed", "appointed_year"
    )


def date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid and valid values in each date column."""
    return union_all(
        quality.date_parse_report(load(spark, data_dir, table), column)
        for column, table in DATE_COLUMNS.items()
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each table."""
    return union_all(
        quality.duplicate_report(load(spark, data_dir, table), table, key_cols)
        for table, key_cols in NATURAL_KEYS.items()
    )


def financial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting companies per metric and year, distinguishing zeros from missing values."""
    return quality.financial_coverage(
        cleaning.clean_companies(load(spark, data_dir, "companies"))
    )


def validate_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid training rows and return the validation failures for each."""
    training_rows = read_table(
        spark, table_path(data_dir, "training_rows"), "training set"
    )
    return quarantine_broken_rows(
        training_rows, output or scratch_folder(spark, "checked-rows")
    )


def approx_distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct targets per year to size the matching workload."""
    return quality.distinct_target_estimates(
        cleaning.filter_dated_deals(load(spark, data_dir, "deals"))
    )
