"""Queries that build company-year tables, their features and their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealcast.matching.registry import build_name_lookup
from dealcast.operators import features, panel
from dealcast.operators.cleaning import clean_companies
from dealcast.plans import label_table, training_set
from dealcast.plans.inputs import RawInputs
from dealcast.plans.stages import LeadRun
from dealcast.runtime import scratch_folder
from dealcast.schema import METRICS
from dealcast.sources.tables import load, table_path

_KEY_COLUMNS = ("orgnr", "fiscal_year")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_companies(load(spark, data_dir, "companies"))


def unpivot_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the financials to one row per company, metric and year."""
    return panel.unpivot_amounts(_companies(spark, data_dir))


def financial_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven metrics for every company-year, including years with no reported values."""
    company_years = panel.company_years(_companies(spark, data_dir))
    return company_years.select(*_KEY_COLUMNS, "legal_name", "nace_code", *METRICS)


def board_changes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count board appointments per company and calendar year."""
    counts = panel.board_changes_per_year(load(spark, data_dir, "board_changes"))
    return counts.drop("last_appointed")


def board_changes_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previous year's board appointments for every company-year."""
    companies = load(spark, data_dir, "companies")
    board_history = panel.add_board_history(
        companies.select("orgnr").distinct(), load(spark, data_dir, "board_changes")
    )
    company_years = board_history.select(
        "*", panel.explode_years(panel.Accounts.of(companies).years)
    )
    return company_years.select(*_KEY_COLUMNS, panel.board_changes_last_year())


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's year-over-year growth as a percentage."""
    company_years = panel.company_years(_companies(spark, data_dir), with_previous=True)
    return features.with_growth(company_years).select(
        *_KEY_COLUMNS, *(f"{name}_growth" for name in METRICS)
    )


def margin_and_signed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit margin and each metric's signed log transform."""
    company_years = features.with_margin_and_logs(
        panel.company_years(_companies(spark, data_dir))
    )
    return company_years.select(
        *_KEY_COLUMNS, "profit_margin", *(f"{name}_log" for name in METRICS)
    )


def build_company_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's raw financials and board turnover for the years before its deal."""
    return training_set.labelled_panel(RawInputs.of_folder(spark, data_dir)).select(
        *(*_KEY_COLUMNS, "legal_name", "nace_code", "has_deal", "deal_date"),
        *(*METRICS, "board_changes_last_year"),
    )


def build_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labeled company-years with their model features."""
    output = output or scratch_folder(spark, "training-set")
    return training_set.build_training_set(RawInputs.of_folder(spark, data_dir), output)


def training_set_from_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the training set from the company workbooks and their deal workbooks."""
    input_dirs = (
        table_path(data_dir, name) for name in ("prospect_deal_files", "company_files")
    )
    output = output or scratch_folder(spark, "workbook-run")
    return LeadRun(spark, *input_dirs, None, output).training_set()


def labels_by_org_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each company-year, joining deals to companies on the registry org number."""
    deals = load(spark, data_dir, "deals")
    registry = load(spark, data_dir, "registry_units")
    first_deals = label_table.get_first_deals(deals, build_name_lookup(registry))
    return label_table.build_labels_by_org_number(
        load(spark, data_dir, "companies"), first_deals
    )


def merge_new_deals_into_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2022-01-01",
) -> DataFrame:
    """Write labels from deals loaded before `since`, merge newer deals and return the changes."""
    output = output or scratch_folder(spark, "labels")
    table = label_table.LabelTable(output, load(spark, data_dir, "companies"))
    deals = load(spark, data_dir, "deals")
    is_new = col("loaded_at") >= lit(since).cast("timestamp_ntz")
    table.rebuild(deals.filter(~is_new), load(spark, data_dir, "registry_units"))
    return table.merge(deals.filter(is_new))
