"""Clean the three raw inputs: parse dates, trim names and deduplicate companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, year

from dealcast.functions.columns import drop_unnamed, require_columns
from dealcast.functions.dates import parse_day
from dealcast.functions.text import strip
from dealcast.operators.keyed import first_per_key


def filter_dated_deals(deals: DataFrame) -> DataFrame:
    """Keep deals with a `deal_date`: the announcement date, falling back to the completion date."""
    require_columns(
        deals, ["target_company", "announced_date", "completed_date"], "deal table"
    )
    parsed = deals.withColumns(
        {
            "target_company": strip("target_company"),
            "announced": parse_day("announced_date"),
            "completed": parse_day("completed_date"),
        }
    )
    with_deal_date = parsed.withColumn("deal_date", coalesce("announced", "completed"))
    return with_deal_date.withColumn("row_no", _deal_sort_key(deals)).filter(
        "deal_date IS NOT NULL"
    )


def _deal_sort_key(deals: DataFrame) -> Column:
    """Return the first available sort key: row number, source file position or deal date."""
    if "row_no" in deals.columns:
        return col("row_no")
    if {"file_path", "row_in_file"} <= set(deals.columns):
        return struct("file_path", "row_in_file")
    return col("deal_date")


def clean_companies(companies: DataFrame) -> DataFrame:
    """Deduplicate by `orgnr`, keeping the entire first row and adding a `source_rows` count.

    Rows with a null `orgnr` count as one company. A missing `nace_code` column is added as null.
    """
    if "nace_code" not in companies.columns:
        companies = companies.withColumn("nace_code", lit(None).cast("string"))
    deduplicated = first_per_key(
        drop_unnamed(companies), ["orgnr"], source_rows=count("*")
    )
    return deduplicated.withColumns(
        {name: strip(name) for name in ("legal_name", "nace_code")}
    )


def clean_board_changes(board_changes: DataFrame) -> DataFrame:
    """Trim `legal_name` and add `appointed` and `appointed_year` (null for unparseable dates)."""
    if "legal_name" in board_changes.columns:
        board_changes = board_changes.withColumn("legal_name", strip("legal_name"))
    parsed = board_changes.withColumn("appointed", parse_day("appointed_date"))
    return parsed.withColumn("appointed_year", year("appointed"))
