"""Job that enriches a deal table with organisation numbers from the registry."""

import logging

from pyspark.sql import DataFrame

from dealcast.functions.columns import normalize_columns, require_columns
from dealcast.matching.registry import attach_org_numbers, build_name_lookup
from dealcast.sources.store import StoredTable

log = logging.getLogger(__name__)


def write_deals_with_numbers(
    deals: DataFrame, registry: DataFrame, output: str
) -> DataFrame:
    """Write and return the deals with normalised column names, an org number and a match flag."""
    deals = normalize_columns(deals)
    uses_export_header = (
        "target company" in deals.columns and "target_company" not in deals.columns
    )
    target_col = "target company" if uses_export_header else "target_company"
    require_columns(deals, [target_col], "deal table")
    enriched = attach_org_numbers(deals, build_name_lookup(registry), target_col)
    stored = StoredTable(deals.sparkSession, output).replace(enriched)
    matched_count, total_count = stored.selectExpr(
        "count_if(orgnr_match_found)", "count(*)"
    ).first()
    log.info(
        "Found a number for %d of %d deals; wrote them to %s",
        matched_count,
        total_count,
        output,
    )
    return stored
