"""DuckDB reference SQL for the cleaning queries."""

from dealcast.queries.shared_sql import (
    COMPANY_YEARS,
    DATED_DEALS,
    DEDUPLICATED_COMPANIES,
    YEARS,
    parse_date,
    strip,
)
from dealcast.schema import METRICS, NUMERIC_FEATURES

CLEAN_DEALS = f"""
SELECT row_no, {strip("target_company")} AS target_company, {parse_date("announced_date")} AS announced,
       {parse_date("completed_date")} AS completed, deal_date, deal_value
FROM {DATED_DEALS}
"""

_AMOUNT_PRESENT_FLAGS = ", ".join(
    f"isnan({metric}_{year}) IS FALSE" for metric in METRICS for year in YEARS
)

CLEAN_COMPANIES = f"""
SELECT orgnr, row_no, {strip("legal_name")} AS legal_name, {strip("nace_code")} AS nace_code,
       source_rows, list_sum([{_AMOUNT_PRESENT_FLAGS}]::int[])::int AS filled_amounts
FROM {DEDUPLICATED_COMPANIES}
"""

CLEAN_BOARD_CHANGES = f"""
SELECT orgnr, {strip("legal_name")} AS legal_name, board_role,
       {parse_date("appointed_date")} AS appointed, year(appointed)::int AS appointed_year
FROM board_changes
"""


def _date_counts_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{column}' AS date_column, count(*) AS total_rows,
           count(*) FILTER (text = '') AS missing_rows,
           count(*) FILTER (text <> '' AND parsed IS NULL) AS invalid_rows,
           count(parsed) AS valid_rows, min(parsed) AS first_day, max(parsed) AS last_day
    FROM (SELECT coalesce({strip(column)}, '') AS text, {parse_date(column)} AS parsed FROM {table})"""


DATE_PARSE_REPORT = f"""
{_date_counts_sql("deals", "announced_date")}
UNION ALL {_date_counts_sql("deals", "completed_date")}
UNION ALL {_date_counts_sql("board_changes", "appointed_date")}
"""


def _duplicate_counts_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::bigint AS total_rows,
           count(*) AS distinct_keys, total_rows - distinct_keys AS surplus_rows,
           count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS largest_group
    FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL)"""


DUPLICATE_REPORT = f"""
{_duplicate_counts_sql("companies", "orgnr")}
UNION ALL {_duplicate_counts_sql("deals", "target_company, announced_date, completed_date, bidder_company")}
UNION ALL {_duplicate_counts_sql("board_changes", "*")}
UNION ALL {_duplicate_counts_sql("training_rows", "orgnr, fiscal_year")}
UNION ALL {_duplicate_counts_sql("score_log", "model_name, orgnr, fiscal_year")}
"""

_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, fiscal_year, {metric} AS x, previous_{metric} AS p FROM panel"
    for metric in METRICS
)

FINANCIAL_COVERAGE = f"""
WITH panel AS {COMPANY_YEARS}
SELECT metric, fiscal_year, count(*) FILTER (isfinite(x)) AS reported,
       count(*) - reported AS unreported, count(*) FILTER (x = 0) AS zero_amounts,
       count(*) FILTER (isfinite(x) AND x < 0) AS negative_amounts,
       count(*) FILTER (isfinite(x) AND isfinite(p) AND p <> 0) AS growth_defined
FROM ({_UNPIVOTED_METRICS}) GROUP BY metric, fiscal_year
"""

_ANY_BAD_FEATURE = " OR ".join(
    f"isfinite({name}::double) IS NOT TRUE" for name in NUMERIC_FEATURES
)
_SAME_COMPANY = "SELECT 1 FROM training_rows o WHERE o.orgnr = t.orgnr"
_VALIDATION_CHECKS = {
    "missing_key": "orgnr IS NULL OR fiscal_year IS NULL",
    "repeated_key": f"""EXISTS ({_SAME_COMPANY}
        AND o.fiscal_year = t.fiscal_year AND o.row_no < t.row_no)""",
    "bad_label": "deal_next_year NOT IN (0, 1)",
    "bad_feature": _ANY_BAD_FEATURE,
    "after_deal": f"""EXISTS ({_SAME_COMPANY}
        AND o.fiscal_year < t.fiscal_year AND o.deal_next_year = 1)""",
}

TRAINING_ROW_PROBLEMS = " UNION ALL ".join(
    f"SELECT row_no, '{problem}' AS problem, orgnr, fiscal_year FROM training_rows t WHERE {predicate}"
    for problem, predicate in _VALIDATION_CHECKS.items()
)

EXACT_DISTINCT_TARGETS = f"""
SELECT coalesce(deal_year, 'all') AS deal_period, count(*) AS deal_count,
       count(DISTINCT {strip("target_company")}) AS distinct_targets
FROM (SELECT *, strftime(deal_date, '%Y') AS deal_year FROM {DATED_DEALS})
GROUP BY ROLLUP (deal_year)
"""
