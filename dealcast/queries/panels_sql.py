"""DuckDB SQL for the panel, feature and label queries."""

from dealcast.queries.names_sql import DEALS_WITH_ORG_NUMBERS, MATCHED_DEALS
from dealcast.queries.shared_sql import (
    COMPANY_YEARS,
    DATED_DEALS,
    parse_date,
    finite_or_zero,
    number,
)
from dealcast.schema import METRICS

_AMOUNT_COLUMNS = ", ".join(METRICS)
_SIGNED_LOG_EXPRS = ", ".join(
    f"{finite_or_zero(f'sign({m}) * ln(1 + abs({m}))')} AS {m}_log" for m in METRICS
)
_GROWTH_EXPRS = ", ".join(
    f"{finite_or_zero(f'({m} / previous_{m} - 1) * 100')} AS {m}_growth"
    for m in METRICS
)
_MARGIN_EXPR = f"{finite_or_zero('op_result / revenue * 100')} AS profit_margin"

LONG_AMOUNTS = f"""
SELECT orgnr, metric, fiscal_year, amount
FROM {COMPANY_YEARS} UNPIVOT INCLUDE NULLS (amount FOR metric IN ({_AMOUNT_COLUMNS}))
"""

FINANCIAL_PANEL = f"""
SELECT orgnr, fiscal_year, legal_name, nace_code, {_AMOUNT_COLUMNS} FROM {COMPANY_YEARS}
"""

YEARLY_GROWTH = f"SELECT orgnr, fiscal_year, {_GROWTH_EXPRS} FROM {COMPANY_YEARS}"

MARGIN_AND_SIGNED_LOGS = f"SELECT orgnr, fiscal_year, {_MARGIN_EXPR}, {_SIGNED_LOG_EXPRS} FROM {COMPANY_YEARS}"

BOARD_COUNTS_AND_LATEST_DATES = f"""
SELECT orgnr, year(appointed)::int AS appointed_year, count(*) AS change_count,
       max(appointed) AS last_appointed
FROM (SELECT orgnr, {parse_date("appointed_date")} AS appointed FROM board_changes)
WHERE orgnr IS NOT NULL AND appointed IS NOT NULL GROUP BY ALL
"""

BOARD_CHANGES_PER_YEAR = (
    f"SELECT * EXCLUDE (last_appointed) FROM ({BOARD_COUNTS_AND_LATEST_DATES})"
)

_YEARS_WITH_BOARD_CHANGES = f"""(
    SELECT p.*, coalesce(change_count, 0) AS board_changes_last_year
    FROM {COMPANY_YEARS} p LEFT JOIN ({BOARD_CHANGES_PER_YEAR}) b
      ON b.orgnr = p.orgnr AND appointed_year = fiscal_year - 1)"""

BOARD_CHANGES_LAST_YEAR = f"""
SELECT orgnr, fiscal_year, board_changes_last_year FROM {_YEARS_WITH_BOARD_CHANGES}
"""

_YEARS_BEFORE_DEAL = f"""(
    SELECT * FROM {_YEARS_WITH_BOARD_CHANGES}
    LEFT JOIN (SELECT company_row_no AS row_no, arg_min(deal_date, deal_row_no) AS deal_date
               FROM {MATCHED_DEALS} GROUP BY company_row_no) USING (row_no)
    WHERE (deal_date IS NULL OR fiscal_year < year(deal_date)) AND EXISTS {DATED_DEALS})"""

_LABEL_EXPR = "if(fiscal_year = year(deal_date) - 1, 1, 0) AS deal_next_year"

COMPANY_YEAR_PANEL = f"""
SELECT orgnr, fiscal_year, legal_name, nace_code, (deal_date IS NOT NULL)::int AS has_deal,
       deal_date, {_AMOUNT_COLUMNS}, board_changes_last_year
FROM {_YEARS_BEFORE_DEAL}
"""

TRAINING_SET = f"""
SELECT orgnr, legal_name, {_LABEL_EXPR}, fiscal_year, board_changes_last_year,
       {_SIGNED_LOG_EXPRS}, {_GROWTH_EXPRS}, {_MARGIN_EXPR}, nace_code
FROM {_YEARS_BEFORE_DEAL}
"""


def _labels(deal_filter: str) -> str:
    return f"""
    SELECT orgnr, fiscal_year, {_LABEL_EXPR} FROM {COMPANY_YEARS}
    LEFT JOIN (
        SELECT {number("organisasjonsnummer")} AS orgnr, arg_min(deal_date, row_no) AS deal_date
        FROM {DATED_DEALS} JOIN ({DEALS_WITH_ORG_NUMBERS}) USING (row_no)
        WHERE {deal_filter} GROUP BY ALL) USING (orgnr)
    WHERE deal_date IS NULL OR fiscal_year < year(deal_date)"""


LABELS_BY_ORG_NUMBER = _labels("true")

LABEL_CHANGES_SINCE_2022 = f"""
SELECT coalesce(o.orgnr, n.orgnr) AS orgnr, coalesce(o.fiscal_year, n.fiscal_year) AS fiscal_year,
       CASE WHEN n.fiscal_year IS NULL THEN 'delete' WHEN o.fiscal_year IS NULL THEN 'insert'
            ELSE 'update' END AS change_kind,
       o.deal_next_year AS old_label, n.deal_next_year AS new_label
FROM ({_labels("loaded_at < '2022-01-01'")}) o FULL JOIN ({LABELS_BY_ORG_NUMBER}) n
  ON o.orgnr IS NOT DISTINCT FROM n.orgnr AND o.fiscal_year = n.fiscal_year
WHERE o.deal_next_year IS DISTINCT FROM n.deal_next_year
"""
