"""DuckDB SQL for the expected contents of the streaming sinks after all input is processed."""

from dealcast.queries.evaluation_sql import LEAD_ROWS
from dealcast.queries.names_sql import DEALS_WITH_ORG_NUMBERS, WEIGHTED_MATCHES
from dealcast.queries.shared_sql import DATED_DEALS

STREAMED_DEALS_WITH_ORG_NUMBERS = f"""
SELECT * EXCLUDE (announced_date, completed_date) FROM ({DEALS_WITH_ORG_NUMBERS})
"""

MATCHES_WITH_DEAL_COUNTS = f"""
SELECT m.*, count(*) AS deal_count, min(row_no) AS first_row_no
FROM ({WEIGHTED_MATCHES}) m JOIN deals USING (target_company) GROUP BY ALL
"""

FIRST_DEAL_PER_UNIT = f"""
SELECT organisasjonsnummer, min(row_no) AS deal_row_no, arg_min(d.deal_date, row_no) AS deal_date,
       min(d.deal_date) AS earliest_date, count(*) AS deal_count
FROM {DATED_DEALS} d JOIN ({DEALS_WITH_ORG_NUMBERS}) USING (row_no)
WHERE orgnr_match_found GROUP BY organisasjonsnummer
"""

CURRENT_LEADS = f"""
SELECT model_name, lead_rank, row_no, orgnr, legal_name, deal_probability FROM {LEAD_ROWS}
"""
