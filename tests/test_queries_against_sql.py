"""Compare every query that has an exact result with its reference SQL run in DuckDB."""

import pytest

from dealcast.queries import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    names,
    names_sql,
    panels,
    panels_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.comparing import assert_matches_sql, connect_duckdb

REFERENCE_SQL = {
    files.training_csv_handover: files_sql.TRAINING_ROWS_AFTER_CSV,
    cleaning.clean_deals: cleaning_sql.CLEAN_DEALS,
    cleaning.clean_companies: cleaning_sql.CLEAN_COMPANIES,
    cleaning.clean_board_changes: cleaning_sql.CLEAN_BOARD_CHANGES,
    cleaning.date_parse_report: cleaning_sql.DATE_PARSE_REPORT,
    cleaning.duplicate_report: cleaning_sql.DUPLICATE_REPORT,
    cleaning.financial_coverage: cleaning_sql.FINANCIAL_COVERAGE,
    cleaning.validate_training_rows: cleaning_sql.TRAINING_ROW_PROBLEMS,
    names.name_match_keys: names_sql.NAME_MATCH_KEYS,
    names.registry_name_lookup: names_sql.REGISTRY_NAME_LOOKUP,
    names.attach_org_numbers: names_sql.DEALS_WITH_ORG_NUMBERS,
    names.match_without_legal_suffix: names_sql.MATCHES_WITHOUT_LEGAL_SUFFIX,
    names.tiered_org_number_match: names_sql.TIERED_MATCHES,
    names.approx_registry_match: names_sql.NEAREST_REGISTRY_NAMES,
    names.fuzzy_match_weighted: names_sql.WEIGHTED_MATCHES,
    names.fuzzy_match_levenshtein: names_sql.LEVENSHTEIN_MATCHES,
    names.fuzzy_review_candidates: names_sql.NEAR_MISSES,
    names.companies_with_deals: names_sql.COMPANIES_WITH_DEALS,
    names.first_deal_per_company: names_sql.FIRST_DEAL_PER_COMPANY,
    names.match_rate_report: names_sql.MATCH_RATE,
    names.contested_matches: names_sql.CONTESTED_MATCHES,
    names.match_cutoff_sweep: names_sql.CUTOFF_SWEEP,
    names.ambiguous_company_names: names_sql.AMBIGUOUS_COMPANY_NAMES,
    names.match_route_agreement: names_sql.ROUTE_AGREEMENT,
    names.target_name_clusters: names_sql.TARGET_NAME_CLUSTERS,
    names.company_alias_clusters: names_sql.COMPANY_ALIAS_CLUSTERS,
    panels.unpivot_financials: panels_sql.LONG_AMOUNTS,
    panels.financial_panel: panels_sql.FINANCIAL_PANEL,
    panels.board_changes_per_year: panels_sql.BOARD_CHANGES_PER_YEAR,
    panels.board_changes_last_year: panels_sql.BOARD_CHANGES_LAST_YEAR,
    panels.yoy_growth: panels_sql.YEARLY_GROWTH,
    panels.margin_and_signed_logs: panels_sql.MARGIN_AND_SIGNED_LOGS,
    panels.build_company_year_panel: panels_sql.COMPANY_YEAR_PANEL,
    panels.build_training_set: panels_sql.TRAINING_SET,
    panels.labels_by_org_number: panels_sql.LABELS_BY_ORG_NUMBER,
    panels.merge_new_deals_into_labels: panels_sql.LABEL_CHANGES_SINCE_2022,
    training.time_split_drift: training_sql.FEATURE_DRIFT,
    training.time_split_balance: training_sql.TIME_SPLIT_BALANCE,
    training.class_weights: training_sql.CLASS_WEIGHTS,
    training.one_hot_industry: training_sql.INDUSTRY_INDICES,
    training.feature_matrix: training_sql.FEATURE_MATRIX,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.pr_auc_and_average_precision: evaluation_sql.PRECISION_RECALL_AREAS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.capacity_report: evaluation_sql.CAPACITY_REPORT,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.model_quality_by_year: evaluation_sql.QUALITY_BY_YEAR,
    evaluation.top_leads: evaluation_sql.TOP_LEADS,
    evaluation.top_leads_per_company: evaluation_sql.TOP_LEADS_PER_COMPANY,
    evaluation.lead_list_overlap: evaluation_sql.LEAD_LIST_OVERLAP,
    streams.stream_attach_org_numbers: streams_sql.STREAMED_DEALS_WITH_ORG_NUMBERS,
    streams.stream_fuzzy_match: streams_sql.MATCHES_WITH_DEAL_COUNTS,
    streams.stream_first_deal_per_unit: streams_sql.FIRST_DEAL_PER_UNIT,
    streams.stream_board_change_counts: panels_sql.BOARD_COUNTS_AND_LATEST_DATES,
    streams.stream_top_leads: streams_sql.CURRENT_LEADS,
}


@pytest.fixture(scope="module")
def database(small_data):
    """Connect to DuckDB and precompute the slow all-pairs name comparison so queries can reuse it."""
    connection = connect_duckdb(small_data)
    connection.execute(f"CREATE TABLE weighted_pairs AS {names_sql.WEIGHTED_PAIRS}")
    return connection


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_data, database, query):
    sql = REFERENCE_SQL[query].replace(names_sql.WEIGHTED_PAIRS, "weighted_pairs")
    assert_matches_sql(query(spark, small_data), database, sql)
