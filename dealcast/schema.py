"""Constants shared by all jobs: metrics, model features and input table schemas."""

# The seven accounting metrics, mapped to their column header prefixes in company workbooks.
METRIC_HEADER_PREFIXES = {
    "revenue": "Sum driftsinnt.",
    "op_result": "Driftsres.",
    "goods_cost": "Vareforbr.",
    "wages": "Lønnskostnader",
    "depreciation": "Avskr. varige driftsmidl.",
    "other_costs": "Andre driftskostnader",
    "total_costs": "Sum driftskostn.",
}
METRICS = tuple(METRIC_HEADER_PREFIXES)

LABEL = "deal_next_year"
ACCOUNT_FEATURES = (
    *(f"{metric}_log" for metric in METRICS),
    *(f"{metric}_growth" for metric in METRICS),
    "profit_margin",
)
NUMERIC_FEATURES = ("board_changes_last_year", *ACCOUNT_FEATURES)

SPLIT_YEAR = 2021
OUTREACH_CAPACITY = 500
SEED = 42

# `row_no` is a row's position in its source. "First" always means the lowest `row_no`.
DEALS_SCHEMA = (
    "row_no bigint, target_company string, announced_date string, completed_date string, "
    "bidder_company string, seller_company string, deal_value double, deal_description string, "
    "loaded_at timestamp_ntz"
)
BOARD_CHANGES_SCHEMA = (
    "orgnr bigint, legal_name string, board_role string, appointed_date string, "
    "loaded_at timestamp_ntz"
)
REGISTRY_UNITS_SCHEMA = (
    "row_no bigint, organisasjonsnummer string, navn string, legal_form string, "
    "nace_code string, municipality string, employees int, activity string"
)
CHECKED_DEALS_SCHEMA = (
    "row_no bigint, target_company string, announced_date string, completed_date string, "
    "verified_orgnr bigint"
)
FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
TRAINING_ROWS_SCHEMA = (
    "row_no bigint, orgnr bigint, legal_name string, deal_next_year int, fiscal_year int, "
    "board_changes_last_year bigint, "
    + "".join(f"{feature} double, " for feature in ACCOUNT_FEATURES)
    + "nace_code string"
)
SCORE_LOG_SCHEMA = (
    "row_no bigint, model_name string, orgnr bigint, legal_name string, fiscal_year int, "
    "deal_next_year int, score double, scored_at timestamp_ntz"
)

# `companies` has no fixed schema. It has row_no, orgnr, legal_name, optionally nace_code, and a
# double column `<metric>_<year>` for each metric and year it covers.
FIXED_SCHEMAS = {
    "deals": DEALS_SCHEMA,
    "board_changes": BOARD_CHANGES_SCHEMA,
    "registry_units": REGISTRY_UNITS_SCHEMA,
    "deal_files": FILES_SCHEMA,
    "company_files": FILES_SCHEMA,
    "prospect_deal_files": FILES_SCHEMA,
    "checked_deals": CHECKED_DEALS_SCHEMA,
    "training_rows": TRAINING_ROWS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}
