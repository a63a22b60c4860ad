"""DuckDB SQL that simulates the CSV round trip, since SQL cannot open the exported files."""

from dealcast.schema import ACCOUNT_FEATURES

_NAN_AS_NULL = ", ".join(
    f"nullif({name}, 'nan') AS {name}" for name in ACCOUNT_FEATURES
)

TRAINING_ROWS_AFTER_CSV = f"""
SELECT * REPLACE (nullif(nullif(legal_name, ''), 'nan') AS legal_name,
                  nullif(nullif(nace_code, ''), 'nan') AS nace_code, {_NAN_AS_NULL})
FROM training_rows
"""
