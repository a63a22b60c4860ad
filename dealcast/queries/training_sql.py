"""DuckDB SQL equivalents of the training data preparation queries."""

from dealcast.queries.shared_sql import finite_or_zero
from dealcast.schema import NUMERIC_FEATURES

_SPLIT_EXPR = (
    "if(fiscal_year IS NULL, 'neither', if(fiscal_year < 2021, 'train', 'test'))"
)

TIME_SPLIT_BALANCE = f"""
SELECT side, count(row_no) AS row_count, count(*) FILTER (deal_next_year = 1) AS positives,
       count(*) FILTER (deal_next_year = 0) AS negatives, count(DISTINCT orgnr) AS company_count,
       positives / nullif(row_count, 0) AS positive_rate, positives = 0 AS no_positives
FROM (VALUES ('train'), ('test'), ('neither')) sides(side) LEFT JOIN training_rows ON side = {_SPLIT_EXPR}
GROUP BY side
"""

CLASS_WEIGHTS = """
SELECT row_no, deal_next_year, total / (2 * alike) AS balanced_weight,
       if(deal_next_year = 1, (total - alike) / alike, 1) AS boost_weight
FROM (SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY deal_next_year) AS alike
      FROM training_rows WHERE fiscal_year < 2021 AND deal_next_year IN (0, 1))
"""

INDUSTRY_INDICES = """
WITH codes AS (
    SELECT nace_code, row_number() OVER (ORDER BY nace_code)::int - 1 AS slot
    FROM training_rows WHERE nace_code IS NOT NULL GROUP BY nace_code)
SELECT row_no, nace_code, slot, 'NACE_' || nace_code AS feature_name,
       (SELECT count(*) FROM codes)::int AS slot_count
FROM training_rows LEFT JOIN codes USING (nace_code)
"""

_NUMERIC_FEATURE_EXPRS = ", ".join(
    finite_or_zero(f"{name}::double") for name in NUMERIC_FEATURES
)

FEATURE_MATRIX = f"""
SELECT row_no, {_SPLIT_EXPR} AS side, deal_next_year, len(dense)::int AS feature_count,
       [i::int FOR i IN range(len(dense)) IF dense[i + 1] <> 0] AS feature_indices,
       [x FOR x IN dense IF x <> 0] AS feature_values
FROM (SELECT *, [{_NUMERIC_FEATURE_EXPRS}] || [if(i = slot, 1, 0)::double FOR i IN range(slot_count)] AS dense
      FROM training_rows JOIN ({INDUSTRY_INDICES}) USING (row_no))
WHERE fiscal_year IS NOT NULL
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT fiscal_year < 2021 AS is_past, 1 / count(*) OVER (PARTITION BY is_past) AS weight,
           unnest({list(NUMERIC_FEATURES)}) AS feature_name, unnest([{_NUMERIC_FEATURE_EXPRS}]) AS x
    FROM training_rows WHERE fiscal_year IS NOT NULL),
bins AS (
    SELECT feature_name, (sign(x) * greatest(1, ceil(2 * ln(1 + abs(x)))))::int AS bin,
           sum(if(is_past, weight, 0)) AS train, sum(if(is_past, 0, weight)) AS test
    FROM cells GROUP BY ALL)
SELECT feature_name, sum(if(bin = 0, train, 0)) AS train_zero_share,
       sum(if(bin = 0, test, 0)) AS test_zero_share, sum(abs(train - test)) / 2 AS shift
FROM bins GROUP BY feature_name
"""
