"""DuckDB SQL for the model evaluation queries over the score log."""

# Filter NaN explicitly: Parquet statistics ignore it, and DuckDB drops a range predicate
# when the statistics suggest it is always true.
_VALID_SCORES = (
    "(SELECT * FROM score_log WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"
)
_LABELED_SCORES = f"(SELECT *, deal_next_year AS y FROM {_VALID_SCORES} WHERE deal_next_year IN (0, 1))"


def _rank_metrics_sql(group_cols: str) -> str:
    """Return SQL for ROC AUC (from the positives' mid-ranks) and average precision per group."""
    return f"""(
    SELECT {group_cols}, count(*) AS row_count, sum(y)::bigint AS positives,
           row_count - positives AS negatives, avg(score) AS mean_score,
           (sum(y * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
               AS roc_auc,
           avg(share_above) FILTER (y = 1) AS average_precision
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                 avg(y) OVER (PARTITION BY {group_cols} ORDER BY score DESC) AS share_above
          FROM {_LABELED_SCORES} WINDOW rising AS (PARTITION BY {group_cols} ORDER BY score))
    GROUP BY {group_cols})"""


ROC_AUC = f"SELECT model_name, positives, negatives, roc_auc FROM {_rank_metrics_sql('model_name')}"

QUALITY_BY_YEAR = f"""
SELECT model_name, fiscal_year, row_count, positives, mean_score, roc_auc, average_precision
FROM {_rank_metrics_sql("model_name, fiscal_year")} WHERE fiscal_year IS NOT NULL
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT model_name, score AS threshold, count(*) OVER falling AS predicted,
       (sum(y) OVER falling)::bigint AS true_positives,
       true_positives / predicted AS precision_value,
       true_positives / nullif(sum(y) OVER (PARTITION BY model_name), 0) AS recall_value
FROM {_LABELED_SCORES} WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM {_LABELED_SCORES}
"""

PRECISION_RECALL_AREAS = f"""
SELECT model_name, sum(gain * (precision_value + earlier) / 2) AS pr_auc,
       sum(gain * precision_value) AS average_precision
FROM (SELECT *, recall_value - lag(recall_value) OVER walk AS gain,
             lag(precision_value) OVER walk AS earlier
      FROM ({PRECISION_RECALL_CURVE}) WINDOW walk AS (PARTITION BY model_name ORDER BY predicted))
GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
SELECT cells.model_name, actual, predicted, count(y) AS row_count
FROM (SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM (SELECT DISTINCT model_name FROM {_LABELED_SCORES})) cells
LEFT JOIN {_LABELED_SCORES} s
  ON s.model_name = cells.model_name AND y = actual AND (score > 0.5)::int = predicted
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, actual, row_count AS correct,
           sum(row_count) OVER (PARTITION BY model_name, actual) AS n,
           sum(row_count) OVER (PARTITION BY model_name, predicted) AS called,
           coalesce(correct / nullif(called, 0), 0) AS p,
           coalesce(correct / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM ({CONFUSION_MATRIX}) QUALIFY actual = predicted)
SELECT model_name, actual::varchar AS report_line, p AS precision_value, r AS recall_value,
       f AS f1, n::bigint AS support
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::bigint FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::bigint
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(correct) / sum(n), sum(n)::bigint
FROM classes GROUP BY 1
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(score * 10), 9)::int AS score_tenth, count(*) AS row_count,
       sum(y)::bigint AS positives, avg(score) AS mean_score, positives / row_count AS deal_rate
FROM {_LABELED_SCORES} GROUP BY model_name, score_tenth
"""

CAPACITY_REPORT = f"""
SELECT model_name, capacity, threshold, count(*) FILTER (score >= threshold) AS predicted,
       count(*) FILTER (score >= threshold AND y = 1) AS captured, sum(y)::bigint AS positives,
       captured / predicted AS precision_value, captured / greatest(positives, 1) AS recall_value
FROM (SELECT model_name, capacity, scores[least(capacity, len(scores))] AS threshold
      FROM (SELECT model_name, list(score ORDER BY score DESC) AS scores,
                   unnest([100, 500, 1000, 10000]) AS capacity
            FROM {_LABELED_SCORES} GROUP BY model_name))
JOIN {_LABELED_SCORES} USING (model_name) GROUP BY model_name, capacity, threshold
"""


def _top_500_sql(relation: str) -> str:
    return f"""(
    SELECT *, score AS deal_probability,
           row_number() OVER (PARTITION BY model_name ORDER BY score DESC, row_no)::int AS lead_rank
    FROM {relation} QUALIFY lead_rank <= 500)"""


LEAD_ROWS = _top_500_sql(_VALID_SCORES)
_LEAD_COLUMNS = (
    "model_name, lead_rank, orgnr, legal_name, fiscal_year, deal_probability"
)

TOP_LEADS = f"SELECT {_LEAD_COLUMNS} FROM {LEAD_ROWS}"

_BEST_ROW_PER_COMPANY = f"""(
    SELECT *, count(*) OVER (PARTITION BY model_name, orgnr) AS scored_rows
    FROM {_VALID_SCORES} WHERE orgnr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, orgnr ORDER BY score DESC, row_no) = 1)"""

TOP_LEADS_PER_COMPANY = (
    f"SELECT {_LEAD_COLUMNS}, scored_rows FROM {_top_500_sql(_BEST_ROW_PER_COMPANY)}"
)

LEAD_LIST_OVERLAP = f"""
WITH leads AS MATERIALIZED {LEAD_ROWS}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(DISTINCT a.orgnr) AS companies_a,
       count(DISTINCT b.orgnr) AS companies_b,
       count(DISTINCT a.orgnr) FILTER (a.orgnr = b.orgnr) AS shared_companies,
       shared_companies / nullif(companies_a + companies_b - shared_companies, 0) AS jaccard
FROM leads a JOIN leads b ON a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
"""
