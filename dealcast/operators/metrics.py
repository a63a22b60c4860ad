"""Ranking and classification metrics. Inputs need `score`, the label and non-null group columns."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from dealcast.operators.keyed import get_range_bucket_count, add_running_totals
from dealcast.runtime import materialize
from dealcast.schema import LABEL

BY_MODEL = ("model_name",)

_BINS_PER_LOG_ODDS = 256


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows where scoring failed: the score is null, NaN or outside [0, 1]."""
    return scores.filter("score BETWEEN 0 AND 1")


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a label of 0 or 1."""
    return filter_valid_scores(scores).filter(f"{LABEL} IN (0, 1)")


def compute_curve_points(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return class counts per group and distinct score, the input to all exact rank metrics.

    `hits` and `misses` count the positives and negatives at the score, `running_*` those at or
    above it and `total_*` those in the whole group. A first pass computes quantiles that split the
    scores into equal-frequency buckets. Buckets only distribute the sort; scores are not rounded.
    """
    labelled = filter_labelled_scores(scores)
    num_buckets = get_range_bucket_count(scores.sparkSession)
    percentiles = ", ".join(f"{bucket / num_buckets}D" for bucket in range(num_buckets))
    quantiles_sql = f"approx_percentile(score, array({percentiles}), {2 * num_buckets})"
    (quantiles,) = labelled.selectExpr(quantiles_sql).first()
    splits = sorted({-math.inf, 0.0, *(quantiles or []), math.inf})
    score_counts = labelled.groupBy(*group_cols, "score").agg(
        expr(f"count_if({LABEL} = 1) AS hits"), expr(f"count_if({LABEL} = 0) AS misses")
    )
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="band").transform(
        score_counts
    )
    bucketed_desc = bucketed.withColumn("band", expr("coalesce(-int(band), 0)"))
    return add_running_totals(
        bucketed_desc, group_cols, "band", [desc("score")], ["hits", "misses"]
    )


_PRECISION_SQL = "running_hits / (running_hits + running_misses)"
_PREVIOUS_PRECISION_SQL = """coalesce(try_divide(
    running_hits - hits, running_hits - hits + running_misses - misses), 1D)"""
_PAIR_COUNT_SQL = "(double(sum(hits)) * sum(misses))"
_RANK_METRICS_SQL = (
    "sum(hits) AS positives",
    "sum(misses) AS negatives",
    f"try_divide(sum(misses * (running_hits - hits / 2)), {_PAIR_COUNT_SQL}) AS roc_auc",
    f"try_divide(sum(hits * ({_PRECISION_SQL})), sum(hits)) AS average_precision",
)


def compute_rank_metrics(
    points: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Aggregate `compute_curve_points` per group; a metric is null if a class it needs is missing.

    `pr_auc` uses the trapezoidal rule starting at (recall 0, precision 1), whereas
    `average_precision` uses a step function. Tied pairs count as 0.5 in `roc_auc`.
    """
    metric_exprs = (
        *_RANK_METRICS_SQL,
        f"try_divide(sum(hits * ({_PRECISION_SQL} + {_PREVIOUS_PRECISION_SQL}) / 2), sum(hits)) AS pr_auc",
        "sum(hits + misses) AS row_count",
        "sum(score * (hits + misses)) / sum(hits + misses) AS mean_score",
    )
    return points.groupBy(*group_cols).agg(*map(expr, metric_exprs))


def precision_recall_curve(
    points: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision and recall per threshold, plus each group's zero-recall endpoint."""
    return points.selectExpr(
        *group_cols,
        f"""inline(slice(array(
                (score AS threshold, running_hits + running_misses AS predicted,
                 running_hits AS true_positives, {_PRECISION_SQL} AS precision_value,
                 try_divide(running_hits, total_hits) AS recall_value),
                (NULL AS threshold, 0L AS predicted,
                 0L AS true_positives, 1D AS precision_value, 0D AS recall_value)),
            1, if(running_hits = hits AND running_misses = misses, 2, 1)))""",
    )


def capacity_report(
    points: DataFrame, capacities: Sequence[int], group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision and recall at k per group and capacity, including ties at the threshold."""
    return (
        points.selectExpr("*", "running_hits + running_misses AS predicted")
        .withColumn("capacity", explode(lit(list(capacities))))
        .filter("""least(capacity, total_hits + total_misses)
               BETWEEN predicted - hits - misses + 1 AND predicted""")
        .selectExpr(
            *group_cols,
            "capacity",
            "score AS threshold",
            "predicted",
            "running_hits AS captured",
            "total_hits AS positives",
            f"{_PRECISION_SQL} AS precision_value",
            "coalesce(try_divide(running_hits, total_hits), 0D) AS recall_value",
        )
    )


def _count_outcomes(
    scores: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Count true and false positives and negatives. A score at the threshold predicts no deal."""
    return (
        filter_labelled_scores(scores)
        .withColumns({"actual": col(LABEL) == 1, "predicted": col("score") > threshold})
        .groupBy(*group_cols)
        .agg(
            expr("count_if(actual AND predicted) AS tp"),
            expr("count_if(actual AND NOT predicted) AS fn"),
            expr("count_if(NOT actual AND predicted) AS fp"),
            expr("count_if(NOT actual AND NOT predicted) AS tn"),
        )
    )


def confusion_matrix(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL, threshold: float = 0.5
) -> DataFrame:
    """Return the four cells of each group's confusion matrix, including zero counts."""
    return _count_outcomes(scores, group_cols, threshold).selectExpr(
        *group_cols,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, row_count)",
    )


def classification_report(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL, threshold: float = 0.5
) -> DataFrame:
    """Return five rows per group: both classes, accuracy, macro and support-weighted averages."""

    def build_class_metrics(
        label: int, true_pos: str, false_pos: str, false_neg: str
    ) -> list[str]:
        return [
            f"coalesce(try_divide({true_pos}, {true_pos} + {false_pos}), 0D) AS p{label}",
            f"coalesce(try_divide({true_pos}, {true_pos} + {false_neg}), 0D) AS r{label}",
            f"coalesce(try_divide(2 * {true_pos}, 2 * {true_pos} + fp + fn), 0D) AS f{label}",
            f"{true_pos} + {false_neg} AS n{label}",
        ]

    macro_avg_sql = ", ".join(f"({m}0 + {m}1) / 2" for m in "prf")
    weighted_avg_sql = ", ".join(f"({m}0 * n0 + {m}1 * n1) / (n0 + n1)" for m in "prf")
    return (
        _count_outcomes(scores, group_cols, threshold)
        .selectExpr(
            "*",
            *build_class_metrics(0, "tn", "fn", "fp"),
            *build_class_metrics(1, "tp", "fp", "fn"),
        )
        .selectExpr(
            *group_cols,
            f"""stack(5, '0', p0, r0, f0, n0,
                         '1', p1, r1, f1, n1,
                         'accuracy', NULL, NULL, (tp + tn) / (n0 + n1), n0 + n1,
                         'macro avg', {macro_avg_sql}, n0 + n1,
                         'weighted avg', {weighted_avg_sql}, n0 + n1)
                AS (report_line, precision_value, recall_value, f1, support)""",
        )
    )


def calibration_report(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compare the mean score with the observed deal rate in ten equal-width bins over [0, 1].

    Class weights inflate scores far above true probabilities. This table maps them to actual rates.
    """
    return (
        filter_labelled_scores(scores)
        .groupBy(*group_cols, expr("int(least(floor(score * 10), 9)) AS score_tenth"))
        .agg(
            count("*").alias("row_count"),
            F.sum(LABEL).alias("positives"),
            avg("score").alias("mean_score"),
            avg(LABEL).alias("deal_rate"),
        )
    )


def estimate_rank_metrics(
    scores: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    auc_tolerance: float = 0.005,
    precision_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision in one pass that shuffles only a small histogram.

    Scores are binned by log odds into at most about 10,000 bins. The histogram also bounds the
    error from the unknown order within bins. Groups whose error bound exceeds either tolerance
    fall back to the exact computation.
    """
    clamped_score = "least(greatest(score, 1e-9), 1 - 1e-9)"
    window_sql = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY bin DESC)"
    max_precision = "running_hits / (running_hits + running_misses - misses)"
    min_precision = (
        "(running_hits - hits + 1) / (running_hits - hits + 1 + running_misses)"
    )
    auc_error_bound = (
        f"try_divide(sum(if(mixed, double(hits) * misses / 2, 0)), {_PAIR_COUNT_SQL})"
    )
    precision_error_bound = f"""try_divide(
        sum(if(mixed AND hits > 0, hits * ({max_precision} - {min_precision}), 0)), sum(hits))"""
    exceeds_tolerance = f"({auc_error_bound} > {auc_tolerance} OR {precision_error_bound} > {precision_tolerance}) IS TRUE"
    estimates = materialize(
        filter_labelled_scores(scores)
        .selectExpr(
            "*",
            f"floor({_BINS_PER_LOG_ODDS} * ln({clamped_score} / (1 - {clamped_score}))) AS bin",
        )
        .groupBy(*group_cols, "bin")
        .agg(
            expr(f"count_if({LABEL} = 1) AS hits"),
            expr(f"count_if({LABEL} = 0) AS misses"),
            expr("min(score) < max(score) AS mixed"),
        )
        .selectExpr(
            "*",
            f"sum(hits) {window_sql} AS running_hits",
            f"sum(misses) {window_sql} AS running_misses",
        )
        .groupBy(*group_cols)
        .agg(*map(expr, _RANK_METRICS_SQL), expr(f"{exceeds_tolerance} AS too_coarse"))
    )
    accepted_estimates = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse")
    if fallback_groups.isEmpty():
        return accepted_estimates
    exact_metrics = compute_rank_metrics(
        compute_curve_points(
            scores.join(fallback_groups, list(group_cols), "semi"), group_cols
        ),
        group_cols,
    )
    return accepted_estimates.union(exact_metrics.select(accepted_estimates.columns))


def estimate_thresholds(
    scores: DataFrame, top_percents: Sequence[int], group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Estimate the score threshold for each top percentage, to about 0.01% of a group's rows."""
    percentiles = [1 - percent / 100 for percent in top_percents]
    quantiles = percentile_approx("score", percentiles, 10_000)
    thresholds_by_percent = map_from_arrays(lit(list(top_percents)), quantiles)
    return (
        filter_valid_scores(scores)
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), thresholds_by_percent.alias("by_percent"))
        .selectExpr("*", "explode(by_percent) AS (top_percent, threshold)")
        .select(*group_cols, "top_percent", "row_count", "threshold")
    )
