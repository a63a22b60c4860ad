import math

import pytest

from dealcast.operators import metrics
from dealcast.queries import evaluation
from dealcast.sources.tables import load
from tests.building import score_log
from tests.comparing import assert_rows

INVALID_SCORE_PAIRS = [(None, 1), (math.nan, 1), (-1.0, 0), (0.4, None)]


def test_rank_metrics_match_hand_computed_values(spark):
    scores_df = score_log(
        spark,
        plain=[(0.9, 0), (0.8, 1), (0.7, 1), (0.1, 0), *INVALID_SCORE_PAIRS],
        tied=[(0.0, 1), (-0.0, 0), (0.0, 0), (0.0, 0)],
        no_deals=[(1.0, 0)],
        failed=INVALID_SCORE_PAIRS,
    )
    metrics_df = metrics.compute_rank_metrics(metrics.compute_curve_points(scores_df))
    assert_rows(
        metrics_df.select("model_name", "roc_auc", "pr_auc", "average_precision"),
        [
            ("plain", 0.5, 5 / 12, 7 / 12),
            ("tied", 0.5, 5 / 8, 1 / 4),
            ("no_deals", None, None, None),
        ],
    )


def test_tied_scores_can_exceed_capacity(spark):
    points_df = metrics.compute_curve_points(
        score_log(spark, m=[(0.9, 1), (0.8, 0), (0.8, 0), (0.7, 1)])
    )
    assert_rows(
        metrics.capacity_report(points_df, [2, 9]),
        [("m", 2, 0.8, 3, 1, 2, 1 / 3, 0.5), ("m", 9, 0.7, 4, 2, 2, 0.5, 1.0)],
    )


def test_score_at_decision_threshold_predicts_no_deal(spark):
    scores_df = score_log(spark, m=[(0.5, 0), (0.6, 0)])
    assert_rows(
        metrics.classification_report(scores_df).drop("model_name"),
        [
            ("0", 1.0, 0.5, 2 / 3, 2),
            ("1", 0.0, 0.0, 0.0, 0),
            ("accuracy", None, None, 0.5, 2),
            ("macro avg", 0.5, 0.25, 1 / 3, 2),
            ("weighted avg", 1.0, 0.5, 2 / 3, 2),
        ],
    )


def test_approx_metrics_are_close_to_exact_metrics(spark, small_data):
    exact_df = metrics.compute_rank_metrics(
        metrics.compute_curve_points(load(spark, small_data, "score_log"))
    )
    estimates = evaluation.approx_rank_metrics(spark, small_data).collect()
    for estimate, expected in zip(
        sorted(estimates), sorted(exact_df.collect()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.roc_auc == pytest.approx(expected.roc_auc, abs=0.005)
        assert estimate.average_precision == pytest.approx(
            expected.average_precision, abs=0.01
        )


def test_scores_too_close_to_bin_are_ranked_exactly(spark):
    scores_df = score_log(
        spark, close=[(0.5 + i * 1e-9, int(i > 7)) for i in range(10)]
    )
    assert_rows(metrics.estimate_rank_metrics(scores_df), [("close", 2, 8, 1.0, 1.0)])


def test_approx_thresholds_select_requested_top_percent(spark, small_data):
    rows = metrics.filter_valid_scores(load(spark, small_data, "score_log")).collect()
    thresholds = evaluation.approx_score_thresholds(spark, small_data).collect()
    assert len(thresholds) == 5 * len({row.model_name for row in rows})
    for model_name, percent, count, threshold in thresholds:
        scores = [row.score for row in rows if row.model_name == model_name]
        expected_count = count * percent / 100
        tolerance = 0.001 * count + 1
        assert count == len(scores) and threshold in scores
        assert sum(score > threshold for score in scores) <= expected_count + tolerance
        assert sum(score >= threshold for score in scores) >= expected_count - tolerance
