"""Test the models, mostly with small tree ensembles on synthetic rows with a known signal."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import asc_nulls_last, desc, expr
from dealcast.models.encoding import FeatureSpace
from dealcast.plans.scoring import rank_open_prospects, score_companies
from dealcast.queries import names, streams, training
from dealcast.schema import LABEL, TRAINING_ROWS_SCHEMA
from tests.building import (
    board_changes,
    companies,
    deals,
    make_synthetic_rows,
    make_df,
)
from tests.comparing import assert_rows


def compute_auc(scored_df) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol="deal_probability", labelCol=LABEL, numBins=0
    ).evaluate(scored_df)


@pytest.fixture(scope="module")
def rows(spark):
    return (
        make_df(spark, TRAINING_ROWS_SCHEMA, make_synthetic_rows())
        .coalesce(2)
        .checkpoint()
    )


@pytest.mark.parametrize("keep", ["true", "nace_code IS NULL"])
def test_sparse_feature_columns_match_model_input_vector(spark, rows, keep):
    feature_space = FeatureSpace.of(
        rows.filter(keep).filter("nace_code IS DISTINCT FROM '01.100'")
    )
    for row in (
        PipelineModel(feature_space.stages(spark))
        .transform(feature_space.sparse_vectors(rows))
        .collect()
    ):
        dense = row["_features"].toArray().tolist()
        assert row.feature_count == len(dense) == len(feature_space.names)
        assert row.feature_indices == [
            index for index, value in enumerate(dense) if value
        ]
        assert row.feature_values == [value for value in dense if value]


@pytest.mark.parametrize(
    "query",
    [
        training.forest_train_and_rank,
        training.boosted_train_and_rank,
        training.balanced_boosted_train_and_rank,
        training.tuned_boosted_train_and_rank,
        training.search_fold_scores,
        training.forest_feature_importances,
        training.boosted_feature_importances,
        training.rolling_year_backtest,
        training.score_companies_with_saved_model,
        training.open_prospects,
        streams.stream_score_rows,
    ],
    ids=lambda query: query.__name__,
)
def test_single_class_training_data_returns_no_rows(spark, rows, tmp_path, query):
    rows.filter(f"{LABEL} = 0").write.parquet(str(tmp_path / "training_rows.parquet"))
    assert_rows(query(spark, str(tmp_path)), [])


def test_full_forest_holdout_scores_match_in_batch_and_streaming(spark, small_data):
    ranked_df = training.forest_train_and_rank(spark, small_data)
    assert compute_auc(ranked_df) > 0.75
    assert ranked_df.filter("lead_rank IS NOT NULL").count() == 500
    streamed_df = streams.stream_score_rows(spark, small_data)
    assert_rows(streamed_df, ranked_df.select(streamed_df.columns).collect())


def test_full_forest_top_features_include_revenue_growth_and_margin(spark, small_data):
    ranks, features, importances = zip(
        *training.forest_feature_importances(spark, small_data).collect()
    )
    assert ranks == tuple(range(1, 21))
    assert {"revenue_log", "revenue_growth", "profit_margin"} <= set(features)
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 0.5 < sum(importances) <= 1
    )


def test_workbooks_to_leads_meets_minimum_auc_and_ranks_by_probability(
    spark, small_data
):
    ranked_df = training.workbooks_to_leads(spark, small_data)
    assert compute_auc(ranked_df) > 0.6
    sort_cols = [desc("deal_probability"), asc_nulls_last("orgnr"), "fiscal_year"]
    assert [row.lead_rank for row in ranked_df.orderBy(*sort_cols).take(501)] == [
        *range(1, 501),
        None,
    ]


def test_saved_forests_score_all_companies_and_rank_open_prospects(spark, small_data):
    scores_df = training.score_companies_with_saved_model(spark, small_data)
    has_high_growth_and_margin = expr("revenue_growth > 25 AND profit_margin > 15")
    mean_scores = dict(
        scores_df.groupBy(has_high_growth_and_margin).avg("deal_probability").collect()
    )
    assert mean_scores[True] > mean_scores[False]

    acquired_orgnrs = {
        row.orgnr for row in names.first_deal_per_company(spark, small_data).collect()
    }
    sorted_rows = scores_df.orderBy(
        desc("deal_probability"), asc_nulls_last("orgnr")
    ).collect()
    open_prospects = [
        (row.orgnr, row.deal_probability)
        for row in sorted_rows
        if row.orgnr not in acquired_orgnrs
    ]
    ranked_df = training.open_prospects(spark, small_data).drop(
        "legal_name", "nace_code"
    )
    assert acquired_orgnrs and len(open_prospects) > 500
    assert_rows(
        ranked_df, [(rank, *row) for rank, row in enumerate(open_prospects, start=1)]
    )
