"""Test the physical plan properties that determine whether a query scales to large data."""

import re

import pytest

from dealcast.operators.splits import select_train_rows
from dealcast.queries import cleaning, evaluation, names, panels, training


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        cleaning.financial_coverage,
        names.match_without_legal_suffix,
        names.fuzzy_match_levenshtein,
        names.fuzzy_review_candidates,
        panels.labels_by_org_number,
        training.class_weights,
        training.stratified_folds,
        training.company_grouped_folds,
        evaluation.pr_curve,
        evaluation.capacity_report,
        evaluation.top_leads_per_company,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_unscalable_operators(
    spark, tiny_data, as_on_large_data, capsys, query
):
    plan = get_query_plan(query(spark, tiny_data), capsys)
    assert not re.findall("SinglePartition|Cartesian|Broadcast|BatchEvalPython", plan)


def test_yoy_growth_uses_one_shuffle_and_no_window(spark, tiny_data, capsys):
    plan = get_query_plan(panels.yoy_growth(spark, tiny_data), capsys)
    assert plan.count("hashpartitioning") == 1 and "partial_min_by" in plan
    assert "Window" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data, capsys):
    auc_plan = get_query_plan(evaluation.roc_auc(spark, tiny_data), capsys)
    assert (
        "ReadSchema: struct<model_name:string,deal_next_year:int,score:double>"
        in auc_plan
    )
    assert "GreaterThanOrEqual(score,0.0)" in auc_plan
    registry_plan = get_query_plan(names.registry_name_lookup(spark, tiny_data), capsys)
    assert (
        "ReadSchema: struct<row_no:bigint,organisasjonsnummer:string,navn:string>"
        in registry_plan
    )
