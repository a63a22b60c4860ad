"""Evaluate the matching methods against manually verified company labels."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from dealcast.functions.columns import union_all
from dealcast.functions.text import as_orgnr
from dealcast.matching.companies import match_targets
from dealcast.matching.edit_join import CUTOFF, levenshtein_pairs
from dealcast.matching.registry import (
    ORG_NUMBER_COLUMN,
    attach_org_numbers,
    match_without_suffix,
    build_name_lookup,
    tiered_match,
)
from dealcast.matching.weighted import weighted_pairs
from dealcast.operators.keyed import salted_lookup_join
from dealcast.runtime import run_concurrently, materialize


def evaluate_match_methods(
    labeled_deals: DataFrame, companies: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute each method's precision and recall on deals labeled with a `verified_orgnr`.

    A deal is `answered` if the method predicts an organisation number, and `findable` if the
    method's reference table contains the verified one. If the label is null, any prediction is wrong.
    """
    cases, targets = _prepare_evaluation_cases(labeled_deals)
    registry_orgnrs = registry.select(as_orgnr(ORG_NUMBER_COLUMN).alias("orgnr"))

    def match_exact(deals: DataFrame, registry: DataFrame) -> DataFrame:
        return attach_org_numbers(deals, build_name_lookup(registry))

    def evaluate_on_registry(matcher) -> DataFrame:
        predictions = matcher(targets, registry).select(
            "row_no", as_orgnr(ORG_NUMBER_COLUMN).alias("orgnr")
        )
        return _summarize_predictions(
            cases, targets.join(predictions, "row_no"), registry_orgnrs
        )

    def evaluate_on_companies(scorer) -> DataFrame:
        return _summarize_predictions(
            cases, match_targets(targets, companies, scorer), companies
        )

    methods = {
        "attach_org_numbers": partial(evaluate_on_registry, match_exact),
        "match_without_legal_suffix": partial(
            evaluate_on_registry, match_without_suffix
        ),
        "tiered_org_number_match": partial(evaluate_on_registry, tiered_match),
        "fuzzy_match_weighted": partial(evaluate_on_companies, weighted_pairs),
        "fuzzy_match_levenshtein": partial(evaluate_on_companies, levenshtein_pairs),
    }
    results = zip(
        methods, run_concurrently(labeled_deals.sparkSession, methods.values())
    )
    return union_all(
        metrics.select(lit(method).alias("route"), "*") for method, metrics in results
    )


def accuracy_by_cutoff(labeled_deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Count the correct and incorrect weighted matches at each integer cutoff up to 100.

    Use this to choose a cutoff: every false positive labels a company that was not acquired.
    """
    cases, targets = _prepare_evaluation_cases(labeled_deals)
    predictions = match_targets(targets.drop("row_no"), companies).filter(
        "orgnr IS NOT NULL"
    )
    by_cutoff = salted_lookup_join(
        cases, predictions, ["target_company"], ["verified_orgnr"], "inner"
    ).selectExpr(
        "deals",
        "orgnr <=> verified_orgnr AS is_right",
        f"explode(sequence({CUTOFF}, int(floor(score)))) AS cutoff",
    )
    all_cutoffs = labeled_deals.sparkSession.range(CUTOFF, 101, 1, 1).selectExpr(
        "int(id) AS cutoff"
    )
    return (
        union_all([by_cutoff, all_cutoffs])
        .groupBy("cutoff")
        .agg(
            expr("sum(if(is_right, deals, 0)) AS correct"),
            expr("sum(if(NOT is_right, deals, 0)) AS wrong"),
        )
        .selectExpr("*", "try_divide(correct, correct + wrong) AS precision_value")
    )


def _prepare_evaluation_cases(labeled_deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `deals` count per target and verified company, and the distinct targets."""
    first_row_no = F.min("row_no").alias("row_no")
    by_case = labeled_deals.groupBy("target_company", "verified_orgnr")
    cases = materialize(by_case.agg(count("*").alias("deals"), first_row_no))
    return cases, materialize(cases.groupBy("target_company").agg(first_row_no))


def _summarize_predictions(
    cases: DataFrame, predictions: DataFrame, reference: DataFrame
) -> DataFrame:
    """Aggregate one method's `predictions` (an `orgnr` per target) into a single row of metrics."""
    predictions = predictions.select("target_company", "orgnr")
    with_predictions = salted_lookup_join(
        cases, predictions, ["target_company"], salt_by=["verified_orgnr"]
    )
    findable = (
        cases.groupBy(col("verified_orgnr").alias("orgnr"))
        .agg(F.sum("deals").alias("findable"))
        .join(reference.select("orgnr").distinct(), "orgnr", "semi")
        .select("findable")
    )
    counts = union_all([with_predictions, findable]).selectExpr(
        "coalesce(sum(deals), 0) AS deal_count",
        "coalesce(sum(deals) FILTER (WHERE orgnr IS NOT NULL), 0) AS answered",
        "coalesce(sum(deals) FILTER (WHERE orgnr = verified_orgnr), 0) AS correct",
        "coalesce(sum(findable), 0) AS findable",
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct, answered) AS precision_value",
        "try_divide(correct, findable) AS recall_value",
    )
