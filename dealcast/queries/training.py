"""Queries for feature preparation, model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.models import search
from dealcast.models.boosting import fit_boosted
from dealcast.models.encoding import IndustryTable
from dealcast.models.fitted import Learner, top_features
from dealcast.models.forest import fit_forest
from dealcast.models.training_data import TrainingData
from dealcast.operators import splits
from dealcast.plans import scoring
from dealcast.plans.inputs import RawInputs
from dealcast.plans.ranking import RankingJob, backtest
from dealcast.plans.stages import LeadRun
from dealcast.runtime import scratch_folder, create_local_df
from dealcast.schema import LABEL
from dealcast.sources.tables import load, table_path

BACKTEST_YEARS = (2021, 2022, 2023, 2024)

_PROSPECT_SCORES_SCHEMA = (
    "orgnr bigint, board_changes_last_year bigint, revenue_growth double, profit_margin double, "
    "industry_known boolean, deal_probability double"
)
_OPEN_PROSPECTS_SCHEMA = (
    "prospect_rank bigint, orgnr bigint, legal_name string, nace_code string, "
    "deal_probability double"
)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "training_rows")


def _create_ranking_job(
    spark: SparkSession, data_dir: str, output: str | None
) -> RankingJob:
    output = output or scratch_folder(spark, "leads")
    return RankingJob.from_path(spark, table_path(data_dir, "training_rows"), output)


def _compute_feature_importances(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    training_data = TrainingData.before(_load_training_rows(spark, data_dir))
    importances = (
        top_features(learner(training_data)) if training_data.counts.has_both else []
    )
    schema = "importance_rank int, feature_name string, importance double"
    return create_local_df(spark, importances, schema)


def time_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, company and deal counts for the time-based train/test split."""
    balance_df = splits.summarize_split_balance(_load_training_rows(spark, data_dir))
    stats_by_split = {row.side: row for row in balance_df.collect()}
    splits.warn_if_no_test_positives(stats_by_split["test"].positives)
    return create_local_df(spark, stats_by_split.values(), balance_df.schema.toDDL())


def time_split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test years."""
    return splits.compute_feature_drift(_load_training_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's weight under both class imbalance weighting schemes."""
    train_df = splits.select_train_rows(_load_training_rows(spark, data_dir))
    counts = splits.ClassCounts.of(train_df)
    weights = {
        "balanced_weight": counts.balanced_weight(),
        "boost_weight": counts.boost_weight(),
    }
    return train_df.select("row_no", LABEL).withColumns(weights)


def one_hot_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot industry index and feature name for each row."""
    df = _load_training_rows(spark, data_dir)
    indexed_df = IndustryTable(df).industry_slots(df)
    return indexed_df.select(
        "row_no", "nace_code", "slot", "feature_name", "slot_count"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse feature vector for each row with a non-null fiscal year."""
    df = _load_training_rows(spark, data_dir)
    vectors_df = IndustryTable(df).sparse_vectors(df.filter("fiscal_year IS NOT NULL"))
    return vectors_df.withColumn("side", splits.side()).select(
        "row_no", "side", LABEL, "feature_count", "feature_indices", "feature_values"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three random folds, stratified by label."""
    return splits.assign_stratified_folds(
        splits.select_train_rows(_load_training_rows(spark, data_dir)).select(
            "row_no", LABEL
        )
    )


def company_grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three random folds, keeping each company in a single fold."""
    train_df = splits.select_train_rows(_load_training_rows(spark, data_dir))
    return splits.assign_company_folds(train_df.select("row_no", "orgnr", LABEL))


def parameter_grid_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted-tree hyperparameter grid, marking the combinations the search samples."""
    return search.grid_table(
        spark,
        splits.ClassCounts.of(
            splits.select_train_rows(_load_training_rows(spark, data_dir))
        ),
    )


def search_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation average precision per trial and fold of the hyperparameter search."""
    training_data = TrainingData.before(_load_training_rows(spark, data_dir))
    if not training_data.counts.has_both:
        return create_local_df(spark, [], search.FOLD_SCORES_SCHEMA)
    return search.SettingsSearch(training_data).fold_scores()


def forest_train_and_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest and rank the test set."""
    return _create_ranking_job(spark, data_dir, output).run("forest")


def boosted_train_and_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees with subsampling and weighted positives, and rank the test set."""
    return _create_ranking_job(spark, data_dir, output).run("boosted")


def balanced_boosted_train_and_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees with balanced class weights and no subsampling, and rank the test set."""
    return _create_ranking_job(spark, data_dir, output).run("balanced")


def tuned_boosted_train_and_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the boosted-tree hyperparameters and rank the test set with the best model."""
    return _create_ranking_job(spark, data_dir, output).run_tuned()


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 20 features by importance."""
    return _compute_feature_importances(spark, data_dir, fit_forest)


def boosted_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted-tree model's top 20 features by importance."""
    return _compute_feature_importances(spark, data_dir, fit_boosted)


def rolling_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each recent year with a random forest trained only on earlier years."""
    return backtest(_load_training_rows(spark, data_dir), BACKTEST_YEARS)


def score_companies_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a random forest, then reload it to predict each company's deal probability."""
    output = output or scratch_folder(spark, "prospects")
    empty_df = create_local_df(spark, [], _PROSPECT_SCORES_SCHEMA)
    if not scoring.train_and_save(
        _load_training_rows(spark, data_dir), f"{output}/model"
    ):
        return empty_df
    companies_df = load(spark, data_dir, "companies")
    board_changes_df = load(spark, data_dir, "board_changes")
    scores_df = scoring.score_companies(
        companies_df, board_changes_df, f"{output}/model", f"{output}/scores"
    )
    return scores_df.select(empty_df.columns)


def open_prospects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a random forest, then reload it to rank all companies not yet acquired."""
    output = output or scratch_folder(spark, "prospects")
    if not scoring.train_and_save(
        _load_training_rows(spark, data_dir), f"{output}/model"
    ):
        return create_local_df(spark, [], _OPEN_PROSPECTS_SCHEMA)
    tables = (
        load(spark, data_dir, name) for name in ("companies", "deals", "board_changes")
    )
    return scoring.rank_open_prospects(
        RawInputs(*tables), f"{output}/model", f"{output}/ranking"
    )


def workbooks_to_leads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages from deal workbooks to random forest ranking, resuming any run in `output`."""
    paths = (
        table_path(data_dir, name)
        for name in ("deal_files", "companies", "board_changes")
    )
    return LeadRun(spark, *paths, output or scratch_folder(spark, "lead-run")).run_all()
