"""Jobs that train and save a model, then use the saved model to score current prospects."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from dealcast.models.fitted import Learner, load_model, save_model, saved_version
from dealcast.models.forest import fit_forest
from dealcast.models.training_data import TrainingData
from dealcast.operators.cleaning import clean_companies
from dealcast.operators.features import feature_panel
from dealcast.operators.keyed import add_global_rank
from dealcast.operators.panel import Accounts, add_board_history
from dealcast.plans.inputs import RawInputs
from dealcast.plans.training_set import bought_companies
from dealcast.runtime import run_concurrently, materialize
from dealcast.schema import NUMERIC_FEATURES, SPLIT_YEAR
from dealcast.sources.store import StoredTable

log = logging.getLogger(__name__)


def train_and_save(
    df: DataFrame,
    model_path: str,
    learner: Learner = fit_forest,
    split_year: int = SPLIT_YEAR,
) -> bool:
    """Fit and save a model on the years before `split_year`; return False if a class is missing."""
    training_data = TrainingData.before(df, split_year)
    if not training_data.counts.has_both:
        log.warning("The training years lack a class, so no model was saved.")
        return False
    save_model(df.sparkSession, learner(training_data), model_path)
    log.info(
        "Saved a model fitted on %d rows to %s", training_data.counts.rows, model_path
    )
    return True


def score_companies(
    companies: DataFrame, board_changes: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Write and return each company's features and deal probability for the latest fiscal year."""
    scored = _score_latest_year(companies, board_changes, model_path)
    return StoredTable(companies.sparkSession, output).replace(scored)


def rank_open_prospects(inputs: RawInputs, model_path: str, output: str) -> DataFrame:
    """Write and return all companies with no known acquisition, ranked by deal probability.

    Ties are broken by ascending `orgnr`, with nulls last.
    """
    spark = inputs.companies.sparkSession
    scored, acquired = run_concurrently(
        spark,
        [
            lambda: _score_latest_year(
                inputs.companies, inputs.board_changes, model_path
            ),
            lambda: bought_companies(inputs.companies, inputs.deals).selectExpr(
                "orgnr AS bought"
            ),
        ],
    )
    candidates = scored.select("orgnr", "legal_name", "nace_code", "deal_probability")
    open_prospects = materialize(
        candidates.join(acquired, expr("orgnr <=> bought"), "anti")
    )
    sort_order = [desc("deal_probability"), asc_nulls_last("orgnr")]
    return StoredTable(spark, output).replace(
        add_global_rank(open_prospects, sort_order, "prospect_rank")
    )


def _score_latest_year(
    companies: DataFrame, board_changes: DataFrame, model_path: str
) -> DataFrame:
    spark = companies.sparkSession
    model = load_model(spark, saved_version(spark, model_path))
    accounts = Accounts.of(companies)
    scoring_years = accounts.years[-1:]
    unused_cols = [
        name
        for (_, year), name in accounts.columns.items()
        if year < scoring_years[0] - 1
    ]
    recent_accounts = add_board_history(
        clean_companies(companies.drop(*unused_cols)), board_changes
    )
    features = feature_panel(recent_accounts, scoring_years)
    features = features.select(
        "orgnr", "legal_name", "fiscal_year", *NUMERIC_FEATURES, "nace_code"
    )
    return model.space.industry_slots(model.score(materialize(features))).select(
        *features.columns,
        col("slot").isNotNull().alias("industry_known"),
        "deal_probability"
    )
