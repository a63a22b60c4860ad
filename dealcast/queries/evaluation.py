"""Model evaluation and lead ranking queries over the score log."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.operators import leads, metrics
from dealcast.runtime import materialize, scratch_folder
from dealcast.schema import OUTREACH_CAPACITY
from dealcast.sources.csv_tables import write_lead_files
from dealcast.sources.tables import load

CAPACITIES = (100, OUTREACH_CAPACITY, 1000, 10_000)
TOP_PERCENTS = (1, 2, 5, 10, 25)

_LEAD_COLUMNS = (
    "model_name",
    "lead_rank",
    "orgnr",
    "legal_name",
    "fiscal_year",
    "deal_probability",
)


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "score_log")


def _load_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_curve_points(_load_score_log(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC AUC and class counts."""
    rank_metrics = metrics.compute_rank_metrics(_load_curve_points(spark, data_dir))
    return rank_metrics.select("model_name", "positives", "negatives", "roc_auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall at every distinct score."""
    return metrics.precision_recall_curve(_load_curve_points(spark, data_dir))


def pr_auc_and_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's PR AUC (trapezoidal) and average precision (stepwise)."""
    rank_metrics = metrics.compute_rank_metrics(_load_curve_points(spark, data_dir))
    return rank_metrics.select("model_name", "pr_auc", "average_precision")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall and F1, predicting a deal for scores above 0.5."""
    return metrics.classification_report(_load_score_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, predicting a deal for scores above 0.5."""
    return metrics.confusion_matrix(_load_score_log(spark, data_dir))


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many deals each model's top leads capture at each outreach capacity."""
    return metrics.capacity_report(_load_curve_points(spark, data_dir), CAPACITIES)


def model_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank metrics per model and fiscal year."""
    group_cols = ["model_name", "fiscal_year"]
    points = metrics.compute_curve_points(
        _load_score_log(spark, data_dir).dropna(subset=group_cols), group_cols
    )
    return metrics.compute_rank_metrics(points, group_cols).select(
        *group_cols,
        "row_count",
        "positives",
        "mean_score",
        "roc_auc",
        "average_precision",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed deal rate per model and score bin."""
    return metrics.calibration_report(_load_score_log(spark, data_dir))


def approx_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC (within 0.005) and average precision (within 0.01) per model by binning."""
    return metrics.estimate_rank_metrics(_load_score_log(spark, data_dir))


def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds for each model's top 1, 2, 5, 10 and 25 percent."""
    return metrics.estimate_thresholds(_load_score_log(spark, data_dir), TOP_PERCENTS)


def top_leads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    capacity: int = OUTREACH_CAPACITY,
) -> DataFrame:
    """Write each model's highest-scoring company-years to a lead file and return them."""
    ranked = materialize(
        leads.top_leads(_load_score_log(spark, data_dir), capacity).select(
            *_LEAD_COLUMNS
        )
    )
    write_lead_files(ranked, output or scratch_folder(spark, "leads"), capacity)
    return ranked


def top_leads_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top leads, deduplicated by company."""
    return leads.top_companies(_load_score_log(spark, data_dir)).select(
        *_LEAD_COLUMNS, "scored_rows"
    )


def lead_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies shared by the lead lists of each pair of models."""
    return leads.list_overlap(leads.top_leads(_load_score_log(spark, data_dir)))
