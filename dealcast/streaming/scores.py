"""Streaming jobs that produce and consume scores. Each returns its table after processing available input."""

from pyspark.sql import DataFrame

from dealcast.models.fitted import load_model, saved_version
from dealcast.operators.leads import top_leads
from dealcast.schema import (
    LABEL,
    OUTREACH_CAPACITY,
    SCORE_LOG_SCHEMA,
    SPLIT_YEAR,
    TRAINING_ROWS_SCHEMA,
)
from dealcast.sources.storage import Storage
from dealcast.sources.store import StoredTable
from dealcast.streaming.feed import Feed


def update_top_leads(
    source: Feed, output_path: str, capacity: int = OUTREACH_CAPACITY
) -> DataFrame:
    """Incrementally update each model's top leads. The output table is the only state required."""
    table = StoredTable(source.spark, output_path)

    def merge_batch(batch_df: DataFrame, origin: str) -> None:
        if table.exists():
            current_leads_df = table.read().withColumnRenamed(
                "deal_probability", "score"
            )
            batch_df = batch_df.unionByName(current_leads_df.drop("lead_rank"))
        table.replace(top_leads(batch_df, capacity), origin)

    source.fold(
        source.rows(SCORE_LOG_SCHEMA).drop(LABEL, "scored_at"), table, merge_batch
    )
    return table.read()


def append_scores(
    source: Feed, model_path: str, output_path: str, from_year: int = SPLIT_YEAR
) -> DataFrame:
    """Append a deal probability for each incoming company-year from `from_year` onward.

    The model version is pinned on the first run, so the table's scores remain comparable.
    """
    storage = Storage(source.spark)
    version_path = f"{output_path}/_model_version"
    if not storage.exists(version_path):
        storage.write_text(version_path, saved_version(source.spark, model_path))
    model = load_model(source.spark, storage.read_text(version_path))
    scored_df = model.score(
        source.rows(TRAINING_ROWS_SCHEMA).filter(f"fiscal_year >= {from_year}")
    )
    columns = [
        "row_no",
        "orgnr",
        "legal_name",
        "fiscal_year",
        LABEL,
        "deal_probability",
    ]
    return source.append(scored_df.select(columns), output_path)
