"""Streaming queries. Rerunning with the same `output` resumes from the last checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.matching.registry import ORG_NUMBER_COLUMN
from dealcast.plans.scoring import train_and_save
from dealcast.runtime import scratch_folder, create_local_df
from dealcast.sources.deal_exports import DEAL_COLUMNS
from dealcast.sources.store import StoredTable
from dealcast.sources.tables import load, table_path
from dealcast.streaming import boards, deals, scores
from dealcast.streaming.feed import Feed

_SCORED_ROWS_SCHEMA = "row_no bigint, orgnr bigint, fiscal_year int, deal_next_year int, deal_probability double"


def _create_stream_source(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return Feed(spark, table_path(data_dir, table))


def stream_deal_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new deal exports and return all deals ingested so far."""
    output = output or scratch_folder(spark, "combined-deals")
    combined = deals.ingest_deal_files(
        _create_stream_source(spark, data_dir, "deal_files"), output
    )
    return combined.select(*DEAL_COLUMNS)


def stream_attach_org_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich new deals with registry org numbers and return all deals processed so far."""
    output = output or scratch_folder(spark, "deals-with-numbers")
    registry = load(spark, data_dir, "registry_units")
    enriched = deals.append_deals_with_org_numbers(
        _create_stream_source(spark, data_dir, "deals"), registry, output
    )
    return enriched.select(
        "row_no", "target_company", ORG_NUMBER_COLUMN, "orgnr_match_found"
    )


def stream_fuzzy_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each target's company match and deal count, and return all targets seen so far."""
    output = output or scratch_folder(spark, "target-matches")
    companies = load(spark, data_dir, "companies")
    matches = deals.upsert_target_matches(
        _create_stream_source(spark, data_dir, "deals"), companies, output
    )
    return matches.select(
        "target_company",
        "status",
        "score",
        "company_row_no",
        "orgnr",
        "deal_count",
        "first_row_no",
    )


def stream_first_deal_per_unit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert and return the first deal for each registry unit acquired so far."""
    output = output or scratch_folder(spark, "first-deals")
    registry = load(spark, data_dir, "registry_units")
    return deals.upsert_first_deals(
        _create_stream_source(spark, data_dir, "deals"), registry, output
    )


def stream_board_change_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return running counts of board appointments per company and year."""
    output = output or scratch_folder(spark, "board-counts")
    return boards.follow_board_counts(
        _create_stream_source(spark, data_dir, "board_changes"), output
    )


def stream_top_leads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return each model's top leads across all scores received so far."""
    output = output or scratch_folder(spark, "top-leads")
    leads = scores.update_top_leads(
        _create_stream_source(spark, data_dir, "score_log"), output
    )
    return leads.select(
        "model_name", "lead_rank", "row_no", "orgnr", "legal_name", "deal_probability"
    )


def stream_score_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score test-year rows incrementally with a random forest trained only on the first run."""
    output = output or scratch_folder(spark, "scored-rows")
    model_path = f"{output}/model"
    empty_df = create_local_df(spark, [], _SCORED_ROWS_SCHEMA)
    training_rows = load(spark, data_dir, "training_rows")
    if not (
        StoredTable(spark, model_path).exists()
        or train_and_save(training_rows, model_path)
    ):
        return empty_df
    source = _create_stream_source(spark, data_dir, "training_rows")
    return scores.append_scores(source, model_path, f"{output}/scores").select(
        empty_df.columns
    )
