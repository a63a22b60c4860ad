"""Streaming aggregation of board appointments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.operators.panel import board_changes_per_year
from dealcast.schema import BOARD_CHANGES_SCHEMA
from dealcast.sources.store import StoredTable
from dealcast.streaming.feed import Feed


def follow_board_counts(source: Feed, output: str) -> DataFrame:
    """Upsert appointment counts per company and year, and return the table once caught up."""
    table = StoredTable(source.spark, output, ["orgnr", "appointed_year"])

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(table.key).agg(
            F.sum("change_count").alias("change_count"),
            F.max("last_appointed").alias("last_appointed"),
        )

    appointments_df = source.rows(BOARD_CHANGES_SCHEMA).select(
        "orgnr", "appointed_date"
    )
    return source.accumulate(
        appointments_df, table, board_changes_per_year, merge_counts
    )
