"""Streaming jobs for deal exports and deals. Each returns its output table once caught up."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, map_from_arrays

from dealcast.functions.columns import union_all
from dealcast.matching.companies import CompanyIndex, count_deals_per_target
from dealcast.matching.registry import (
    ORG_NUMBER_COLUMN,
    attach_org_numbers,
    build_name_lookup,
)
from dealcast.operators.labels import merge_histories
from dealcast.plans.label_table import build_deal_histories
from dealcast.runtime import cached, materialize
from dealcast.schema import DEALS_SCHEMA
from dealcast.sources.deal_exports import deal_columns, export_records
from dealcast.sources.sheets import IS_DATA
from dealcast.sources.store import StoredTable
from dealcast.streaming.feed import Feed


def ingest_deal_files(source: Feed, output: str) -> DataFrame:
    """Append the rows of each incoming export to the `readable=true` partition.

    An unreadable file produces one row with its `error` in the `readable=false` partition, in the
    same commit. The `by_header` map holds all source columns, so new ones do not change the schema.
    """
    by_header = map_from_arrays("cells.header", "cells.text").alias("by_header")
    records_df = (
        export_records(source.files(output))
        .filter(f"{IS_DATA} OR error IS NOT NULL")
        .select(*deal_columns(), by_header, "error", isnull("error").alias("readable"))
    )
    ingested_df = source.append(
        records_df, output, ["readable"], partial(source.queue_overlooked, output)
    )
    return ingested_df.filter("readable").drop("error", "readable")


def append_deals_with_org_numbers(
    source: Feed, registry_df: DataFrame, output: str
) -> DataFrame:
    """Append incoming deals with their organization numbers. The lookup is built once per run."""
    name_lookup_df = materialize(
        build_name_lookup(registry_df).select("clean_name", ORG_NUMBER_COLUMN)
    )
    return source.append(
        attach_org_numbers(source.rows(DEALS_SCHEMA), name_lookup_df), output
    )


def upsert_first_deals(source: Feed, registry_df: DataFrame, output: str) -> DataFrame:
    """Upsert each registry unit's deal history. A micro-batch writes only the affected units."""
    table = StoredTable(source.spark, output, [ORG_NUMBER_COLUMN])
    name_lookup_df = materialize(
        build_name_lookup(registry_df).select("clean_name", ORG_NUMBER_COLUMN)
    )
    merge_fn = partial(merge_histories, key=ORG_NUMBER_COLUMN)
    deals_df = source.rows(DEALS_SCHEMA).select(
        "row_no", "target_company", "announced_date", "completed_date"
    )
    return source.accumulate(
        deals_df,
        table,
        lambda batch_df: merge_fn(build_deal_histories(batch_df, name_lookup_df)),
        merge_fn,
    )


def upsert_target_matches(
    source: Feed, companies_df: DataFrame, output: str
) -> DataFrame:
    """Upsert each target's matched company and deal count, matching only unseen target names.

    Companies are read and indexed once per run. Each micro-batch writes its changed rows. It also
    materializes its new target names, but only if there are many thousands of them.
    """
    table = StoredTable(source.spark, output, ["target_company"])
    company_index = CompanyIndex(companies_df)

    def upsert_batch(batch_df: DataFrame, origin: str) -> None:
        with ExitStack() as stack:
            new_targets_df = incoming_df = stack.enter_context(
                cached(count_deals_per_target(batch_df))
            )
            update_dfs = []
            if table.exists():
                existing_df = stack.enter_context(
                    cached(table.rows_with_keys(incoming_df))
                )
                update_dfs.append(_merge_deal_counts(existing_df, incoming_df))
                new_targets_df = incoming_df.join(existing_df, "target_company", "anti")
            if not update_dfs or not new_targets_df.isEmpty():
                update_dfs.append(
                    stack.enter_context(company_index.matching(new_targets_df))
                )
            table.upsert(union_all(update_dfs), origin)

    source.fold(
        source.rows(DEALS_SCHEMA).select("row_no", "target_company"),
        table,
        upsert_batch,
    )
    return table.read()


def _merge_deal_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Add incoming deal counts to the existing targets, keeping the lowest `first_row_no`."""
    increments_df = incoming_df.withColumnsRenamed(
        {"deal_count": "more", "first_row_no": "first"}
    )
    merge_exprs = {
        "deal_count": "deal_count + more",
        "first_row_no": "least(first_row_no, first)",
    }
    return (
        existing_df.join(increments_df, "target_company")
        .withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})
        .select(existing_df.columns)
    )
