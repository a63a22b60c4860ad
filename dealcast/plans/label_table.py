"""Stored labels matched by exact organisation number, updated incrementally as deals arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dealcast.functions.text import as_orgnr, clean_name
from dealcast.matching.registry import ORG_NUMBER_COLUMN, build_name_lookup
from dealcast.operators.cleaning import filter_dated_deals
from dealcast.operators.keyed import first_per_key
from dealcast.operators.labels import (
    deal_histories,
    label_changes,
    label_years,
    merge_histories,
)
from dealcast.operators.panel import Accounts
from dealcast.runtime import materialize
from dealcast.schema import LABEL
from dealcast.sources.store import TOMBSTONE_COLUMN, StoredTable


def build_deal_histories(deals: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return one deal history per cleaned target name with an org number in `name_lookup`.

    `name_lookup` comes from `build_name_lookup`. Deals are aggregated to one row per name before
    the join, so very frequent names do not skew it.
    """
    cleaned_deals = filter_dated_deals(deals).withColumn(
        "clean_name", clean_name("target_company")
    )
    org_numbers = name_lookup.select("clean_name", ORG_NUMBER_COLUMN)
    return deal_histories(cleaned_deals, "clean_name").join(org_numbers, "clean_name")


def get_first_deals(deals: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return the row number and date of the first listed deal for each `orgnr`."""
    name_histories = build_deal_histories(deals, name_lookup).withColumn(
        "orgnr", as_orgnr(ORG_NUMBER_COLUMN)
    )
    company_histories = merge_histories(name_histories, "orgnr").filter(
        "orgnr IS NOT NULL"
    )
    return company_histories.select("orgnr", "deal_row_no", "deal_date")


def build_labels_by_org_number(
    companies: DataFrame, first_deals: DataFrame
) -> DataFrame:
    """Label every year covered by the companies' accounts, using the `get_first_deals` output."""
    return label_years(companies, first_deals, Accounts.of(companies).years)


class LabelTable:
    """Labels stored under `folder`, with the name lookup and first deals they are derived from."""

    def __init__(self, folder: str, companies: DataFrame):
        spark = companies.sparkSession
        self._companies = companies
        self._names = StoredTable(spark, f"{folder}/names")
        self._firsts = StoredTable(spark, f"{folder}/first_deals", ["orgnr"])
        self._labels = StoredTable(spark, f"{folder}/labels", ["orgnr", "fiscal_year"])

    def exists(self) -> bool:
        return self._labels.exists()

    def read(self) -> DataFrame:
        return self._labels.read()

    def rebuild(self, deals: DataFrame, registry: DataFrame) -> DataFrame:
        """Recompute all labels from `deals` alone. Required when companies or registry change."""
        name_lookup = self._names.replace(
            build_name_lookup(registry).select("clean_name", ORG_NUMBER_COLUMN)
        )
        first_deals = self._firsts.replace(get_first_deals(deals, name_lookup))
        return self._labels.replace(
            build_labels_by_org_number(self._companies, first_deals)
        )

    def merge(self, new_deals: DataFrame) -> DataFrame:
        """Apply `new_deals` incrementally and return the label rows that changed.

        Does not read historical deals or the registry. Labels are updated in one final write, and
        every earlier step is idempotent, so a retry completes an interrupted merge and a rerun
        after success is a no-op.
        """
        incoming = get_first_deals(new_deals, self._names.read())
        combined = self._firsts.read().withColumn("is_new", lit(False))
        combined = combined.unionByName(incoming.withColumn("is_new", lit(True)))
        first_deals = first_per_key(
            combined, ["orgnr"], "deal_row_no", touched=F.max("is_new")
        )
        first_deals = materialize(
            first_deals.filter("touched").select(incoming.columns)
        )
        self._firsts.upsert(first_deals)

        old_labels = self._labels.read().join(first_deals, "orgnr", "semi")
        new_labels = build_labels_by_org_number(
            self._companies.join(first_deals, "orgnr", "semi"), first_deals
        )
        changes = materialize(label_changes(old_labels, new_labels))
        self._labels.upsert(
            changes.selectExpr(
                "orgnr",
                "fiscal_year",
                f"new_label AS {LABEL}",
                f"new_label IS NULL AS {TOMBSTONE_COLUMN}",
            )
        )
        return changes
