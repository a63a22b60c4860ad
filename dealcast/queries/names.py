"""Queries that link deal targets to registry units and companies by name."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.functions.columns import union_all
from dealcast.functions.text import bare_name, clean_name, match_key
from dealcast.matching import accuracy, clusters, companies, registry
from dealcast.matching.best import Scorer
from dealcast.matching.edit_join import levenshtein_pairs
from dealcast.matching.weighted import weighted_pairs
from dealcast.operators.cleaning import filter_dated_deals
from dealcast.plans.org_numbers import write_deals_with_numbers
from dealcast.plans.training_set import bought_companies, matched_targets
from dealcast.runtime import scratch_folder
from dealcast.sources.tables import load, read_table, table_path

NAME_COLUMNS = {
    "deals": "target_company",
    "companies": "legal_name",
    "registry_units": "navn",
}


def _matches(
    spark: SparkSession, data_dir: str, scorer: Scorer = weighted_pairs
) -> DataFrame:
    targets = companies.count_deals_per_target(load(spark, data_dir, "deals"))
    return companies.match_targets(targets, load(spark, data_dir, "companies"), scorer)


def _load_deals_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "deals"), load(spark, data_dir, "registry_units")


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three normalized forms of each distinct target, company and registry name."""
    names = union_all(
        load(spark, data_dir, table).selectExpr(f"{column} AS raw_name")
        for table, column in NAME_COLUMNS.items()
    )
    normalizers = {
        "clean_name": clean_name,
        "bare_name": bare_name,
        "match_key": match_key,
    }
    return (
        names.dropna()
        .distinct()
        .withColumns({c: fn("raw_name") for c, fn in normalizers.items()})
    )


def registry_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry to one unit per cleaned name."""
    return registry.build_name_lookup(load(spark, data_dir, "registry_units")).drop(
        "row_no"
    )


def attach_org_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all deals enriched with registry org numbers, joined on the cleaned target name."""
    enriched = write_deals_with_numbers(
        read_table(spark, table_path(data_dir, "deals"), "deal table"),
        load(spark, data_dir, "registry_units"),
        output or scratch_folder(spark, "deals-with-numbers"),
    )
    deal_cols = ["row_no", "target_company", "announced_date", "completed_date"]
    return enriched.select(*deal_cols, registry.ORG_NUMBER_COLUMN, "orgnr_match_found")


def match_without_legal_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each deal to a registry unit, ignoring legal suffixes such as AS."""
    return registry.match_without_suffix(*_load_deals_and_registry(spark, data_dir))


def tiered_org_number_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each deal to a registry unit using the strictest tier that yields a match."""
    return registry.tiered_match(*_load_deals_and_registry(spark, data_dir))


def approx_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target's most similar registry name. Substring blocking has no false negatives."""
    return registry.fuzzy_match_registry(*_load_deals_and_registry(spark, data_dir))


def fuzzy_match_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each target to a company, tolerating typos, reordered tokens and extra tokens."""
    return _matches(spark, data_dir).drop("deal_count", "first_row_no")


def fuzzy_match_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each target to a company, allowing one edit per ten characters."""
    return _matches(spark, data_dir, levenshtein_pairs).drop(
        "deal_count", "first_row_no"
    )


def fuzzy_review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three manual review candidates for each target just below the match cutoff."""
    return companies.find_near_misses(
        load(spark, data_dir, "deals"), load(spark, data_dir, "companies")
    )


def companies_with_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join company rows to their dated deals."""
    deals = filter_dated_deals(load(spark, data_dir, "deals"))
    return companies.join_companies_to_deals(load(spark, data_dir, "companies"), deals)


def first_deal_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal used to label each acquired company, flagging any deal in an earlier year."""
    companies_df = load(spark, data_dir, "companies")
    deals = load(spark, data_dir, "deals")
    return bought_companies(companies_df, deals).selectExpr(
        *("orgnr", "deal_count", "deal_row_no", "deal_date", "earliest_date"),
        "year(deal_date) <> year(earliest_date) AS year_differs",
    )


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of dated deals matched to a company."""
    deals = load(spark, data_dir, "deals")
    companies_df = load(spark, data_dir, "companies")
    return companies.compute_match_rate(matched_targets(deals, companies_df))


def match_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches retained at each score cutoff from 90 to 100."""
    return companies.sweep_cutoffs(_matches(spark, data_dir))


def contested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets whose match is uncertain because several companies tie for the best score."""
    deals = load(spark, data_dir, "deals")
    companies_df = load(spark, data_dir, "companies")
    return companies.find_tied_matches(deals, companies_df)


def ambiguous_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that cannot be matched to a deal because multiple company rows share them."""
    return companies.find_ambiguous_names(load(spark, data_dir, "companies"))


def match_route_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the registry lookup and fuzzy match resolve each deal to the same company."""
    deals, registry_units = _load_deals_and_registry(spark, data_dir)
    return registry.compare_match_methods(
        deals, registry_units, _matches(spark, data_dir)
    )


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the five matching methods on manually verified deals."""
    table_names = ("checked_deals", "companies", "registry_units")
    return accuracy.evaluate_match_methods(
        *(load(spark, data_dir, name) for name in table_names)
    )


def match_accuracy_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect weighted matches on verified deals at each score cutoff."""
    verified_deals = load(spark, data_dir, "checked_deals")
    companies_df = load(spark, data_dir, "companies")
    return accuracy.accuracy_by_cutoff(verified_deals, companies_df)


def target_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar target names, using the most frequent spelling as the canonical name."""
    return clusters.cluster_by_spelling(load(spark, data_dir, "deals"))


def company_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies that are linked by shared current or former names."""
    tables = (load(spark, data_dir, name) for name in ("companies", "board_changes"))
    return clusters.cluster_by_shared_name(*tables)
