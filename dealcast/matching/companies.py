"""Fuzzy matching of deal targets to the company list, and match quality reports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from dealcast.functions.text import match_key, strip
from dealcast.matching.best import (
    Scorer,
    find_best_match,
    keep_top_score_per_key,
    score_candidates,
)
from dealcast.matching.edit_join import CUTOFF, levenshtein_pairs
from dealcast.matching.weighted import weighted_pairs, prepare_weighted_search
from dealcast.operators.keyed import (
    first_per_key,
    salted_lookup_join,
    measured,
    size_of,
    top_n_per_group,
)
from dealcast.runtime import cached, materialize

# Materialize a batch's keys at or above this size. Spark does not reuse a shuffle of cached rows
# across plan branches, so every level and sweep of the search would shuffle them again.
_LONG_LIST_BYTES = 1 << 20


def match_targets(
    targets: DataFrame, companies: DataFrame, scorer: Scorer = weighted_pairs
) -> DataFrame:
    """Add status, score, company_row_no and orgnr to rows with distinct `target_company` values.

    If several company rows share the best matching name, the acquired one cannot be identified.
    The status is then 'ambiguous' and no company is assigned; otherwise it is 'matched' or 'none'.
    """
    queries = targets.withColumn("key", match_key("target_company"))
    return _add_match_status(
        queries, find_best_match(queries, _build_company_name_lookup(companies), scorer)
    )


class CompanyIndex:
    """Reusable index of the company list for weighted matching of many small target batches."""

    def __init__(self, companies: DataFrame):
        names = materialize(
            _build_company_name_lookup(companies).filter("key <> ''"), on_all_cores=True
        )
        self._search = prepare_weighted_search(
            names.selectExpr("key", "row_no AS precedence")
        )
        self._choices = names.withColumnRenamed("key", "partner")

    @contextmanager
    def matching(self, targets: DataFrame) -> Iterator[DataFrame]:
        """Yield the same result as `match_targets`, caching intermediates until the context exits."""
        queries = targets.withColumn("key", match_key("target_company"))
        keys = queries.filter("key <> ''").select("key").distinct()
        with cached(keys):
            is_large_batch = size_of(keys) >= _LONG_LIST_BYTES
            with cached(
                self._search(materialize(keys) if is_large_batch else keys)
            ) as pairs:
                yield _add_match_status(
                    queries,
                    keep_top_score_per_key(
                        measured(pairs).join(self._choices, "partner")
                    ),
                )


def _build_company_name_lookup(companies: DataFrame) -> DataFrame:
    """Return the first company row per match `key`, with the key's row count as `bearers`."""
    keyed = companies.select(match_key("legal_name").alias("key"), "row_no", "orgnr")
    return first_per_key(keyed, ["key"], bearers=count("*"))


def _add_match_status(queries: DataFrame, best_matches: DataFrame) -> DataFrame:
    statuses = best_matches.selectExpr(
        "key",
        "if(bearers = 1, 'matched', 'ambiguous') AS status",
        "score",
        "if(bearers = 1, row_no, NULL) AS company_row_no",
        "if(bearers = 1, orgnr, NULL) AS orgnr",
    )
    return queries.join(statuses, "key", "left").drop("key").fillna({"status": "none"})


def count_deals_per_target(deals: DataFrame) -> DataFrame:
    """Return one row per distinct non-null target, with its `deal_count` and `first_row_no`."""
    return (
        deals.filter("target_company IS NOT NULL")
        .groupBy("target_company")
        .agg(count("*").alias("deal_count"), F.min("row_no").alias("first_row_no"))
    )


def join_companies_to_deals(companies: DataFrame, dated_deals: DataFrame) -> DataFrame:
    """Join every company row to its matched deals; a company without deals appears once.

    An outer join could not split a skewed key (a company with very many deals). Instead, deals are
    inner-joined to their company and the result is unioned with the unmatched companies.
    """
    matches = match_targets(count_deals_per_target(dated_deals), companies).filter(
        "status = 'matched'"
    )
    matches = materialize(matches.select("target_company", "company_row_no"))
    company_rows = companies.select(
        col("row_no").alias("company_row_no"),
        "orgnr",
        strip("legal_name").alias("legal_name"),
    )
    deals = dated_deals.selectExpr(
        "row_no AS deal_row_no", "target_company", "deal_date"
    )
    matched_deals = salted_lookup_join(
        deals,
        matches.join(company_rows, "company_row_no"),
        ["target_company"],
        ["deal_row_no"],
        "inner",
    )
    unmatched_companies = company_rows.join(matches, "company_row_no", "anti")
    return matched_deals.unionByName(
        unmatched_companies, allowMissingColumns=True
    ).select(
        "company_row_no",
        "deal_row_no",
        "orgnr",
        "legal_name",
        "target_company",
        "deal_date",
    )


def compute_match_rate(matches: DataFrame) -> DataFrame:
    """Return a one-row match rate summary of `matches`, which must have a `deal_count`."""
    return matches.selectExpr(
        "coalesce(sum(deal_count), 0) AS dated_deals",
        "count(target_company) AS distinct_targets",
        "coalesce(sum(deal_count) FILTER (WHERE status = 'matched'), 0) AS matched_deals",
        "count(DISTINCT company_row_no) AS matched_companies",
    ).selectExpr("*", "try_divide(100D * matched_deals, dated_deals) AS match_percent")


def sweep_cutoffs(matches: DataFrame) -> DataFrame:
    """Count the `matches` (with `deal_count`) retained at each integer cutoff up to 100."""
    by_cutoff = matches.filter("score IS NOT NULL").selectExpr(
        "*", f"explode(sequence({CUTOFF}, int(floor(score)))) AS cutoff"
    )
    all_cutoffs = matches.sparkSession.range(CUTOFF, 101, 1, 1).selectExpr(
        "int(id) AS cutoff"
    )
    return (
        by_cutoff.unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            expr("count_if(status = 'matched') AS matched_targets"),
            expr("count_if(status = 'ambiguous') AS ambiguous_targets"),
            expr("sum(if(status = 'matched', deal_count, 0)) AS matched_deals"),
            expr("count(DISTINCT company_row_no) AS matched_companies"),
        )
    )


def find_ambiguous_names(companies: DataFrame) -> DataFrame:
    """List the match keys shared by several rows, whether different companies or duplicates."""
    return (
        companies.groupBy(match_key("legal_name").alias("match_key"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("orgnr").alias("orgnr_count"),
            F.min("row_no").alias("first_row_no"),
        )
        .filter("match_key <> '' AND row_count > 1")
        .selectExpr("*", "if(orgnr_count > 1, 'namesakes', 'repeats') AS cause")
    )


def _first_row_numbers(companies: DataFrame) -> DataFrame:
    by_key = companies.groupBy(match_key("legal_name").alias("key"))
    return by_key.agg(F.min("row_no").alias("row_no"))


def find_tied_matches(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """List the targets for which several company names tie for the best weighted score.

    Such ties are broken by row order alone. A generic word like 'Holding' matches hundreds of
    names, so its deals label a company that was probably never acquired.
    """
    targets = deals.groupBy(match_key("target_company").alias("key")).count()
    by_score = first_per_key(
        score_candidates(targets, _first_row_numbers(companies), weighted_pairs),
        ["key", "score"],
        tied_names=count("*"),
    )
    return (
        first_per_key(by_score, ["key"], -col("score"))
        .filter("tied_names > 1")
        .join(targets, "key")
        .selectExpr(
            "key AS target_key",
            "count AS deal_count",
            "score",
            "tied_names",
            "partner AS winning_key",
            "row_no AS company_row_no",
        )
    )


def find_near_misses(
    deals: DataFrame, companies: DataFrame, min_score: int = 80, top_n: int = 3
) -> DataFrame:
    """List the closest companies for targets whose best edit similarity is in [`min_score`, 90)."""

    def score_unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
        # Searching at a lower cutoff costs far more per name, so run it only on unmatched names.
        unmatched = left.join(levenshtein_pairs(left, right), "key", "anti")
        return levenshtein_pairs(
            materialize(unmatched), right, min_score, nearest=top_n
        )

    queries = deals.select(match_key("target_company").alias("key"))
    scored = score_candidates(
        queries, _first_row_numbers(companies), score_unmatched
    ).filter(f"score < {CUTOFF}")
    order_by = [desc("score"), "row_no"]
    return top_n_per_group(
        scored, ["key"], order_by, top_n, "candidate_rank"
    ).selectExpr(
        "key AS target_key",
        "candidate_rank",
        "partner AS company_key",
        "row_no AS company_row_no",
        "score",
    )
