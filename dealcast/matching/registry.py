"""Match deal targets against the national registry of legal entities.

When several entities share a name, the one with the lowest `row_no` is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dealcast.functions.columns import quoted
from dealcast.functions.text import as_orgnr, bare_name, clean_name
from dealcast.matching.best import find_best_match
from dealcast.matching.edit_join import levenshtein_pairs
from dealcast.operators.keyed import first_per_key, salted_lookup_join
from dealcast.runtime import materialize

ORG_NUMBER_COLUMN = "organisasjonsnummer"
NAME = "navn"


def build_name_lookup(registry: DataFrame) -> DataFrame:
    """Return the first entity and the entity count for each non-empty `clean_name`."""
    entities = registry.select(
        clean_name(NAME).alias("clean_name"), ORG_NUMBER_COLUMN, NAME, "row_no"
    )
    return first_per_key(entities, ["clean_name"], unit_count=count("*")).filter(
        "clean_name <> ''"
    )


def attach_org_numbers(
    deals: DataFrame, name_lookup: DataFrame, target_col: str = "target_company"
) -> DataFrame:
    """Add the organization number of each deal's target and a flag for whether it matched.

    `name_lookup` is the output of `build_name_lookup`.
    """
    keyed_deals = deals.drop(ORG_NUMBER_COLUMN, "orgnr_match_found").withColumn(
        "_name", clean_name(target_col)
    )
    org_numbers = name_lookup.selectExpr("clean_name AS _name", ORG_NUMBER_COLUMN)
    if deals.isStreaming:
        # A stream cannot be joined to its own distinct keys, so leave skew to adaptive execution.
        joined = keyed_deals.join(org_numbers, "_name", "left")
    else:
        hashable_cols = [
            quoted(name) for name, dtype in keyed_deals.dtypes if "map<" not in dtype
        ]
        salt_by = ["row_no"] if "row_no" in deals.columns else hashable_cols
        joined = salted_lookup_join(keyed_deals, org_numbers, ["_name"], salt_by)
    return joined.drop("_name").withColumn(
        "orgnr_match_found", col(ORG_NUMBER_COLUMN).isNotNull()
    )


def match_without_suffix(deals: DataFrame, registry: DataFrame) -> DataFrame:
    """Match on the normalized name without its legal suffix, and count the candidate entities."""
    entities = registry.select(
        bare_name(clean_name(NAME)).alias("bare_name"), ORG_NUMBER_COLUMN, "row_no"
    )
    lookup = first_per_key(entities, ["bare_name"], candidates=count("*")).filter(
        "bare_name <> ''"
    )
    keyed_deals = deals.select(
        "row_no", bare_name(clean_name("target_company")).alias("bare_name")
    )
    return salted_lookup_join(
        keyed_deals, lookup.drop("row_no"), ["bare_name"]
    ).selectExpr(
        "row_no",
        "bare_name",
        "coalesce(candidates, 0) AS candidates",
        ORG_NUMBER_COLUMN,
    )


def _distinct_target_keys(deals: DataFrame) -> DataFrame:
    return (
        deals.select(clean_name("target_company").alias("key"))
        .distinct()
        .filter("key <> ''")
    )


def _choices(registry: DataFrame) -> DataFrame:
    return build_name_lookup(registry).selectExpr(
        "clean_name AS key", "row_no", ORG_NUMBER_COLUMN
    )


def fuzzy_match_registry(deals: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each distinct normalized target to its closest entity with edit similarity >= 90."""
    target_keys = _distinct_target_keys(deals)
    best_matches = find_best_match(target_keys, _choices(registry), levenshtein_pairs)
    return target_keys.join(best_matches, "key", "left").selectExpr(
        "key AS clean_name", "partner AS matched_name", "score", ORG_NUMBER_COLUMN
    )


def tiered_match(deals: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each deal by exact name, then by name without legal suffix, then by edit similarity.

    Each distinct name is resolved once. Fuzzy matching runs only on names both equi-joins miss.
    """
    entities = materialize(_choices(registry))
    bare_name_lookup = first_per_key(
        entities.withColumn("bare", bare_name("key")), ["bare"]
    )
    targets = materialize(
        _distinct_target_keys(deals)
        .join(
            entities.selectExpr("key", f"{ORG_NUMBER_COLUMN} AS exact"), "key", "left"
        )
        .withColumn("bare", bare_name("key"))
        .join(
            bare_name_lookup.selectExpr("bare", f"{ORG_NUMBER_COLUMN} AS suffix"),
            "bare",
            "left",
        )
    )
    equi_join_matches = targets.filter("suffix IS NOT NULL").selectExpr(
        "key",
        "if(exact IS NULL, 'suffix', 'exact') AS tier",
        f"coalesce(exact, suffix) AS {ORG_NUMBER_COLUMN}",
    )
    fuzzy_matches = find_best_match(
        targets.filter("suffix IS NULL"), entities, levenshtein_pairs
    ).selectExpr("key", "'fuzzy' AS tier", ORG_NUMBER_COLUMN, "score")
    keyed_deals = deals.select("row_no", clean_name("target_company").alias("key"))
    resolved = salted_lookup_join(
        keyed_deals,
        equi_join_matches.unionByName(fuzzy_matches, allowMissingColumns=True),
        ["key"],
    )
    return resolved.selectExpr(
        "row_no", "coalesce(tier, 'none') AS tier", ORG_NUMBER_COLUMN, "score"
    )


def compare_match_methods(
    deals: DataFrame, registry: DataFrame, fuzzy_matches: DataFrame
) -> DataFrame:
    """Compare each deal's organization number from the registry with the fuzzy-matched one.

    `fuzzy_matches` must have one row per target.
    """
    entities = build_name_lookup(registry).select(
        "clean_name", as_orgnr(ORG_NUMBER_COLUMN).alias("registry_orgnr")
    )
    org_numbers = (
        fuzzy_matches.withColumn("clean_name", clean_name("target_company"))
        .join(entities, "clean_name", "left")
        .selectExpr("target_company", "registry_orgnr", "orgnr AS fuzzy_orgnr")
    )
    return salted_lookup_join(
        deals.select("row_no", "target_company"), org_numbers, ["target_company"]
    ).selectExpr(
        "row_no",
        "registry_orgnr",
        "fuzzy_orgnr",
        """CASE WHEN registry_orgnr = fuzzy_orgnr THEN 'agree'
                WHEN registry_orgnr <> fuzzy_orgnr THEN 'conflict'
                WHEN registry_orgnr IS NOT NULL THEN 'registry_only'
                WHEN fuzzy_orgnr IS NOT NULL THEN 'fuzzy_only'
                ELSE 'neither' END AS verdict""",
    )
