"""Cluster name variants and organisation numbers using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nullif

from dealcast.functions.columns import union_all
from dealcast.functions.text import clean_name, match_key
from dealcast.matching.edit_join import CUTOFF, find_spanning_pairs
from dealcast.operators.components import connected_components
from dealcast.operators.keyed import salted_lookup_join
from dealcast.runtime import materialize


def cluster_by_spelling(deals: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Cluster cleaned target names by edit similarity; the most frequent spelling is canonical."""
    names = materialize(
        deals.groupBy(clean_name("target_company").alias("key"))
        .agg(count("*").alias("deal_count"))
        .filter("key <> ''"),
        on_all_cores=True,
    )
    members = connected_components(
        find_spanning_pairs(names, cutoff)
    ).withColumnRenamed("node", "key")
    clusters = (
        members.join(names, "key")
        .groupBy("component")
        .agg(
            expr("min_by(key, (-deal_count, key)) AS canonical"),
            count("*").alias("size"),
        )
    )
    clustered = salted_lookup_join(
        members, clusters, ["component"], salt_by=["key"], how="inner"
    )
    return names.join(clustered, "key", "left").selectExpr(
        "key AS clean_name",
        "deal_count",
        "coalesce(canonical, key) AS canonical_name",
        "coalesce(size, 1) AS cluster_names",
    )


def cluster_by_shared_name(*tables: DataFrame) -> DataFrame:
    """Cluster the `orgnr` values in `tables` that share a `legal_name`, directly or transitively.

    Each `orgnr` is linked only to the smallest one with the same name, avoiding all-pairs edges.
    """
    org_names = union_all(table.select("orgnr", "legal_name") for table in tables)
    aliases = materialize(
        org_names.filter("orgnr IS NOT NULL")
        .distinct()
        .select("orgnr", nullif(match_key("legal_name"), lit("")).alias("key"))
        .distinct()
    )
    valid_aliases = aliases.filter("key IS NOT NULL")
    shared = (
        valid_aliases.groupBy("key")
        .agg(F.min("orgnr").alias("hub"), count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    edges = salted_lookup_join(
        valid_aliases, shared, ["key"], salt_by=["orgnr"], how="inner"
    ).select("orgnr", "hub")
    members = connected_components(edges).withColumnRenamed("node", "orgnr")
    sizes = members.groupBy("component").agg(count("*").alias("size"))
    clustered = salted_lookup_join(
        members, sizes, ["component"], salt_by=["orgnr"], how="inner"
    )
    return (
        aliases.groupBy("orgnr")
        .agg(count("key").alias("name_count"))
        .join(clustered, "orgnr", "left")
        .selectExpr(
            "orgnr",
            "name_count",
            "coalesce(component, orgnr) AS cluster_orgnr",
            "coalesce(size, 1) AS cluster_size",
        )
    )
