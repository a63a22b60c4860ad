"""Select the best match for each name, using any similarity scorer."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from dealcast.operators.keyed import first_per_key
from dealcast.runtime import materialize

# Takes two DataFrames of distinct keys and returns (key, partner, score) for the candidate pairs.
# If the second has a `precedence` column to break ties, only each key's best match is required.
Scorer = Callable[[DataFrame, DataFrame], DataFrame]


def score_candidates(
    queries: DataFrame, candidates: DataFrame, scorer: Scorer, all_ties: bool = True
) -> DataFrame:
    """Return (key, partner, score) and the candidate's other columns for the keys in `queries`.

    `candidates` has one row per `key`. Only an exact match can score 100, so a key that has one
    gets just that match and skips the fuzzy search. Null and empty keys match nothing. If
    `all_ties` is false, only the row that `keep_top_score_per_key` would select is guaranteed.
    """
    queries = (
        queries.filter("key <> ''")
        .select("key")
        .distinct()
        .withColumn("_wanted", lit(True))
    )
    valid_candidates = candidates.filter("key <> ''").withColumn("partner", col("key"))
    names = materialize(
        queries.join(valid_candidates, "key", "full"), on_all_cores=True
    )
    valid_candidates = names.filter("partner IS NOT NULL")
    candidate_keys = valid_candidates.selectExpr(
        "key", *([] if all_ties else ["row_no AS precedence"])
    )
    fuzzy = scorer(names.filter("partner IS NULL").select("key"), candidate_keys)
    exact = (
        valid_candidates.filter("_wanted")
        .drop("_wanted")
        .withColumn("score", lit(100.0))
    )
    return fuzzy.join(valid_candidates.drop("key", "_wanted"), "partner").unionByName(
        exact
    )


def find_best_match(
    queries: DataFrame, candidates: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return the top-scoring row of `score_candidates` for each key."""
    return keep_top_score_per_key(
        score_candidates(queries, candidates, scorer, all_ties=False)
    )


def keep_top_score_per_key(scored: DataFrame) -> DataFrame:
    """Keep the row with the highest `score` per `key`, breaking ties by lowest candidate `row_no`."""
    return first_per_key(scored, ["key"], struct(-col("score"), "row_no"))
