"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), using Spark built-ins.

A record's key is hashed to a score for every shard, and the highest score wins. A shard's scores do
not depend on the other shards. So adding a shard moves records only to that shard, in proportion to
its weight, and removing a shard reassigns only its own records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from dealcast.llm.documents import unwrap_rows, wrap_rows
from dealcast.operators.keyed import get_range_bucket_count, add_running_totals

ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: str, shards: ShardSpec) -> Column:
    """Return the shard id for the column `key`.

    `shards` is either a number of equally weighted shards, numbered from 0, or a mapping of shard
    ids to weights, in proportion to which they receive keys. Keys are hashed as strings, so that 7
    maps to the same shard whether stored as an int or a long. Null is treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        unit_hash = _hash_to_unit_interval(xxhash64(col(key).cast("string"), shard))
        return struct((weight / -ln(unit_hash)).alias("score"), shard.alias("shard"))

    shard_ids = lit(list(weights))
    shard_weights = lit([float(w) for w in weights.values()])
    return array_max(zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, so each shard is shuffled deterministically. Rows with
    the same key share a shard; pass `tie_breakers` to fix their order and to spread a hot key over
    many tasks. Identical rows get adjacent slots. No task sorts a whole shard.
    """
    slot_hash = xxhash64(lit("slot"), col(key).cast("string"), *tie_breakers)
    sharded = wrap_rows(
        df,
        coalesce(rendezvous_shard(key, shards), lit(0)).alias("shard"),
        _hash_to_unit_interval(slot_hash).alias("draw"),
        struct(key, *tie_breakers).alias("identity"),
        lit(1).alias("rows"),
    ).withColumn("band", floor(col("draw") * get_range_bucket_count(df.sparkSession)))
    numbered = add_running_totals(
        sharded, ["shard"], "band", ["draw", "identity"], ["rows"]
    )
    return unwrap_rows(numbered, shard=col("shard"), slot=col("running_rows") - 1)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to new partition directories `<path>/shard=<n>`.

    A large shard may span several files. Reading them in filename order gives rows in slot order.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_reassigned_rows(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move to another shard on resharding, with `from_shard` and `to_shard`."""
    assignments = unwrap_rows(
        wrap_rows(df, col(key).alias("key")),
        from_shard=rendezvous_shard("key", old_shards),
        to_shard=rendezvous_shard("key", new_shards),
    )
    return assignments.filter("from_shard <> to_shard")


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a number strictly between 0 and 1."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) * 2.0**-52
