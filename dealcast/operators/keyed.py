"""Per-key joins, aggregations and window operations that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from dealcast.functions.columns import quoted
from dealcast.runtime import materialize, get_shuffle_parallelism

BROADCAST_BYTES = 64 << 20
MAX_RANGE_BUCKETS = 16_384

# Per-field overhead in a join's hash table, excluding string data.
_FIELD_BYTES = 32


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str = "row_no",
    **aggregates: Column,
) -> DataFrame:
    """Keep the row with the lowest `order_by` value per key, and add the named `aggregates`.

    Null keys form one group. Partial aggregation avoids shuffling all of a key's rows to one task.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*value_cols), order_by).alias("_first"), *agg_exprs)
        .select(*keys, "_first.*", *aggregates)
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str] = ("row_no",),
    how: str = "left",
) -> DataFrame:
    """Join `df` to a `lookup` table with one row per key, salting the join keys to handle skew.

    Each key's rows are spread across tasks by a hash of `salt_by`. The lookup can be any size,
    because each of its rows is replicated only to the salts that occur for that key in `df`.
    """
    salt = pmod(xxhash64(*salt_by), get_shuffle_parallelism(df.sparkSession))
    salted = df.withColumn("_salt", salt)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first `n` rows by `order_by`, numbered from 1 in `rank_col`.

    Ranking runs in two stages. Each task shuffles only its local top rows to a salt bucket, and
    the final ranking of a group reads only the top rows of each bucket.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    salt = spark_partition_id() % get_shuffle_parallelism(df.sparkSession)
    partial_top_n = take_top_n(df.withColumn("_heat", salt), *group_cols, "_heat")
    return take_top_n(partial_top_n.drop("_heat"), *group_cols)


def get_range_bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets to use with `add_running_totals`.

    Buckets are hash-partitioned, so several per task are needed to balance the load.
    """
    return min(8 * get_shuffle_parallelism(spark), MAX_RANGE_BUCKETS)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-group `running_<col>` and `total_<col>` columns for each of `value_cols`.

    Rows are ordered by `bucket_col`, then `order_by`. A plain window would sort a whole group in
    one task, so each bucket is summed separately and only the bucket totals are combined. Group
    and bucket values must not be null.
    """
    bucket_totals = df.groupBy(*group_cols, bucket_col).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_window = group_window.orderBy(bucket_col)
    # An array prevents column pruning, so both sides of the join can reuse the shuffle of `df`.
    preceding_totals = array(
        *(F.sum(name).over(bucket_window) - col(name) for name in value_cols)
    )
    group_totals = (
        F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols
    )
    offsets = bucket_totals.select(
        *group_cols, bucket_col, preceding_totals.alias("_before"), *group_totals
    )
    row_window = (
        Window.partitionBy(*group_cols, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col("_before")[index] + F.sum(name).over(row_window)
        for index, name in enumerate(value_cols)
    }
    return (
        df.join(offsets, [*group_cols, bucket_col])
        .withColumns(running_totals)
        .drop("_before")
    )


def add_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Prepend `rank_col`, numbering all rows from 1 by `order_by`, which must have no ties.

    Each range partition of the sort is numbered separately, then offset by the row count of the
    preceding partitions.
    """
    local_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": local_index}
        )
    )
    partition_counts = indexed.groupBy("_range").count()
    offsets = partition_counts.selectExpr(
        "_range", "sum(count) OVER (ORDER BY _range) - count + 1 AS _start"
    )
    offsets = broadcast_if_small(offsets, 64 * get_shuffle_parallelism(df.sparkSession))
    return indexed.join(offsets, "_range").select(
        (col("_start") + col("_place")).alias(rank_col), *map(quoted, df.columns)
    )


def is_broadcastable(size_in_bytes: int) -> bool:
    """Return whether the measured size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough, otherwise a sort-merge hint.

    Spark's size estimate ignores the rows `explode` generates, so it cannot choose reliably.
    """
    return df.hint("broadcast" if is_broadcastable(size_in_bytes) else "merge")


def size_of(df: DataFrame) -> int:
    """Estimate the size in bytes of a DataFrame of string and numeric columns. Runs a Spark job."""
    string_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _FIELD_BYTES * len(
        df.columns
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def measured(df: DataFrame) -> DataFrame:
    """Measure `df` with `size_of` and add a join hint with `broadcast_if_small`."""
    return broadcast_if_small(df, size_of(df))


def assign_salt(salt_count_col: str, hash_col: str) -> Column:
    """Hash each row of a skewed join key to one of `salt_count_col` salts (null means one).

    Use `explode_salts` on the other side of the join.
    """
    return F.expr(f"int(pmod(xxhash64({hash_col}), coalesce({salt_count_col}, 1)))")


def explode_salts(salt_count_col: str) -> Column:
    """Replicate each row to every salt `assign_salt` can produce, so the join loses no matches."""
    return F.expr(f"explode(sequence(0, int(coalesce({salt_count_col}, 1)) - 1))")
