"""Time-based train/test splits and cross-validation fold assignment."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
    xxhash64,
)

from dealcast.functions.numeric import finite_or_zero_sql
from dealcast.operators.keyed import (
    get_range_bucket_count,
    salted_lookup_join,
    add_running_totals,
)
from dealcast.schema import LABEL, NUMERIC_FEATURES, SEED, SPLIT_YEAR

log = logging.getLogger(__name__)

FOLDS = 3


@dataclass(frozen=True)
class ClassCounts:
    """Row counts of the positive (deal next year) and negative classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        return cls(
            *df.selectExpr(f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)").first()
        )

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    def positive_weight(self, factor: int = 1) -> float:
        return factor * self.negatives / max(1, self.positives)

    def boost_weight(self, factor: int = 1) -> Column:
        """Return row weights: 1 per negative, with positives totalling `factor * negatives`."""
        return when(col(LABEL) == 1, self.positive_weight(factor)).otherwise(1.0)

    def balanced_weights(self) -> tuple[float, float]:
        """Return (positive, negative) weights such that each class sums to half the row count."""
        return self.rows / (2 * max(1, self.positives)), self.rows / (
            2 * max(1, self.negatives)
        )

    def balanced_weight(self) -> Column:
        positive_weight, negative_weight = self.balanced_weights()
        return when(col(LABEL) == 1, positive_weight).otherwise(negative_weight)


def side(split_year: int = SPLIT_YEAR) -> Column:
    """Return 'train' before `split_year`, 'test' from then on, and 'neither' for a null year."""
    year = col("fiscal_year")
    return (
        when(year < split_year, "train")
        .when(year >= split_year, "test")
        .otherwise("neither")
    )


def select_train_rows(df: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Return the training set: labelled rows before `split_year`."""
    return df.filter(f"fiscal_year < {split_year} AND {LABEL} IN (0, 1)")


def select_test_rows(df: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Return the test set: labelled rows from `split_year` onwards."""
    return df.filter(f"fiscal_year >= {split_year} AND {LABEL} IN (0, 1)")


def summarize_split_balance(df: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Return row, class and company counts for all three splits, including empty ones."""
    all_splits = df.sparkSession.sql("VALUES 'train', 'test', 'neither' AS sides(side)")
    return (
        df.select(
            side(split_year).alias("side"), "orgnr", LABEL, lit(1).alias("present")
        )
        .unionByName(all_splits, allowMissingColumns=True)
        .groupBy("side")
        .agg(
            count("present").alias("row_count"),
            expr(f"count_if({LABEL} = 1) AS positives"),
            expr(f"count_if({LABEL} = 0) AS negatives"),
            count_distinct("orgnr").alias("company_count"),
        )
        .selectExpr(
            "*",
            "try_divide(positives, row_count) AS positive_rate",
            "positives = 0 AS no_positives",
        )
    )


def compute_feature_drift(df: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Measure each numeric feature's distribution drift between the training and test years.

    Null and non-finite values become zero, as in the model input, and values are binned on a signed
    log scale. `shift` is the total variation distance between the two binned distributions.
    """
    stack_args = ", ".join(
        f"'{name}', {finite_or_zero_sql(name)}" for name in NUMERIC_FEATURES
    )
    return (
        df.filter("fiscal_year IS NOT NULL")
        .selectExpr(
            f"fiscal_year < {split_year} AS is_past",
            f"stack({len(NUMERIC_FEATURES)}, {stack_args}) AS (feature_name, x)",
        )
        .groupBy(
            "feature_name", expr("int(signum(x) * ceil(2 * log1p(abs(x)))) AS bin")
        )
        .agg(expr("count_if(is_past) AS train"), expr("count_if(NOT is_past) AS test"))
        .selectExpr(
            "feature_name",
            "bin",
            "try_divide(train, sum(train) OVER (PARTITION BY feature_name)) AS train_share",
            "try_divide(test, sum(test) OVER (PARTITION BY feature_name)) AS test_share",
        )
        .groupBy("feature_name")
        .agg(
            expr("sum(train_share * int(bin = 0)) AS train_zero_share"),
            expr("sum(test_share * int(bin = 0)) AS test_zero_share"),
            expr("sum(abs(train_share - test_share)) / 2 AS shift"),
        )
    )


def warn_if_no_test_positives(positives: int) -> None:
    if positives == 0:
        log.warning(
            "The test years have no positive row, so ranking quality cannot be measured."
        )


def _assign_folds_round_robin(
    df: DataFrame, stratum_col: str, key_cols: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Order each stratum by a seeded hash of `key_cols` and assign folds round-robin."""
    # Buckets are contiguous hash ranges, so the bucket count does not affect the order.
    bucket_width = 2**64 // get_range_bucket_count(df.sparkSession)
    hashed = df.withColumn("_draw", xxhash64(lit(seed), *key_cols)).selectExpr(
        "*", f"coalesce(floor(_draw / {bucket_width}), 0) AS _band", "1 AS turn"
    )
    ranked = add_running_totals(
        hashed, [stratum_col], "_band", ["_draw", *key_cols], ["turn"]
    )
    return ranked.select(
        *df.columns, expr(f"int((running_turn - 1) % {num_folds}) AS fold")
    )


def assign_stratified_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column, with row counts per label differing by at most one across folds."""
    return _assign_folds_round_robin(df, LABEL, ["row_no"], num_folds, seed)


def assign_company_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` shared by all rows of a company, stratified by whether it has a deal."""
    keyed = df.withColumn("_company", coalesce(col("orgnr").cast("string"), lit("")))
    companies = keyed.groupBy("_company").agg(F.max(LABEL).alias("bought"))
    company_folds = _assign_folds_round_robin(
        companies, "bought", ["_company"], num_folds, seed
    ).drop("bought")
    return salted_lookup_join(keyed, company_folds, ["_company"]).drop("_company")
