"""Randomness tests that distinguish generated keys from words, paths and identifiers.

The null hypothesis is that a token's symbols were drawn uniformly and independently from the
alphabet of its encoding. A discovery is a token for which the tests reject this hypothesis.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    btrim,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    pi,
    position,
    sequence,
    signum,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

# The alphabet of each key encoding, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# The p-value histogram has this many log-scale bins per factor of two, down to 2^-64.
_STEPS_PER_HALVING = 4
_LAST_STEP = 64 * _STEPS_PER_HALVING

# Polynomial approximation of the normal tail, highest power first (Abramowitz and Stegun, 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)


def add_p_values(tokens: DataFrame) -> DataFrame:
    """Add each `token`'s `encoding`, its `length_class` and the p-values of the three tests.

    `p_value` combines them with a Bonferroni correction. A token that lacks a digit or a letter,
    or that matches no alphabet, is not considered a key and is dropped.
    """
    token = col("token")
    encoding_matches = (
        when(btrim(token, lit(alphabet)) == "", lit([name, alphabet]))
        for name, alphabet in ENCODINGS.items()
    )
    with_encoding = (
        tokens.filter(token.rlike("[0-9]") & token.rlike("[A-Za-z]"))
        .withColumn("inferred", coalesce(*encoding_matches))
        .filter("inferred IS NOT NULL")
    )
    alphabet = col("inferred")[1]
    decoded = with_encoding.withColumns(
        {
            "symbols": transform(split(token, ""), lambda c: position(c, alphabet) - 1),
            "radix": F.length(alphabet),
        }
    )
    symbols, radix = col("symbols"), col("radix")
    tests = {
        "p_uniform": _uniformity_test,
        "p_runs": _runs_test,
        "p_serial": _serial_correlation_test,
    }
    return decoded.select(
        *tokens.columns,
        col("inferred")[0].alias("encoding"),
        floor(log2(F.length(token) + 0.5)).alias("length_class"),
        *(test(symbols, radix).alias(name) for name, test in tests.items()),
    ).withColumn("p_value", least(lit(1.0), len(tests) * least(*tests)))


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Drop the rows of `add_p_values` that the Benjamini-Hochberg procedure flags as non-random.

    The tests have far more power on long tokens, so each combination of encoding and log2 length
    bucket is a separate family, over all rows. The procedure runs on a histogram of the p-values,
    rounded up. This avoids sorting the tokens and yields one threshold per family, a few hundred
    at most.
    """
    family_cols = ["encoding", "length_class"]
    neg_log2_p = -log2("p_value")
    bin_idx = least(floor(neg_log2_p * _STEPS_PER_HALVING), lit(_LAST_STEP))
    binned = tokens.withColumn("step", bin_idx)
    window = Window.partitionBy(family_cols)
    cum_fraction = F.sum("count").over(window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(window)
    thresholds = (
        binned.groupBy(*family_cols, "step")
        .count()
        .withColumn("allowed", false_discovery_rate * cum_fraction)
        .filter(F.pow(0.5, col("step") / _STEPS_PER_HALVING) <= col("allowed"))
        .groupBy(family_cols)
        .agg(F.min("step").alias("exposed_from"))
    )
    joined = binned.join(broadcast(thresholds), family_cols, "left")
    return joined.filter("exposed_from IS NULL OR step < exposed_from").select(
        tokens.columns
    )


def _uniformity_test(symbols: Column, radix: Column) -> Column:
    """Run Pearson's chi-squared test on alphabet bins sized for an expected count of 4 each."""
    length = size(symbols)
    num_bins = least(radix, greatest(lit(2), (length / 4).cast("int")))
    edges = transform(sequence(lit(0), num_bins), lambda i: floor(i * radix / num_bins))

    def chi2_term(low: Column, high: Column) -> Column:
        expected = length * (high - low) / radix
        observed = size(
            F.filter(symbols, lambda symbol: (symbol >= low) & (symbol < high))
        )
        return F.pow(observed - expected, 2) / expected

    statistic = _array_sum(
        zip_with(F.slice(edges, 1, num_bins), F.slice(edges, 2, num_bins), chi2_term)
    )
    # The cube root of a chi-squared variable is nearly normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * (num_bins - 1))
    z = (cbrt(statistic / (num_bins - 1)) - 1 + variance) / sqrt(variance)
    return _normal_survival(z)


def _runs_test(symbols: Column, radix: Column) -> Column:
    """Apply the runs test: random symbols switch halves of the alphabet with probability 1/2."""
    signs = transform(symbols, lambda symbol: signum(symbol - (radix - 1) / 2))
    return _lag_one_p_value(signs)


def _serial_correlation_test(symbols: Column, radix: Column) -> Column:
    """Test for correlation between the alphabet indices of consecutive symbols."""
    stddev = sqrt((radix * radix - 1) / 12)
    scores = transform(symbols, lambda symbol: (symbol - (radix - 1) / 2) / stddev)
    return _lag_one_p_value(scores)


def _lag_one_p_value(scores: Column) -> Column:
    """Return the two-sided lag-1 autocorrelation p-value for scores of mean 0 and variance 1."""
    num_pairs = size(scores) - 1
    products = zip_with(
        F.slice(scores, 1, num_pairs), F.slice(scores, 2, num_pairs), lambda a, b: a * b
    )
    return least(
        lit(1.0), 2 * _normal_survival(F.abs(_array_sum(products)) / sqrt(num_pairs))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normal_survival(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `z`, evaluating `z` once."""

    def survival(value: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(value))
        series = lit(0.0)
        for coefficient in _TAIL_POLYNOMIAL:
            series = (series + coefficient) * t
        tail_prob = exp(-value * value / 2) / sqrt(2 * pi()) * series
        return when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return transform(array(z), survival)[0]
