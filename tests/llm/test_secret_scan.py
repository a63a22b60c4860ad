"""All passwords, keys and tokens in this module are fake test values."""

import math
import random
import re

import numpy as np
import pytest
from dealcast.llm.randomness import ENCODINGS, filter_random_tokens, add_p_values
from dealcast.runtime import materialize, create_local_df
from tests.llm.corpus import documents

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
SAMPLE_SECRET = "q7ZtB2xk9WfLr0VmC4hYs8NdE1uGj6Pa"
STRUCTURED_TOKENS = [
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "usr/local/lib/python3/site/packages/numpy",
    "the_quarterly_report_for_2024_final_v2",
    "550e8400-e29b-41d4-a716-446655440000",
    "Donaudampfschifffahrtsgesellschaft",
]


def find_pattern_matches(text):
    matches = [
        (match.start(), precedence, kind, match.end())
        for precedence, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def compute_p_values(spark, tokens):
    tokens_df = create_local_df(spark, [(token,) for token in tokens], "token string")
    return materialize(add_p_values(tokens_df.repartition(2)))


def test_p_values_match_standard_randomness_tests(spark):
    token = "0f1e2d3c4b5a69788796a5b400112233"
    symbols = np.array([int(symbol, 16) for symbol in token])
    transitions = np.count_nonzero(np.diff(symbols >= 8))
    z_scores = (symbols - 7.5) / np.arange(16).std()
    statistic = ((np.bincount(symbols // 2) - 4) ** 2 / 4).sum()
    chi_squared = np.square(np.random.default_rng(0).normal(size=(200_000, 7))).sum(
        axis=1
    )
    row = compute_p_values(spark, [token]).first()
    assert (row.encoding, row.length_class) == ("hex", 5)
    assert row.p_uniform == pytest.approx((chi_squared > statistic).mean(), abs=0.01)
    assert row.p_runs == pytest.approx(
        math.erfc(abs(2 * transitions - 31) / 62**0.5), abs=1e-6
    )
    serial_statistic = abs(z_scores[1:] @ z_scores[:-1])
    assert row.p_serial == pytest.approx(
        math.erfc(serial_statistic / 62**0.5), abs=1e-6
    )


def test_filter_retains_random_keys_and_rejects_sorted_keys(spark):
    rng = random.Random(4)
    key_specs = [
        (alphabet, size) for alphabet in ENCODINGS.values() for size in (22, 40, 90)
    ] * 40
    keys = {"".join(rng.choices(alphabet, k=size)) for alphabet, size in key_specs}
    sorted_keys = {"".join(sorted(key)) for key in keys}
    p_values_df = compute_p_values(spark, keys | sorted_keys)
    retained_tokens = {
        row.token for row in filter_random_tokens(p_values_df, 0.01).collect()
    }
    rejected_tokens = {row.token for row in p_values_df.collect()} - retained_tokens
    assert len(rejected_tokens & keys) <= 0.02 * len(rejected_tokens)
    assert len(retained_tokens & sorted_keys) <= 0.02 * len(keys)
    assert len(retained_tokens & keys) > 0.97 * len(keys)
