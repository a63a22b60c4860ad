import random
import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcast.llm import queries, suffix_dedup
from dealcast.llm.suffix_dedup import (
    BUCKET_BYTES,
    deduplicate_substrings,
    remove_duplicate_spans,
)
from dealcast.llm.suffix_sort import MIN_DEPTH, rank_suffixes
from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows


def brute_force_dedup(rows, length):
    """Map each distinct row to its removed spans and remaining bytes by tracking every window seen."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[row] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


@pytest.mark.parametrize("depth", [*range(MIN_DEPTH, MIN_DEPTH + 9), 57, 100, 104])
def test_suffix_ranks_match_sorted_order(depth):
    rng = random.Random(depth)
    pattern = bytes(rng.choices(b"\x00a\xff", k=150))
    text = bytearray(pattern * 12 + b"a" * 300 + b"ab" * 200)
    for position in rng.sample(range(len(text)), 25):
        text[position] = rng.choice(b"\x00b\xff")
    text = bytes(text)
    starts = sorted(rng.sample(range(len(text) - depth), 2000)) + [len(text) - depth]
    windows = [text[start : start + depth] for start in starts]
    sorted_windows = sorted(windows)
    expected = [bisect_left(sorted_windows, window) for window in windows]
    assert rank_suffixes(text, np.array(starts), depth).tolist() == expected


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, BUCKET_BYTES), (100, 600), (21, 4000)]
)
def test_span_removal_matches_brute_force(
    spark, as_on_large_data, length, bucket_bytes
):
    rng = random.Random(9)
    source = generate_text(1, 300)

    def join_random_excerpts(seed):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        return generate_text(seed, 5).join(
            source[start : start + rng.randint(70, 160)] for start in starts
        )

    rows = [(n, join_random_excerpts(n)) for n in range(80)]
    rows += [
        (1000 + n, f"{generate_text(n, 9)} {source[:70]} {generate_text(-n, 9)}")
        for n in range(700)
    ]
    rows += [(2000 + n, source[500:900]) for n in range(700)]
    rows += [
        (100, "a" * 40_000),
        (101, "<" + "b" * 101 + ">"),
        (102, "b" * 100),
        (103, "b" * 99),
    ]
    rows += [(104, generate_text(2, 20) * 1500), (105, "x" * 60), (106, "x" * 60)]
    rows += [
        (3000, generate_text(904, 30_000)[15_000:60_000]),
        (None, source),
        *make_edge_case_rows(),
    ]
    expected = brute_force_dedup(rows, length)
    result_df = remove_duplicate_spans(documents(spark, rows), length, bucket_bytes)
    actual_df = result_df.select("doc_id", "removed", "kept", "place")
    assert_rows(actual_df, [(row[0], *expected[row], "mine") for row in rows])


def test_splits_skewed_buckets(spark):
    passages_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS bucket",
        "binary('<' || rpad(string(id), 100, 'x')) AS passage",
        *("id AS place", "0L AS digest", "0 AS start"),
    )
    split_df = suffix_dedup._split_large_buckets(passages_df, 100, BUCKET_BYTES)
    window_counts_df = split_df.groupBy("bucket").agg(
        F.sum(F.length("passage") - 99).alias("windows")
    )
    assert_rows(
        window_counts_df.agg(F.max("windows"), F.sum("windows")), [(2, 2 * 9000)]
    )


def test_output_is_valid_utf8_when_span_splits_character(spark):
    prefix = "0123456789abcdefghij"
    docs_df = documents(spark, [(1, prefix + "é"), (2, prefix + "è!"), (3, None)])
    deduped_df = deduplicate_substrings(docs_df, 20)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(1, prefix + "é"), (2, "\ufffd!"), (3, None)],
    )


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert_rows(remove_duplicate_spans(documents(spark, [])), [])
    with pytest.raises(ValueError, match="at least"):
        remove_duplicate_spans(documents(spark, []), 5)


def test_query_reports_dedup_stats_for_every_document(spark, tiny_data):
    reference_results = brute_force_dedup(
        read_rows(tiny_data, "documents", "doc_id", "text"), 100
    )
    expected = []
    for (doc_id, text), (spans, remaining_bytes) in reference_results.items():
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_rows(queries.suffix_dedup(spark, tiny_data), expected)
