import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dealcast.llm import queries
from dealcast.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_hamming_components,
)
from dealcast.runtime import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(values)).min(axis=1),
            labels,
        )
    return labels.tolist()


def signed(value):
    return value - (value >> 63 << 64)


def test_fingerprints_match_reference(spark):
    texts = [
        "One",
        "one  TWO",
        "a b c d",
        "Æ æ\x0bb\x1cc\xa0d e",
        "la " * 70_000 + "end",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    fingerprints_df = documents(spark, rows).select("doc_id", simhash_fingerprint())
    assert_rows(
        fingerprints_df,
        [(doc_id, signed(reference_fingerprint(text))) for doc_id, text in rows],
    )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 1024), (3, 4), (4, 40)])
def test_hamming_components_match_brute_force(spark, max_distance, bucket_size):
    rng, fingerprints = random.Random(6), set()
    for bit_range in (range(64), range(32), range(40, 64), range(24, 40)):
        centre = rng.getrandbits(64)
        for _ in range(250):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_range, rng.randint(4, 9)))
            )
    for _ in range(300):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = sorted(fingerprints, key=signed)
    labels = brute_force_components(fingerprints, max_distance)
    expected = [
        (signed(value), signed(fingerprints[label]))
        for value, label in zip(fingerprints, labels)
        if labels.count(label) > 1
    ]
    fingerprints_df = create_local_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert_rows(
        find_hamming_components(fingerprints_df, max_distance, bucket_size), expected
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = generate_text(1, 3000)
    duplicates = [
        (5, text),
        (3, text + " more"),
        (4, text.replace("ta", "TA")),
        (None, text),
    ]
    docs_df = documents(spark, [*duplicates, *make_edge_case_rows()])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    blank_rows = [(902, ""), (903, " \n\t"), (None, None)]
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {duplicates[1], *make_edge_case_rows()} - set(blank_rows),
    )


def test_handles_empty_input(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force(spark, tiny_data):
    doc_ids, texts = zip(*sorted(read_rows(tiny_data, "documents", "doc_id", "text")))
    fingerprints = [reference_fingerprint(text) for text in texts]
    canonical_ids = [
        doc_ids[label] for label in brute_force_components(fingerprints, 3)
    ]
    assert len(set(canonical_ids)) < len(doc_ids)
    expected = zip(doc_ids, (f"{value:016x}" for value in fingerprints), canonical_ids)
    assert_rows(queries.simhash_dedup(spark, tiny_data), expected)
