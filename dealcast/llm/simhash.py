"""Near-duplicate removal with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

If two fingerprints differ in at most r bits, then one of their two 32-bit segments differs in at
most r // 2. Each segment therefore gets a hash table. A fingerprint probes the small Hamming ball
around each of its segments and verifies the full distance to every candidate. Segments of this
length keep buckets down to a few entries, even with tens of billions of documents.

Fingerprints are deduplicated before the search. Oversized buckets are recursively indexed on their
remaining bits, so no probe compares more than `bucket_size` entries and no match is missed.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from dealcast.functions.columns import union_all
from dealcast.llm.documents import (
    DOCUMENT_KEY,
    prepare_for_python_udf,
    materialize_join_side,
    key_columns,
    text_bytes,
    unwrap_rows,
    exclude_documents,
    wrap_rows,
)
from dealcast.operators.components import connected_components
from dealcast.operators.keyed import first_per_key, salted_lookup_join
from dealcast.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024

_SEED = 42
# Small enough that the 16-bit counters cannot overflow.
_SHINGLE_BATCH_SIZE = 65_535
_BUCKET_KEY = ["mask", "bits"]


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text`: the bitwise strict majority of its shingles' XXH64s.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text with too few words forms a single shingle; a null or blank text hashes to 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the document key, `fingerprint`, `component_id` and `is_first` per row.

    Groups are connected components of documents whose fingerprints differ in at most
    `max_distance` bits. `component_id` is the smallest id in the group, or null if all of its ids
    are null. `is_first` marks the rows of the group's first document. All null or blank texts
    belong to the same group.
    """
    fingerprinted = materialize(
        prepare_for_python_udf(docs.select("doc_id", "text")).select(
            "doc_id",
            *key_columns(),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("own_first")
        )
    )
    components = find_hamming_components(distinct.select("fingerprint"), max_distance)
    members = materialize(distinct.join(components, "fingerprint"))
    first_docs = members.groupBy("component").agg(
        F.min("own_first").alias("linked_first")
    )
    with_first_doc = salted_lookup_join(
        members.drop("own_first"), first_docs, ["component"], salt_by=["fingerprint"]
    )
    representatives = distinct.join(with_first_doc, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(linked_first, own_first) AS leader"
    )
    return salted_lookup_join(
        fingerprinted, representatives, ["fingerprint"], salt_by=DOCUMENT_KEY
    ).selectExpr(
        "doc_id",
        *DOCUMENT_KEY,
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.place = place AND leader.digest = digest AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, taken from the group's first document."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(
        groups.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.filter("is_first").select(DOCUMENT_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = wrap_rows(docs, *key_columns()).join(
        materialize_join_side(repeated_keys), DOCUMENT_KEY, "semi"
    )
    return unique_docs.union(
        unwrap_rows(
            first_per_key(repeated_rows, DOCUMENT_KEY, xxhash64(to_json("row")))
        )
    )


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (fingerprint, component) for each fingerprint with a neighbour within `max_distance`.

    The input `fingerprints` must be distinct.
    """
    if bucket_size < 2:
        raise ValueError("bucket_size must be at least 2")
    # `mask` identifies a table by the bits it indexes; their values, `bits`, identify a bucket.
    masks = [0]
    entries = fingerprints.selectExpr("fingerprint", "0L AS mask")
    probes = entries.selectExpr("fingerprint", "mask", "0L AS flipped")
    neighbours_expr = f"filter(members, m -> bit_count(m ^ fingerprint) BETWEEN 1 AND {max_distance}) AS near"
    matches = []
    while True:
        segments = {mask: _split_unmasked_bits(mask) for mask in masks}
        entries = _expand_index_entries(entries, segments)
        probes = _expand_probes(probes, segments, max_distance)
        oversized_buckets = materialize(
            entries.groupBy(_BUCKET_KEY).count().filter(f"count > {bucket_size}")
        )
        small_bucket_entries = entries.join(oversized_buckets, _BUCKET_KEY, "anti")
        # Materializing the tables makes this a regular join, where Spark can split skewed buckets.
        tables = materialize(
            small_bucket_entries.groupBy(_BUCKET_KEY).agg(
                collect_list("fingerprint").alias("members")
            )
        )
        matches.append(
            probes.join(tables.hint("merge"), _BUCKET_KEY).selectExpr(
                "fingerprint", neighbours_expr
            )
        )
        if oversized_buckets.isEmpty():
            break
        entries = materialize(entries.join(oversized_buckets, _BUCKET_KEY, "semi"))
        probes = materialize(probes.join(oversized_buckets, _BUCKET_KEY, "semi"))
        masks = [mask | half for mask, halves in segments.items() for half in halves]
    # Two Python operators in one stage would permanently leave a second worker on every core.
    edges = materialize(
        union_all(matches).mapInArrow(_reduce_to_spanning_edges, "a long, b long")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _split_mask_bits(mask: int) -> list[int]:
    """Split `mask` into single-bit masks. As in Spark, all values are signed 64-bit integers."""
    return [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if mask & bit
    ]


def _split_unmasked_bits(mask: int) -> list[int]:
    unmasked = _split_mask_bits(~mask)
    return [sum(unmasked[: len(unmasked) // 2]), sum(unmasked[len(unmasked) // 2 :])]


def _hamming_ball_masks(segment: int, radius: int) -> list[int]:
    bits = _split_mask_bits(segment)
    return [
        sum(subset)
        for distance in range(radius + 1)
        for subset in combinations(bits, distance)
    ]


def _explode_lookup(lookup: dict[int, list[int]], column: str) -> Column:
    """Map `column` to its list of values in `lookup` and explode to one row per value."""
    cases = (
        f"WHEN {key}L THEN array({', '.join(f'{value}L' for value in values)})"
        for key, values in lookup.items()
    )
    return explode(expr(f"CASE {column} {' '.join(cases)} END"))


def _expand_index_entries(
    entries: DataFrame, segments: dict[int, list[int]]
) -> DataFrame:
    """Index each fingerprint on each of its next two segments."""
    return (
        entries.withColumn("segment", _explode_lookup(segments, "mask"))
        .selectExpr("fingerprint", "mask | segment AS mask")
        .withColumn("bits", expr("fingerprint & mask"))
    )


def _expand_probes(
    probes: DataFrame, segments: dict[int, list[int]], max_distance: int
) -> DataFrame:
    """Expand probes into their next two segments, using up to half of the remaining bit flips."""
    flip_masks = {
        half: _hamming_ball_masks(half, max_distance // 2)
        for halves in segments.values()
        for half in halves
    }
    return (
        probes.withColumn("segment", _explode_lookup(segments, "mask"))
        .withColumn("flip", _explode_lookup(flip_masks, "segment"))
        .filter(f"2 * bit_count(flip) <= {max_distance} - bit_count(flipped)")
        # Matches are symmetric, so probe one way only: the first flip must lower the fingerprint.
        .filter("flipped <> 0 OR (fingerprint ^ flip) <= fingerprint")
        .selectExpr(
            "fingerprint", "mask | segment AS mask", "flipped | flip AS flipped"
        )
        .withColumn("bits", expr("(fingerprint ^ flipped) & mask"))
    )


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of matches to one edge per fingerprint, preserving connectivity."""
    for batch in batches:
        for offset in range(0, len(batch), 2048):
            rows = batch.slice(offset, 2048)
            neighbour_counts = rows["near"].value_lengths().to_numpy()
            endpoints = [
                np.repeat(rows["fingerprint"].to_numpy(), neighbour_counts),
                rows["near"].flatten(),
            ]
            nodes, (a, b) = np.unique(np.stack(endpoints), return_inverse=True)
            roots = np.arange(len(nodes))
            while len(a):
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                roots_differ = roots[a] != roots[b]
                a = roots[a[roots_differ]]
                b = roots[b[roots_differ]]
            yield pa.record_batch({"a": nodes, "b": nodes[roots]})
