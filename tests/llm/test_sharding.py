import math
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from dealcast.llm import queries
from dealcast.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    rendezvous_shard,
    write_shards,
)
from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_rows

WEIGHTS = {0: 1.0, 3: 3.0, 7: 0.5}


def reference_shard(key, weights):
    def score_shard(shard):
        seed = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)
        hash_value = (xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12) + 0.5
        return weights[shard] / -math.log(hash_value / 2**52)

    return max(weights, key=score_shard)


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = dict(
        spark.range(45_000).groupBy(rendezvous_shard("id", WEIGHTS)).count().collect()
    )
    assert shard_sizes == pytest.approx({0: 10_000, 3: 30_000, 7: 5000}, rel=0.05)


def test_resharding_only_moves_rows_for_added_or_removed_shard(spark):
    keys_df = spark.range(17_000).selectExpr("id AS doc_id", "0 AS key")
    moved_rows = find_reassigned_rows(keys_df, 16, 17).collect()
    assert {row.to_shard for row in moved_rows} == {16} and len(
        moved_rows
    ) == pytest.approx(1000, rel=0.15)
    source_shards_df = (
        find_reassigned_rows(keys_df, WEIGHTS, {0: 1.0, 7: 0.5})
        .select("from_shard")
        .distinct()
    )
    assert_rows(source_shards_df, [(3,)])


def test_slots_are_contiguous_with_edge_cases_and_hot_key(spark, as_on_large_data):
    rows = [
        *make_edge_case_rows(),
        *((n, "text") for n in range(200)),
        *((5, str(n)) for n in range(100)),
    ]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, WEIGHTS, tie_breakers=["text"])
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    expected = [
        (doc_id, text, reference_shard(doc_id, WEIGHTS), "mine")
        for doc_id, text in rows
    ]
    assert_rows(sharded_df.select("doc_id", "text", "shard", "band"), expected)
    assert_contiguous_positions(sharded_df.collect())
    assert_rows(
        assign_shards(docs_df.coalesce(1), WEIGHTS, tie_breakers=["text"]),
        sharded_df.collect(),
    )


def test_written_shards_are_in_slot_order(spark, tmp_path, as_on_large_data):
    write_shards(assign_shards(spark.range(500), 3, "id"), str(tmp_path / "shards"))
    shard_sizes = Counter(
        reference_shard(key, dict.fromkeys(range(3), 1)) for key in range(500)
    )
    for shard, size in shard_sizes.items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_handles_empty_input_and_rejects_invalid_shards(spark):
    assert_rows(assign_shards(documents(spark, []), 4), [])
    for shards in (0, {1: 0.0}, {1: math.nan}):
        with pytest.raises(ValueError, match="shard"):
            rendezvous_shard("doc_id", shards)


def test_query_assigns_shard_to_every_document(spark, tiny_data):
    def get_expected_shard(doc_id, num_shards):
        return reference_shard(doc_id, dict.fromkeys(range(num_shards), 1))

    expected = [
        (
            n,
            len(text.encode()) + 1,
            crc32(text.encode()),
            "key",
            get_expected_shard(n, 16),
            get_expected_shard(n, 17),
        )
        for n, text in read_rows(tiny_data, "documents", "doc_id", "text")
    ]
    result_df = queries.rendezvous_sharding(spark, tiny_data)
    assert_rows(result_df.drop("slot"), expected)
    assert_contiguous_positions(result_df.collect())
