"""Packing documents into training sequences by vector best-fit decreasing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its chunks. Longest first, each chunk goes to the sequence that has room in all
three and is left with the smallest weighted residual norm (Panigrahy et al., 2011).

Chunks are hash-partitioned into blocks of bounded size, each packed in a task. Every block then has
the corpus's length distribution, so the total padding is barely more than with a global packing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, pmod, sort_array, struct, xxhash64
from pyspark.sql.types import StructType

from dealcast.llm.arrays import expand_group_indices
from dealcast.llm.documents import prepare_for_python_udf, key_columns, text_bytes
from dealcast.llm.tokenizing import TextEncoder, checksums, to_list_array
from dealcast.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CHUNKS_PER_BLOCK = 24_000

_MAX_TASKS = 65_536
_CHUNK_SCHEMA = "doc_id long, digest long, piece int, start long, length long, ids array<int>, ids_crc32 long"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. `attention` defaults to the cost of one full-length chunk.

    `weights` applies to the unused fractions of tokens, documents and attention when choosing a
    sequence. Padding is the main cost, so by default the last two only break near-ties.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0005, 0.0005)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("A sequence must have room for at least one token")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def chunk_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize every row of `docs`, splitting only the documents too long for one sequence.

    All chunks of a document except the first have the maximum length. Each has its index `piece`,
    its `start` in the document, its `length`, its `ids` and their checksum. A null or empty text
    yields one chunk holding only the end token. Duplicate rows are each chunked, and `digest`
    distinguishes texts that share an id.
    """
    chunk_size = capacity.longest_piece

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, token_ids, lengths in encoder.encode(batches):
            row_idx, chunk_idx = expand_group_indices((lengths - 1) // chunk_size + 1)
            end = ((lengths - 1) % chunk_size + 1)[row_idx] + chunk_idx * chunk_size
            start = np.maximum(end - chunk_size, 0)
            chunk_tokens = to_list_array(token_ids, end - start)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "digest": rows["digest"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": chunk_tokens,
                    "ids_crc32": checksums(chunk_tokens),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), *key_columns(), text_bytes().alias("text")
    )
    return prepare_for_python_udf(texts).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_sequences(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    block_pieces: int = CHUNKS_PER_BLOCK,
) -> DataFrame:
    """Add `sequence_id` and the gapless `offset` in that sequence to the rows of `chunk_documents`.

    Only `doc_id`, `digest`, `piece` and `length` are required; other columns are passed through.
    Packing is deterministic, and ties go to the sequence that was opened first.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    # Target 95% of a block, so that a slightly oversized partition does not end with a tiny block.
    num_tasks = min(
        max(math.ceil(materialized.count() / (0.95 * block_pieces)), 1), _MAX_TASKS
    )
    chunk_hash = xxhash64("doc_id", "digest", "piece")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 40
        for block in _iter_blocks(batches, block_pieces):
            sequence_ids, offsets = pack_best_fit(block["length"].to_numpy(), capacity)
            packed = block.append_column("sequence_id", [base_id + sequence_ids])
            yield from packed.append_column("offset", [offsets]).to_batches()
            base_id += int(sequence_ids.max()) + 1

    schema = (
        StructType(list(materialized.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    partitioned = materialized.repartitionById(
        num_tasks, pmod(chunk_hash, num_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions(chunk_hash).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's unpadded `ids`, with the `doc_ids` and `offsets` of its chunks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and the offset of each chunk in one block."""
    if lengths.max() > capacity.longest_piece:
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits into no sequence of {capacity}"
        )
    limits = np.array(capacity.limits)
    scale = np.array(capacity.weights) / limits
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    # A chunk reduces the weighted L1 norm of any sequence by the same amount, so the sequence with
    # the smallest norm before placement also has the smallest afterwards.
    norms = np.zeros(len(lengths))
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_open = 0
    for chunk_idx in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[chunk_idx])
        feasible = (residual[0, :num_open] >= length).nonzero()[0]
        feasible = feasible[
            (residual[1][feasible] >= 1) & (residual[2][feasible] >= length**2)
        ]
        best = int(feasible[norms[feasible].argmin()]) if len(feasible) else num_open
        num_open = max(num_open, best + 1)
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            best,
            capacity.tokens - residual[0, best],
        )
        residual[:, best] -= length, 1, length**2
        norms[best] = scale @ residual[:, best]
    return sequence_ids, offsets


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= block_size:
            yield rows[:block_size]
            rows = rows[block_size:]
        buffered = rows.to_batches() if len(rows) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
