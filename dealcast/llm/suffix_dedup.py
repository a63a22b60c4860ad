"""Exact substring deduplication (Lee et al., ACL 2022) using a blockwise suffix sort.

A suffix array of the whole corpus would be many times its size, but only suffixes that share their
first `length` bytes, their *window*, need to be compared. Suffixes are therefore bucketed so that
equal windows are co-located, and `suffix_sort` builds the array for one block of buckets at a time.

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings. Adjacent windows
   usually share an anchor, so one row represents a whole run of them.
2. A run with a unique anchor would be alone in its bucket and needs no sorting. Every other anchor
   is assigned to the bucket of one of the text segments that contain it. This keeps the runs of a
   duplicated passage together, so its text is shuffled once rather than once per run.
3. Each bucket is sorted to find the first occurrence of every distinct window.
4. All other bucketed windows are duplicates.

To handle skew, frequent anchors are salted in step 2 and get dedicated buckets. Identical passages
are deduplicated before the shuffle, keeping the earliest. A bucket that is still too large for a
task's memory, or far larger than the average task's input, is split by window hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    make_valid_utf8,
    posexplode,
    rand,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from dealcast.llm.arrays import (
    sliding_uint64_words,
    hash_ngrams,
    expand_group_indices,
    find_run_starts,
    sliding_window_argmin,
)
from dealcast.llm.documents import (
    DOCUMENT_KEY,
    compact_key_columns,
    prepare_for_python_udf,
    materialize_join_side,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from dealcast.llm.spans import (
    merge_spans,
    coalesce_spans,
    with_byte_reader,
    replace_spans,
)
from dealcast.llm.suffix_sort import MIN_DEPTH, rank_suffixes
from dealcast.operators.keyed import measured
from dealcast.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_parallelism,
)

register_pickle_by_value(__name__)

MIN_REPEAT_BYTES = 100

# Maximum text size sorted as one bucket. Sorting uses about 100 bytes of memory per input byte.
BUCKET_BYTES = 2 << 20

_BLOCK_BYTES = 128 << 10
_SEGMENT_BYTES = 4096
_MAX_RUN_LENGTH = 16_384
_DOCUMENT_BATCH_SIZE = 1024

# An anchor is frequent if it has at least this many runs in the sample (about 256 in the corpus).
# Very long documents are always sampled. This only affects load balancing, never the results.
_SAMPLE_FREQUENCY_THRESHOLD = 16
_SAMPLE_FRACTION = 1 / 16
_ALWAYS_SAMPLED_BYTES = 128 << 10

_RANGE_SCHEMA = "place long, digest long, start int, end int"


def remove_duplicate_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `removed`, the duplicate byte spans of `text`, and `kept`, the remaining UTF-8 bytes.

    A byte is removed if it lies in a substring of `length` bytes that also starts in an earlier
    document, or earlier in the same one. Substrings never cross document boundaries and are matched
    against the original input. Null text is treated as empty. Rows with the same id and text count
    as one document, not as duplicates of each other. `kept` is binary because a span may end
    mid-character; use `deduplicate_substrings` to get strings.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"Repeats must be at least {MIN_DEPTH} bytes long")
    key_cols = compact_key_columns(docs)
    texts = docs.select(*key_cols, text_bytes().alias("text"))
    segments = materialize(
        _find_candidate_segments(prepare_for_python_udf(texts), length)
    )
    passages = _split_large_buckets(
        _extract_passages(texts, segments, length), length, bucket_bytes
    )
    spans = _find_duplicate_spans(
        segments, _find_first_occurrences(passages, length), length
    )
    with_spans = wrap_rows(docs, *key_cols).join(
        materialize_join_side(spans, "spans"), DOCUMENT_KEY, "left"
    )
    removed = coalesce_spans("spans")
    return unwrap_rows(
        with_spans, removed=removed, kept=replace_spans(text_bytes("row.text"), removed)
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Strip duplicate spans from `text`. A partially removed character becomes U+FFFD."""
    deduplicated = remove_duplicate_spans(
        wrap_rows(docs, col("doc_id"), col("text")), length
    )
    remaining_text = make_valid_utf8(col("kept").cast("string"))
    return unwrap_rows(deduplicated, text=when(isnotnull("text"), remaining_text))


def _find_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Group each text's windows into runs from `start` to `end` that share an `anchor`."""
    anchor_words = max(length // 24, 1)

    def iter_runs(text: bytes) -> Iterator[np.ndarray]:
        for offset in range(0, len(text) - length + 1, _MAX_RUN_LENGTH):
            words = sliding_uint64_words(
                text[offset : offset + _MAX_RUN_LENGTH + length - 1]
            )
            hashes = hash_ngrams(words, anchor_words, stride=8)
            anchor_positions = sliding_window_argmin(
                hashes, length - 8 * anchor_words + 1
            )
            position_changes = find_run_starts(anchor_positions)
            anchors = hashes[anchor_positions[position_changes]].view(np.int64)
            anchor_changes = find_run_starts(anchors)
            boundaries = np.append(
                position_changes[anchor_changes], len(anchor_positions)
            )
            runs = np.array(
                [
                    boundaries[:-1] + offset,
                    boundaries[1:] + offset,
                    anchors[anchor_changes],
                ]
            )
            yield runs
            # A run whose anchor occurs at several positions can match itself, so emit it twice.
            if len(anchor_changes) < len(position_changes):
                yield runs[
                    :,
                    anchor_positions[boundaries[:-1]]
                    != anchor_positions[boundaries[1:] - 1],
                ]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                rows = batch.slice(offset, _DOCUMENT_BATCH_SIZE)
                indexed_texts = enumerate(rows["text"])
                indexed_runs = [
                    (i, runs)
                    for i, text in indexed_texts
                    for runs in iter_runs(text.as_py())
                ]
                if indexed_runs:
                    row_indices, runs = zip(*indexed_runs)
                    keys = rows.select(DOCUMENT_KEY).take(
                        np.repeat(row_indices, [r.shape[1] for r in runs])
                    )
                    start, end, anchor = np.hstack(runs)
                    columns = [
                        *keys.columns,
                        start.astype(np.int32),
                        end.astype(np.int32),
                        anchor,
                    ]
                    yield pa.record_batch(
                        columns, [*DOCUMENT_KEY, "start", "end", "anchor"]
                    )

    return texts.mapInArrow(find_runs, f"{_RANGE_SCHEMA}, anchor long")


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the ranges of potentially duplicated windows, each with its assigned `bucket`."""
    sample = texts.filter(
        (rand(0) < _SAMPLE_FRACTION) | (F.length("text") > _ALWAYS_SAMPLED_BYTES)
    )
    frequent_anchors = (
        _find_anchor_runs(sample, length)
        .groupBy("anchor")
        .agg((count("*") >= _SAMPLE_FREQUENCY_THRESHOLD).alias("frequent"))
        .filter("frequent")
    )
    is_frequent = isnotnull("frequent")
    peer_window = Window.partitionBy("peer_group")
    segment_hash = xxhash64(*DOCUMENT_KEY, floor(col("start") / _SEGMENT_BYTES))
    candidate_runs = (
        _find_anchor_runs(texts, length)
        .join(materialize_join_side(frequent_anchors), "anchor", "left")
        .select(
            *(*DOCUMENT_KEY, "start", "end"),
            when(is_frequent, col("anchor")).alias("frequent"),
            when(is_frequent, segment_hash)
            .otherwise(col("anchor"))
            .alias("peer_group"),
        )
        .withColumns(
            {
                "peers": count("*").over(peer_window),
                "home": F.min(segment_hash).over(peer_window),
            }
        )
        .filter(is_frequent | (col("peers") > 1))
        .select(
            *DOCUMENT_KEY, "start", "end", coalesce("frequent", "home").alias("bucket")
        )
    )
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    has_gap = col("start") > lag("end").over(doc_window)
    bucket_changed = col("bucket") != lag("bucket").over(doc_window)
    return (
        candidate_runs.withColumn("opens", has_gap | bucket_changed)
        .withColumn("stretch_no", count_if("opens").over(doc_window))
        .groupBy(
            *DOCUMENT_KEY, "bucket", "stretch_no", floor(col("start") / _MAX_RUN_LENGTH)
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(*DOCUMENT_KEY, "start", "end", "bucket")
    )


def _extract_passages(texts: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by each segment's windows as deduplicated passages."""
    segments_by_doc = segments.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("bucket", "start", "end")).alias("stretches")
    )

    def add_passages(read) -> Column:
        return transform(
            "stretches",
            lambda s: s.withField("passage", read(s.start, s.end + (length - 1))),
        )

    with_text = texts.join(segments_by_doc.hint("merge"), DOCUMENT_KEY)
    return materialize(
        _deduplicate_passages(
            with_text.select(
                *DOCUMENT_KEY, inline(with_byte_reader(col("text"), add_passages))
            )
        )
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the earliest copy of each passage per bucket; later ones contain no first occurrence."""
    origin = F.min(struct(*DOCUMENT_KEY, "start")).alias("origin")
    return (
        passages.groupBy("bucket", "passage")
        .agg(origin)
        .select("bucket", "passage", "origin.*")
    )


def _split_large_buckets(
    passages: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Explode oversized buckets into individual windows and rebucket them by window hash."""
    bucket_sizes = materialize(
        passages.groupBy("bucket").agg(F.sum(F.length("passage")).alias("size"))
    )
    bytes_per_task = (
        bucket_sizes.agg(F.sum("size")).first()[0] or 0
    ) // get_shuffle_parallelism(passages.sparkSession)
    max_bytes = min(bucket_bytes, max(2 * bytes_per_task, _BLOCK_BYTES))
    oversized_buckets = measured(
        bucket_sizes.filter(col("size") > max_bytes).select("bucket")
    )

    def extract_windows(read) -> Column:
        offsets = sequence(lit(0), F.length("passage") - length)
        return transform(offsets, lambda offset: read(offset, offset + length))

    exploded_windows = (
        passages.join(oversized_buckets, "bucket", "semi")
        .select(
            *DOCUMENT_KEY,
            "start",
            posexplode(with_byte_reader(col("passage"), extract_windows)),
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "start + pos AS start",
            "col AS passage",
            "xxhash64(col) AS bucket",
        )
    )
    return passages.join(oversized_buckets, "bucket", "anti").unionByName(
        _deduplicate_passages(exploded_windows)
    )


def _find_first_occurrences(passages: DataFrame, length: int) -> DataFrame:
    """Sort each bucket's suffixes and return the ranges of windows that are first occurrences."""

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            # Sort into corpus order so that a window's first occurrence has the lowest position.
            block = buckets.sort_by(
                [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
            )
            sizes = pc.binary_length(block["passage"]).to_numpy()
            row_indices, offsets = expand_group_indices(sizes - length + 1)
            suffixes = (np.cumsum(sizes) - sizes)[row_indices] + offsets
            ranks = rank_suffixes(
                b"".join(block["passage"].to_pylist()), suffixes, length
            )
            min_positions = np.full(len(suffixes), np.iinfo(np.int64).max)
            np.minimum.at(min_positions, ranks, suffixes)
            first_indices = (min_positions[ranks] == suffixes).nonzero()[0]
            run_starts = find_run_starts(
                suffixes[first_indices] - np.arange(len(first_indices))
            )
            origins = block.select([*DOCUMENT_KEY, "start"]).take(
                row_indices[first_indices[run_starts]]
            )
            start = (
                origins["start"].to_numpy() + offsets[first_indices[run_starts]]
            ).astype(np.int32)
            end = start + np.diff(run_starts, append=len(first_indices)).astype(
                np.int32
            )
            ranges = (
                origins.select(DOCUMENT_KEY)
                .append_column("start", [start])
                .append_column("end", [end])
            )
            yield from ranges.to_batches()

    repartitioned = passages.repartition(
        get_shuffle_parallelism(passages.sparkSession), "bucket"
    )
    return repartitioned.sortWithinPartitions("bucket").mapInArrow(
        sort_blocks, _RANGE_SCHEMA
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by bucket into small blocks without splitting any bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        sizes = pc.binary_length(rows["passage"]).to_numpy()
        bucket_starts = find_run_starts(rows["bucket"].to_numpy())
        block_starts = bucket_starts[
            find_run_starts((np.cumsum(sizes) - sizes)[bucket_starts] // _BLOCK_BYTES)
        ]
        for start, end in zip(block_starts, block_starts[1:]):
            yield rows[start:end]
        pending = rows[block_starts[-1] :].to_batches() if len(rows) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _find_duplicate_spans(
    segments: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Subtract `first_occurrences` from `segments` with a sweep line; return merged byte spans."""

    def to_sweep_events(ranges: DataFrame, sign: int) -> DataFrame:
        return ranges.selectExpr(
            *DOCUMENT_KEY, f"stack(2, start, {sign}, end, {-sign}) AS (start, change)"
        )

    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    duplicates = (
        to_sweep_events(segments, 1)
        .union(to_sweep_events(first_occurrences, -1))
        .withColumn("depth", F.sum("change").over(doc_window))
        .withColumn("next", lead("start").over(doc_window))
        .filter("depth > 0 AND next > start")
    )
    return merge_spans(duplicates.withColumn("end", col("next") + (length - 1)))
