"""Detect benchmark contamination in a corpus using winnowing (Schleimer et al., SIGMOD 2003).

Winnowing selects the word k-gram with the minimum hash in each sliding window as its fingerprint.
Identical windows select the same k-gram, so joining on fingerprints finds every window that a
document shares with a benchmark item. Each candidate match is then extended in both directions by
comparing the actual words, which also eliminates hash collisions.

The corpus is scanned once and its full text is never shuffled: each task uses a bounded-size Bloom
filter to emit only the fingerprints that may occur in the benchmark.
"""

from collections.abc import Callable, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from dealcast.llm.arrays import hash_ngrams, find_run_starts, sliding_window_argmin
from dealcast.llm.documents import (
    DOCUMENT_KEY,
    prepare_for_python_udf,
    key_columns,
    text_bytes,
    exclude_documents,
)
from dealcast.llm.spans import merge_spans, coalesce_spans, total_span_length
from dealcast.operators.keyed import salted_lookup_join
from dealcast.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# 32 MB. Saturating the Bloom filter only sends more false positives into the join.
MAX_FILTER_CELLS = 2**22

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# `before` and `after` hold the context words that can share a window with the k-gram, nearest first.
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "window": pa.int32(),
        "position": pa.int32(),
        "gram": pa.list_(pa.binary()),
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
    }
)
_WINNOW_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "marks": pa.list_(_FINGERPRINT_TYPE)}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Report the overlap between each row of `docs` and the (item_id, text) rows of `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    in a document is contaminated if it is part of a sequence matching `window` consecutive words of
    an item, or an entire item shorter than `window`. The result contains `doc_id`, the document
    key, `n_words`, the contaminated word count `n_hit`, the contaminated `spans` as word offsets,
    and the matched `item_ids` as sorted strings.

    Null or empty text has no words in either input. Benchmark rows with the same ID count as one
    item. Matches against an item with a null ID are counted, but omitted from `item_ids`.
    """
    benchmark_fingerprints = materialize(
        _fingerprint_benchmark(benchmark, window, gram)
    )
    winnowed_docs = materialize(_winnow_documents(docs, benchmark_fingerprints, gram))
    # Items often share boilerplate. Deduplicate contexts so a document joins to each only once.
    contexts = benchmark_fingerprints.groupBy(
        "fingerprint", "window", "gram", "before", "after"
    ).agg(collect_set("item_id").alias("item_ids"))
    candidates = salted_lookup_join(
        winnowed_docs.select(*DOCUMENT_KEY, inline("marks")),
        contexts.withColumnsRenamed(
            {name: f"item_{name}" for name in ("gram", "before", "after")}
        ),
        ["fingerprint", "window"],
        salt_by=DOCUMENT_KEY,
        how="inner",
    )
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + size("gram") + _common_prefix_length("after", "item_after")
    matches = materialize(
        candidates.where("gram = item_gram")
        .select(
            *DOCUMENT_KEY, "window", "item_ids", start.alias("start"), end.alias("end")
        )
        .where(col("end") - col("start") >= col("window"))
    )
    matched_items = (
        matches.select(*DOCUMENT_KEY, explode("item_ids").alias("item_id"))
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contamination = merge_spans(
        matches.select(*DOCUMENT_KEY, "start", "end").distinct()
    ).join(matched_items, DOCUMENT_KEY, "left")
    return winnowed_docs.join(contamination, DOCUMENT_KEY, "left").select(
        "doc_id",
        *DOCUMENT_KEY,
        "n_words",
        total_span_length(coalesce_spans("spans")).alias("n_hit"),
        coalesce_spans("spans").alias("spans"),
        coalesce_spans("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no contaminated words."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window, gram).where("n_hit > 0")
    )


def _common_prefix_length(words: str, other_words: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    is_equal = zip_with(
        words, other_words, lambda left, right: coalesce(left == right, lit(False))
    )
    return array_position(array_append(is_equal, False), False) - 1


def _winnow(
    words: list[bytes],
    window_sizes: Sequence[int],
    gram: int,
    fingerprint_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[tuple]:
    """Return fingerprint records for each window size, applying `fingerprint_filter` if given."""
    records = []
    word_hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    for window in window_sizes:
        if not 0 < window <= len(words):
            continue
        ngram_size = min(gram, window)
        context_size = window - ngram_size
        ngram_hashes = hash_ngrams(word_hashes, ngram_size)
        min_positions = sliding_window_argmin(ngram_hashes, context_size + 1)
        positions = min_positions[find_run_starts(min_positions)]
        fingerprints = ngram_hashes.view(np.int64)
        if fingerprint_filter:
            positions = positions[fingerprint_filter(fingerprints[positions])]
        for pos, fingerprint in zip(
            positions.tolist(), fingerprints[positions].tolist()
        ):
            before = words[max(pos - context_size, 0) : pos]
            after = words[pos + ngram_size : pos + window]
            records.append(
                (
                    fingerprint,
                    window,
                    pos,
                    words[pos : pos + ngram_size],
                    before[::-1],
                    after,
                )
            )
    return records


def _words(text: pa.BinaryScalar) -> list[bytes]:
    return text.as_py().translate(_NORMALIZATION_TABLE).split()


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    @arrow_udf(from_arrow_type(pa.list_(_FINGERPRINT_TYPE)))
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        rows = [
            _winnow(words, [min(window, len(words))], gram)
            for words in map(_words, texts)
        ]
        return pa.array(rows, pa.list_(_FINGERPRINT_TYPE))

    return benchmark.select(
        col("item_id").cast("string"), inline(fingerprint_texts(text_bytes()))
    )


def _winnow_documents(
    docs: DataFrame, benchmark_fingerprints: DataFrame, gram: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the benchmark Bloom filter."""
    num_fingerprints, window_sizes = benchmark_fingerprints.agg(
        count("*"), collect_set("window")
    ).first()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_fingerprints, num_fingerprints)
    )

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        cells = bloom_broadcast.value[(fingerprints >> 12) % len(bloom_broadcast.value)]
        return (cells >> (fingerprints & 63)) & (
            cells >> (fingerprints >> 6 & 63)
        ) & 1 == 1

    @arrow_udf(from_arrow_type(_WINNOW_RESULT_TYPE))
    def winnow_texts(texts: pa.Array) -> pa.Array:
        rows = [
            (len(words), _winnow(words, window_sizes, gram, might_contain))
            for words in map(_words, texts)
        ]
        return pa.array(rows, _WINNOW_RESULT_TYPE)

    winnowed_docs = prepare_for_python_udf(docs.select("doc_id", "text")).select(
        "doc_id", *key_columns(), winnow_texts(text_bytes()).alias("winnowed")
    )
    return winnowed_docs.select("doc_id", *DOCUMENT_KEY, "winnowed.*")


def _build_bloom_filter(
    benchmark_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a blocked Bloom filter that sets two bits in one 64-bit cell per fingerprint."""
    cells = np.zeros(min(4 * num_fingerprints + 1, MAX_FILTER_CELLS), np.int64)
    bitmask_expr = "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int((fingerprint >> 6) & 63))"
    cell_masks = benchmark_fingerprints.groupBy(
        expr(f"pmod(fingerprint >> 12, {len(cells)})")
    ).agg(bit_or(expr(bitmask_expr)))
    indices, values = (column.to_numpy() for column in cell_masks.toArrow().columns)
    cells[indices] = values
    return cells
