"""Parquet storage for a tokenized corpus, laid out for selective reads during training.

`<path>/tokens` has one row per document, sorted by `doc_id` within and across files. Its columns
are `part` (the file number), `doc_id`, `offset` (the position of the document's first token in
that file), `n_tokens` and `ids`. `<path>/parts` is written last and has one row per file, with the
file's global token offset in `start`. The small columns are sorted, so readers can use row group
statistics and page indexes to skip straight to the requested documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from dealcast.errors import MissingInputError
from dealcast.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    limit_arrow_batches,
    text_bytes,
)
from dealcast.llm.tokenizing import TextEncoder, to_list_array
from dealcast.operators.keyed import broadcast_if_small
from dealcast.runtime import register_pickle_by_value
from dealcast.sources.storage import Storage

register_pickle_by_value(__name__)

_TOKEN_SCHEMA = "part int, doc_id long, offset long, n_tokens long, ids array<int>"
_PART_BYTES = 48


@dataclass(frozen=True)
class FileLayout:
    """Parquet storage settings for token ids. The sorted columns are always delta-encoded.

    Dictionary encoding packs ids into as few bits as a row group's vocabulary needs. Delta encoding
    suits ids that change in small steps. A page is the smallest unit that a reader can fetch.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 1 << 20
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}: use 'dictionary' or 'delta'"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check often to stay within the size limits.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """Reads and writes the tokenized corpus under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        if not Storage(spark).glob(f"{path}/parts", "part-*"):
            raise MissingInputError(f"There are no finished token files at {path}")
        self._tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")
        self.parts = spark.read.parquet(f"{path}/parts")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TextEncoder,
        path: str,
        layout: FileLayout = FileLayout(),
    ) -> "TokenFiles":
        """Tokenize `docs` and write the result to `path`. Fails if token files already exist there.

        A null or empty text is stored as just the end token. Duplicate rows are preserved.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            tokens_written = 0
            for rows, ids, lengths in encoder.encode(batches):
                yield pa.record_batch(
                    {
                        "part": np.full(len(rows), part, np.int32),
                        "doc_id": rows["doc_id"],
                        "offset": tokens_written + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "ids": to_list_array(ids, lengths),
                    }
                )
                tokens_written += len(ids)

        spark = docs.sparkSession
        limit_arrow_batches(spark)
        # Sort before tokenizing, because texts are smaller than their token ids.
        sorted_docs = (
            docs.select(
                col("doc_id").cast("long"), *key_columns(), text_bytes().alias("text")
            )
            .orderBy(DOCUMENT_KEY)
            .drop(*DOCUMENT_KEY)
        )
        tokens = sorted_docs.mapInArrow(encode_partition, _TOKEN_SCHEMA)
        tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

        stored_tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")
        parts = stored_tokens.groupBy("part").agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        parts.withColumn("start", start).write.parquet(f"{path}/parts")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` per document.

        Filters on `doc_id` are pushed down to the page indexes, and `ids` is only read if used.
        """
        return self._located(self._tokens)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the `documents` rows that overlap the token range [start, end), clipped to it."""
        overlapping_parts = self.parts.filter(
            f"start < {end} AND start + n_tokens > {start}"
        )
        part_start = struct("part", "start")
        first, last = overlapping_parts.agg(
            F.min(part_start), F.max(part_start)
        ).first()
        if first is None or start >= end:
            return self.documents().limit(0)
        part, offset = col("part"), col("offset")
        leading_docs = self._tokens.filter(
            (part == first.part) & (offset <= start - first.start)
        )
        first_offset = leading_docs.agg(F.max("offset")).first()[0] or 0
        overlapping_docs = self._tokens.filter(
            ((part > first.part) | (part == first.part) & (offset >= first_offset))
            & ((part < last.part) | (part == last.part) & (offset < end - last.start))
        )
        clipped_start = greatest("start", lit(start))
        n_tokens = least(col("start") + col("n_tokens"), lit(end)) - clipped_start
        ids = F.slice(
            "ids", (clipped_start - col("start") + 1).cast("int"), n_tokens.cast("int")
        )
        return self._located(overlapping_docs).select(
            "doc_id",
            clipped_start.alias("start"),
            n_tokens.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _located(self, tokens: DataFrame) -> DataFrame:
        part_starts = self.parts.select("part", "start")
        joined = tokens.join(
            broadcast_if_small(part_starts, _PART_BYTES * part_starts.count()), "part"
        )
        return joined.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")
