"""File-based streaming reads with exactly-once writes.

No job uses a watermark, because deals and appointments arrive years late and must not be dropped.
Each job stores its checkpoint in its output directory, so a rerun resumes where it left off.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from dealcast.errors import MissingInputError
from dealcast.runtime import cached
from dealcast.schema import FILES_SCHEMA
from dealcast.sources.folders import (
    LISTING,
    as_file_rows,
    is_file_table,
    overlooked_files,
)
from dealcast.sources.storage import Storage, escape_glob
from dealcast.sources.store import StoredTable

_MAINTENANCE_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing directory.

    By default a job processes the available files and stops, which suits scheduled runs. With a
    trigger `interval` such as '5 minutes' it keeps running instead. `files_per_batch` splits a
    large backlog into micro-batches.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def _reader(self, schema: str) -> DataStreamReader:
        if not Storage(self.spark).exists(self.path):
            raise MissingInputError(f"There is nothing to follow at {self.path}")
        # The default maxFileAge would skip files much older than the newest one seen.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def rows(self, schema: str) -> DataFrame:
        """Stream rows from incoming Parquet files."""
        source_path = escape_glob(self.path)
        if Storage(self.spark).is_file(self.path):
            # The file source requires a directory or glob, so express a single file as a glob.
            parent_dir, separator, file_name = source_path.rpartition("/")
            source_path = f"{parent_dir}{separator}{{{file_name}}}"
        return self._reader(schema).parquet(source_path)

    def files(self, output: str) -> DataFrame:
        """Stream incoming files from a landing directory or a Parquet table of files.

        Files that Spark's file source skips are included once `queue_overlooked` has queued them.
        """
        if is_file_table(self.path):
            return self.rows(FILES_SCHEMA)
        reader = self._reader(f"{LISTING}, content binary").format("binaryFile")
        self.queue_overlooked(output)
        backfill_df = replace(self, path=_backfill_queue_path(output)).rows(
            FILES_SCHEMA
        )
        return as_file_rows(reader.load(escape_glob(self.path)), self.path).union(
            backfill_df
        )

    def queue_overlooked(self, output: str) -> None:
        """Append new hidden and empty source files to the backfill queue that `files` streams."""
        if is_file_table(self.path):
            return
        queue_path = _backfill_queue_path(output)
        queue_exists = Storage(self.spark).exists(queue_path)
        queued_df = (
            self.spark.read.schema(FILES_SCHEMA).parquet(queue_path)
            if queue_exists
            else None
        )
        new_files_df = overlooked_files(self.spark, self.path, queued_df)
        if not queue_exists or not new_files_df.isEmpty():
            new_files_df.write.mode("append").parquet(queue_path)

    def run(
        self,
        writer: DataStreamWriter,
        output: str,
        maintenance_fn: Callable[[], None] | None = None,
    ) -> None:
        """Run a streaming query, checkpointed under `output`, until it catches up or is stopped.

        `maintenance_fn` is called once a minute while the query is running.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/_progress"
        )
        try:
            while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
                if maintenance_fn:
                    maintenance_fn()
        finally:
            query.stop()

    def append(
        self,
        stream_df: DataFrame,
        output: str,
        partition_by: Sequence[str] = (),
        maintenance_fn: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Append `stream_df` to the Parquet table at `output` and return that table."""
        writer = stream_df.writeStream.format("parquet").option("path", output)
        self.run(writer.partitionBy(list(partition_by)), output, maintenance_fn)
        return self.spark.read.schema(stream_df.schema).parquet(output)

    def fold(
        self,
        stream_df: DataFrame,
        table: StoredTable,
        batch_fn: Callable[[DataFrame, str], None],
    ) -> None:
        """Call `batch_fn(batch_df, origin)` once per micro-batch.

        `batch_fn` must write to `table` exactly once, passing `origin`. This makes restarts
        idempotent: the replayed last batch is skipped if the table has already committed it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            origin = f"batch {batch_id}"
            if not table.built_from(origin):
                batch_fn(batch_df, origin)

        self.run(stream_df.writeStream.foreachBatch(process_batch), table.path)
        if not table.exists():
            batch_fn(
                self.spark.createDataFrame([], stream_df.schema).limit(0),
                "no batch yet",
            )

    def accumulate(
        self,
        stream_df: DataFrame,
        table: StoredTable,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Incrementally aggregate a stream into `table` and return it. Keys must be non-null.

        `aggregate_fn` reduces a micro-batch to one row per key, and `merge_fn` combines those
        partial aggregates by key. The table holds all state, and each micro-batch shuffles and
        writes only the affected keys.
        """

        def upsert_batch(batch_df: DataFrame, origin: str) -> None:
            with cached(aggregate_fn(batch_df)) as incoming_df:
                if table.exists():
                    existing_df = table.rows_with_keys(incoming_df)
                    table.upsert(merge_fn(existing_df.unionByName(incoming_df)), origin)
                else:
                    table.upsert(incoming_df, origin)

        self.fold(stream_df, table, upsert_batch)
        return table.read()


def _backfill_queue_path(output: str) -> str:
    return f"{output}/_overlooked/files"
