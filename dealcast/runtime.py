"""Spark runtime helpers for shared storage, materializing intermediate results and parallelism."""

import pickle
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a local session may name none; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="dealcast-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under this application's directory on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, on_all_cores: bool = False) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the planner
    accurate size statistics. Set `on_all_cores` to repartition a potentially small result that
    feeds expensive work; see `repartition_for_parallelism`. A result that already has at least
    one file per core is not rewritten.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "step")
    df.write.parquet(scratch_dir)
    stored_df = spark.read.schema(df.schema).parquet(scratch_dir)
    needs_repartition = (
        on_all_cores
        and len(stored_df.inputFiles()) < spark.sparkContext.defaultParallelism
    )
    if (
        needs_repartition
        and (repartitioned_df := repartition_for_parallelism(stored_df))
        is not stored_df
    ):
        return materialize(repartitioned_df)
    return stored_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` until the context exits. No files remain, and lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize_preserving_partitions(df: DataFrame) -> DataFrame:
    """Materialize `df` as a checkpoint, preserving its partitions and the row order within them."""
    get_checkpoint_dir(df.sparkSession)
    # Cache first: a checkpoint runs its plan twice, once to count the rows and once to write them.
    with cached(df):
        return df.checkpoint()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a skewed key across."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core ahead of CPU-heavy work.

    A small scan has at most one split per core, and some splits may contain no row group.
    A large scan already has more splits than cores and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a local relation of known size from a small, possibly empty, collection of rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PreserializedFunction:
    """Wrapper that pickles a function once, to avoid reserializing it across many short jobs."""

    def __init__(self, function: Callable):
        self._function = function
        self._packed = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self):
        return pickle.loads, (self._packed,)
