"""Versioned output tables with atomic commits.

Each write goes to a new version directory of plain Parquet (or CSV) files and becomes visible once
its commit marker is written. An interrupted job leaves the previous version current. Nothing is
ever deleted: `StoredTable.superseded` lists the directories a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, struct, to_json
from pyspark.sql.types import StructType

from dealcast.errors import MissingInputError
from dealcast.functions.columns import quoted, union_all
from dealcast.operators.keyed import broadcast_if_small, first_per_key
from dealcast.sources.storage import Storage

VERSION_GLOB = "v?????????-????????"
COMMIT_MARKER = "_COMMITTED"
TOMBSTONE_COLUMN = "_deleted"
MAX_PATCHES = 16


@dataclass(frozen=True)
class TableVersion:
    """A committed write: a full snapshot, or a patch of changed rows if `patch_key` is set."""

    number: int
    folder: str
    schema: StructType
    patch_key: list[str]
    origin: str | None


class StoredTable:
    """A versioned table stored under `path`. Supports merge-on-read upserts when given a `key`."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._storage = Storage(spark)

    def versions(self) -> list[TableVersion]:
        """Return the active versions, newest first: any patches, then the latest full snapshot."""
        active_versions = []
        for version_dir in self._storage.last_first(self.path, VERSION_GLOB):
            if not self._storage.exists(f"{version_dir}/{COMMIT_MARKER}"):
                continue
            metadata = json.loads(
                self._storage.read_text(f"{version_dir}/{COMMIT_MARKER}")
            )
            metadata["schema"] = StructType.fromJson(metadata["schema"])
            active_versions.append(TableVersion(folder=version_dir, **metadata))
            if not active_versions[-1].patch_key:
                break
        return active_versions

    def latest(self) -> TableVersion | None:
        return next(iter(self.versions()), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def built_from(self, origin: str) -> bool:
        """Return whether the latest commit was built from `origin`, so a rerun can be skipped."""
        latest = self.latest()
        return latest is not None and latest.origin == origin

    def superseded(self) -> list[str]:
        """List replaced and uncommitted version directories that precede the active versions."""
        active_versions = self.versions()
        version_dirs = self._storage.glob(self.path, VERSION_GLOB)
        return [
            path
            for path in version_dirs
            if active_versions and path < active_versions[-1].folder
        ]

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        active_versions = self.versions()
        if not active_versions:
            raise MissingInputError(f"No finished table at {self.path}")
        *patch_dfs, base_df = (
            self.spark.read.schema(v.schema).parquet(v.folder) for v in active_versions
        )
        if base_df.columns != active_versions[-1].schema.names:
            # Restore the column order, since Spark reads partition columns last.
            base_df = base_df.select(*map(quoted, active_versions[-1].schema.names))
        if not patch_dfs:
            return base_df
        key = active_versions[0].patch_key
        changes_df = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(patch_dfs)
        )
        upserted_df = first_per_key(changes_df, key, "_age").filter(
            f"NOT {TOMBSTONE_COLUMN}"
        )
        unchanged_df = base_df.join(
            changes_df,
            [base_df[name].eqNullSafe(changes_df[name]) for name in key],
            "anti",
        )
        return unchanged_df.union(upserted_df.select(base_df.columns))

    def rows_with_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows whose key is in `lookup_df`, broadcasting small key sets to avoid a shuffle."""
        keys_df = lookup_df.select(self.key)
        size_bytes = (
            keys_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        return self.read().join(
            broadcast_if_small(keys_df, size_bytes), self.key, "semi"
        )

    def replace(
        self, df: DataFrame, origin: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored result."""
        self.commit(df.schema, df.write.partitionBy(list(partition_by)).parquet, origin)
        return self.read()

    def upsert(self, df: DataFrame, origin: str | None = None) -> None:
        """Upsert `df` by key, deleting rows whose `_deleted` column is true.

        Only the given rows are written. Once `MAX_PATCHES` patches accumulate, they are compacted
        into a full snapshot to keep reads cheap.
        """
        if not self.key:
            raise ValueError(f"{self.path} was opened without a key")
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        num_versions = len(self.versions())
        if num_versions == 0:
            self.replace(
                df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN), origin
            )
            return
        self.commit(df.schema, df.write.parquet, origin, patch_key=self.key)
        if num_versions >= MAX_PATCHES:
            self.replace(self.read(), origin)

    def commit(
        self,
        schema: StructType,
        write_fn: Callable[[str], None],
        origin: str | None = None,
        patch_key: Sequence[str] = (),
    ) -> str:
        """Write a new version directory with `write_fn`, mark it committed and return its path."""
        latest = self.latest()
        version_number = latest.number + 1 if latest else 1
        version_dir = f"{self.path}/v{version_number:09d}-{uuid.uuid4().hex[:8]}"
        write_fn(version_dir)
        metadata = {
            "number": version_number,
            "schema": schema.jsonValue(),
            "patch_key": list(patch_key),
            "origin": origin,
        }
        self._storage.write_text(f"{version_dir}/{COMMIT_MARKER}", json.dumps(metadata))
        return version_dir
