"""A Parquet table written in numbered batches, for idempotent appends and upserts."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossledger.storage import FileSystem

# A snapshot directory sorts after the change directories of the last batch it includes.
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class BatchTable:
    """A table with one directory per batch. Batches are visible once committed, and retries add no duplicates.

    With ``keys``, each batch is an upsert that replaces all earlier rows with the same keys, so
    write cost depends only on the changed rows. Every ``compact_every`` batches the table is
    compacted into a snapshot, which bounds the number of versions per key that a read must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        compact_every: int = 32,
    ) -> None:
        self.spark = spark
        self.root = root
        self.keys = tuple(keys)
        self.schema = schema
        self.compact_every = compact_every
        self._files = FileSystem(spark, root)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. The signature is compatible with ``foreachBatch``."""
        self._commit(rows, batch_id, _CHANGES)
        if self.keys and len(self._visible()) > self.compact_every:
            self._commit(self.read(), self.next_batch() - 1, _SNAPSHOT)

    def next_batch(self) -> int:
        """Return the last committed batch id plus one, or 0 for a new table."""
        return max(self._visible(), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the current rows. Before the first commit, return an empty DataFrame, which requires ``schema``."""
        batch_dirs = self._visible()
        if not batch_dirs and self.schema:
            return self.spark.read.schema(self.schema).parquet()
        if not batch_dirs:
            raise FileNotFoundError(f"no batch has been committed under {self.root}")
        df = self.spark.read.parquet(*batch_dirs.values())
        if self.keys and len(batch_dirs) > 1:
            version_rank = F.dense_rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            )
            df = df.withColumn("_age", version_rank).filter(F.col("_age") == 1)
        return df.drop("_batch", "_age")

    def _commit(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        prefix = f"{batch_id:012d}-{kind}"
        previous_attempts = sum(
            name.startswith(prefix) for name in self._files.names(self.root)
        )
        batch_dir = posixpath.join(self.root, f"{prefix}-{previous_attempts:04d}")
        rows.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.parquet(
            batch_dir
        )
        self._files.mark_committed(batch_dir)

    def _visible(self) -> dict[int, str]:
        """Map batch ids to directories: the latest snapshot and the first committed attempt of each later batch."""
        batch_dirs = {}
        for name in reversed(self._files.names(self.root)):
            batch_dir = posixpath.join(self.root, name)
            if self._files.is_committed(batch_dir):
                batch_id, kind, _ = name.split("-")
                batch_dirs[int(batch_id)] = batch_dir
                if kind == _SNAPSHOT:
                    break
        return batch_dirs
