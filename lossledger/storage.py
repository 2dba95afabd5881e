"""Storage helpers for the cluster's shared file system: scratch directories, staged results and job outputs."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_COMMIT_MARKER = "_COMMITTED"


class FileSystem:
    """Minimal Hadoop FileSystem wrapper used by the sinks. Supports any scheme Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_mounted(self) -> bool:
        """Return whether this is a local or mounted file system, as opposed to a store like HDFS or S3."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def earliest_change(self, directory: str) -> int:
        """Return the earliest modification time in a directory, in milliseconds on the file system's clock."""
        return min(
            status.getModificationTime()
            for status in self._fs.listStatus(self._path(directory))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def mark_committed(self, directory: str) -> None:
        """Write a commit marker to flag a directory as complete. Creating a single file is atomic on every store."""
        self.touch(posixpath.join(directory, _COMMIT_MARKER))

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI that Spark reports for a path."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def is_committed(self, directory: str) -> bool:
        return self.exists(posixpath.join(directory, _COMMIT_MARKER))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target path must not exist."""
        self.make_folder(posixpath.dirname(target))
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")


class Scratch(FileSystem):
    """A uniquely named temporary directory, created in ``under`` or, by default, the checkpoint directory.

    It is deleted on leaving the ``with`` block, or otherwise when the application exits.
    """

    def __init__(
        self, spark: SparkSession, label: str, under: str | None = None
    ) -> None:
        root = under or checkpoint_root(spark)
        super().__init__(spark, root)
        self._folder = self._fs.makeQualified(
            self._path(root, unique_name(f"lossledger-{label}"))
        )
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)
        self.root: str = self._folder.toString()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately. DataFrames staged in it can no longer be read."""
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)

    def stage(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame to this directory as Parquet and read it back."""
        path = table_path(self.root, name)
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def stage_counting(
        self, frame: DataFrame, name: str, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like :meth:`stage`, but also return the row count for each condition, observed during the write."""
        observation = Observation()
        counts = (
            F.count_if(condition).alias(label)
            for label, condition in conditions.items()
        )
        return self.stage(frame.observe(observation, *counts), name), observation.get


class RollingCheckpoint:
    """Stages successive results, deleting each only after the next one, which may depend on it, is written."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._current: Scratch | None = None

    def stage(self, frame: DataFrame) -> DataFrame:
        scratch = Scratch(frame.sparkSession, self._label)
        staged_df = scratch.stage(frame, self._label)
        self.close()
        self._current = scratch
        return staged_df

    def close(self) -> None:
        """Delete the most recently staged result."""
        if self._current:
            self._current.remove()


def unique_name(label: str) -> str:
    """Return a file name that is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"


def table_path(root: str, table: str) -> str:
    """Return a table's path under ``root``. It may be a single Parquet file or a directory of them."""
    return posixpath.join(root, f"{table}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results. It must be configured unless the session is local."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="lossledger-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def stage(frame: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and read it back.

    This truncates the lineage, so losing an executor only costs a re-read. Downstream steps also
    get column pruning and accurate size statistics for join planning.
    """
    return Scratch(frame.sparkSession, label).stage(frame, label)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def replace_directory(fs: FileSystem, source: str, target: str) -> None:
    """Move a fully written directory to ``target``, backing up any existing one in a sibling ``_replaced`` directory."""
    if fs.exists(target):
        parent, name = posixpath.split(target)
        fs.move(target, posixpath.join(parent, "_replaced", unique_name(name)))
    fs.move(source, target)


class Output:
    """A job's output directory. Defaults to a scratch directory if no root is given.

    A rerun replaces each result only after the new one is fully written, so a failed run leaves
    the last successful result in place.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or Scratch(spark, "output").root

    def folder(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with a staging path, publish its output under ``name`` and return the final path."""
        staging_path = posixpath.join(self.root, "_writing", unique_name(name))
        target = posixpath.join(self.root, name)
        write(staging_path)
        replace_directory(FileSystem(self.spark, self.root), staging_path, target)
        return target

    def table(self, name: str, frame: DataFrame) -> DataFrame:
        """Publish a DataFrame as a Parquet table and read it back."""
        path = self.folder(table_path("", name), frame.write.parquet)
        return self.spark.read.schema(frame.schema).parquet(path)

    @contextmanager
    def table_of_some(
        self, name: str, frame: DataFrame, condition: Column
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Publish the rows matching ``condition``, computing and writing ``frame`` only once.

        Yields the published table and the non-matching rows. The latter are only readable inside the ``with`` block.
        """
        with Scratch(
            self.spark, name, under=posixpath.join(self.root, "_writing")
        ) as scratch:
            staging_path = table_path(scratch.root, name)
            target = table_path(self.root, name)
            frame.withColumn("wanted", condition).write.partitionBy("wanted").parquet(
                staging_path
            )
            matched_dir, unmatched_dir = (
                posixpath.join(staging_path, f"wanted={value}")
                for value in ("true", "false")
            )
            for path in (matched_dir, unmatched_dir):
                if not scratch.exists(path):
                    frame.limit(0).write.parquet(path)
            replace_directory(scratch, matched_dir, target)
            yield tuple(
                self.spark.read.schema(frame.schema).parquet(path)
                for path in (target, unmatched_dir)
            )
