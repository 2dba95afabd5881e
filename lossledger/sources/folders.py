"""List, read and write directories of raw files on the executors.

Spark's built-in file sources list on the driver, and silently skip empty files and names that start with ``_`` or
``.``. That suits tables, but ``_DSC0001.bmp`` is a common name for a photo. Here every file produces a row,
and only counts are collected to the driver. The directory must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lossledger
from lossledger.storage import FileSystem, Scratch, unique_name

# Serialize helpers with the tasks that call them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lossledger)

# These errors mark a file as unreadable. Any other error may be transient, so it fails the task and triggers a retry.
NON_RETRYABLE_ERRORS = (FileNotFoundError, PermissionError)
BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20
# Success markers and checksum files that Hadoop writes alongside its output.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc", re.DOTALL)

# Takes a file system rooted at the directory, followed by one row's values. Returns zero or more rows.
FileProcessor = Callable[..., Iterable[Sequence[Any]]]


@dataclass(frozen=True)
class Folder:
    """A directory that tasks can open, identified by its absolute, percent-encoded URI."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        fs = FileSystem(spark, path)
        if not fs.exists(path) or fs.is_file(path):
            raise FileNotFoundError(f"{path} is not a folder")
        return cls(quote(fs.qualified(path), safe=":/@%").rstrip("/"))

    def open(self) -> pyarrow.fs.FileSystem:
        """Return a PyArrow file system rooted at this directory."""
        fs, root = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))
        return pyarrow.fs.SubTreeFileSystem(root, fs)

    def list_files(
        self, spark: SparkSession, suffix: str | tuple[str, ...] = ""
    ) -> DataFrame:
        """Recursively list the ``name`` (relative path) and ``size`` of files whose lowercased name ends in ``suffix``.

        Directories at the same depth are listed in parallel. The listing is staged, so downstream steps see a
        consistent snapshot.
        """

        def list_children(fs: pyarrow.fs.FileSystem, parent: str) -> Iterator[tuple]:
            for child in fs.get_file_info(pyarrow.fs.FileSelector(parent)):
                is_dir = child.type == pyarrow.fs.FileType.Directory
                name = child.base_name
                if (
                    is_dir
                    or name.lower().endswith(suffix)
                    and not _METADATA_FILE_PATTERN.fullmatch(name)
                ):
                    yield posixpath.join(parent, name), child.size or 0, is_dir

        scratch = Scratch(spark, "listing")
        parallelism = spark.sparkContext.defaultParallelism
        file_dfs = []
        dirs_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
        num_dirs = 1
        while num_dirs:
            partitioned_df = dirs_df.repartition(min(num_dirs, 2 * parallelism), "name")
            entries_df = self.map_rows(
                partitioned_df,
                list_children,
                "name string, size bigint, is_folder boolean",
            )
            entries_df, counts = scratch.stage_counting(
                entries_df, f"depth-{len(file_dfs)}", folders=F.col("is_folder")
            )
            file_dfs.append(entries_df.where(~F.col("is_folder")).drop("is_folder"))
            dirs_df = entries_df.where("is_folder").select("name")
            num_dirs = counts["folders"]
        return reduce(DataFrame.union, file_dfs)

    def read_files(
        self, files_df: DataFrame, processor: FileProcessor, schema: str
    ) -> DataFrame:
        """Apply ``processor`` to each row of a file listing, choosing the partition count from the total ``size``."""
        (total_cost,) = files_df.agg(
            F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
        ).first()
        num_partitions = max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            (total_cost or 0) // BYTES_PER_TASK,
        )
        return self.map_rows(
            files_df.repartition(num_partitions, *files_df.columns), processor, schema
        )

    def write_files(self, lines_df: DataFrame, header: bytes) -> None:
        """Write each ``line`` to the file given by ``name``, after a header.

        A file's lines must be contiguous within one partition. Each file is written to a temporary path and renamed
        when complete, so retried or speculative tasks are idempotent.
        """

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = self.open()
            chunks = (
                chunk
                for batch in batches
                for chunk in _join_lines_by_file(*batch.columns)
            )
            for name, file_chunks in groupby(chunks, itemgetter(0)):
                parent = posixpath.dirname(name)
                temp_path = posixpath.join(parent, unique_name(".draft"))
                fs.create_dir(parent)
                with fs.open_output_stream(
                    temp_path, buffer_size=_FILE_OPEN_COST_BYTES
                ) as file:
                    file.write(header)
                    file.writelines(chunk for _, chunk in file_chunks)
                fs.move(temp_path, name)
            yield from ()

        result_df = lines_df.select("name", F.col("line").cast("binary")).mapInArrow(
            write_partition, "name string"
        )
        result_df.write.format("noop").mode("append").save()

    def map_rows(
        self, rows: DataFrame, processor: FileProcessor, schema: str
    ) -> DataFrame:
        """Flat-map ``processor`` over the rows without repartitioning."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, buffer, buffered_bytes = self.open(), [], 0
            for result in (
                output
                for batch in batches
                for row in batch.to_pylist()
                for output in processor(fs, *row.values())
            ):
                buffer.append(result)
                buffered_bytes += sum(
                    len(value) if isinstance(value, bytes | str) else 8
                    for value in result
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)

        return rows.mapInArrow(process_partition, schema)


def read_bytes(
    fs: pyarrow.fs.FileSystem, name: str, max_bytes: int | None = None
) -> bytes | None:
    """Read a whole file, or its first ``max_bytes`` bytes. Return ``None`` if it is unreadable."""
    try:
        with fs.open_input_file(name) as file:
            return file.read(max_bytes)
    except NON_RETRYABLE_ERRORS:
        return None


def _join_lines_by_file(
    names: pa.Array, lines: pa.Array
) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive lines with the same file name, so Python iterates per file rather than per line."""
    runs = pyarrow.compute.run_end_encode(names)
    lines_by_file = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
    chunks = pyarrow.compute.binary_join(lines_by_file, pa.scalar(b"", lines.type))
    return zip(runs.values.to_pylist(), chunks.to_pylist())
