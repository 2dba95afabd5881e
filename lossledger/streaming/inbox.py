"""The input directory for the streaming jobs."""

from __future__ import annotations

import posixpath
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossledger.schemas import SCHEMAS
from lossledger.storage import FileSystem, Output


@dataclass(frozen=True)
class Inbox:
    """A streaming file source. Collectors move completed Parquet files into ``<root>/<table>/``, at any depth."""

    spark: SparkSession
    root: str
    max_batch_bytes: int = 64 << 30

    def stream(self, table: str) -> DataFrame:
        """Read a table's incoming files as a streaming DataFrame with its declared schema."""
        table_dir = posixpath.join(self.root, table)
        FileSystem(self.spark, table_dir).make_folder(table_dir)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(
            recursiveFileLookup="true", maxBytesPerTrigger=self.max_batch_bytes
        )
        # By default, Spark skips files modified more than a week before the newest file.
        return reader.option("maxFileAge", f"{sys.maxsize}ms").parquet(table_dir)

    def deliveries(self, table: str) -> list[str]:
        """List the names of the files and directories delivered for a table."""
        return FileSystem(self.spark, self.root).names(posixpath.join(self.root, table))

    def deliver(self, table: str, name: str, rows: DataFrame) -> None:
        """Publish rows as a single delivery. Idempotent: does nothing if ``name`` was already delivered."""
        if name not in self.deliveries(table):
            Output(self.spark, self.root).folder(
                posixpath.join(table, name), rows.write.parquet
            )
