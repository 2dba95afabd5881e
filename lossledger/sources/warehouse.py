"""The warehouse interface used by the load jobs, and its Parquet implementation."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lossledger.schemas import (
    CATEGORIES,
    COUNTRIES,
    FACTS,
    MODELS,
    SCHEMAS,
    WAREHOUSE_TABLES,
    column_types,
)
from lossledger.storage import (
    FileSystem,
    Scratch,
    replace_directory,
    table_path,
    run_concurrently,
    unique_name,
)

_APPEND, _REPLACE = "append", "replace"
# Subdirectory of a pending append, with an empty marker named after each data file that the append supersedes.
_SUPERSEDED_DIR = "_superseded"
# Subdirectory of a pending append, with audit table rows that are committed atomically with it.
_AUDITS_DIR = "_audits"
# For each growing dimension, the columns that hold its ids: the primary key and any foreign keys.
ID_COLUMNS = {
    CATEGORIES: {
        CATEGORIES: "id",
        MODELS: "category_type_id",
        FACTS: "equipment_category",
    },
    MODELS: {MODELS: "id", FACTS: "equipment_type"},
}
# Sentinel lower and upper bounds for all ids and fact log positions.
BEFORE_ALL, AFTER_ALL = -(1 << 62), 1 << 62

Transform = Callable[[DataFrame], DataFrame]


class _Change(NamedTuple):
    table: str
    kind: str
    folder: str


class Warehouse(ABC):
    """A persisted star schema that supports one writer at a time. Every access reads the current state."""

    spark: SparkSession
    # Optional directory of the :mod:`lossledger.bookkeeping` tables, and whether loads may write to it.
    books: str | None = None
    keeps_books = False

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""

    @abstractmethod
    def create(self, table: str, rows: DataFrame) -> None:
        """Create a table that does not exist yet."""

    @abstractmethod
    def append(self, table: str, rows: DataFrame) -> int:
        """Atomically append the rows and return the row count. The rows may be derived from the same table."""

    @abstractmethod
    def appended_facts(self) -> DataFrame:
        """Return a subset of the fact log that includes at least the facts appended by this instance."""

    @abstractmethod
    def log_parts(self, boundaries: Iterable[int]) -> DataFrame:
        """Return the ``position`` and ``hash`` of each fact log segment, without reading any facts.

        Later appends have higher positions, and no segment crosses any of the ``boundaries``. The hashes of an
        unchanged range have the same sum regardless of how it is segmented.
        """

    @abstractmethod
    def facts_after(self, position: int) -> DataFrame:
        """Return the facts in the :meth:`log_parts` segments after ``position``, without scanning the others."""

    def recover(self) -> None:
        """Finish applying changes committed by an interrupted writer. Writers call this before reading."""

    def highest_ids(self, facts_df: DataFrame | None = None) -> dict[str, int]:
        """Return the maximum category id and model id in use (at least 0), scanning each table once.

        Foreign keys are included so that a dangling key never resolves to a new dimension member. ``facts_df``
        can be scanned instead of the full fact log if the rest of the log is already accounted for.
        """

        def select_ids(table: str) -> DataFrame:
            id_cols = (
                F.col(by_table[table]) if table in by_table else F.lit(0)
                for by_table in ID_COLUMNS.values()
            )
            return (
                (self.read(table) if facts_df is None or table != FACTS else facts_df)
                .select(*id_cols)
                .toDF(*ID_COLUMNS)
            )

        ids_df = reduce(DataFrame.union, map(select_ids, (CATEGORIES, MODELS, FACTS)))
        return (
            ids_df.agg(
                *(F.greatest(F.max(name), F.lit(0)).alias(name) for name in ID_COLUMNS)
            )
            .first()
            .asDict()
        )

    @property
    def countries(self) -> DataFrame:
        return self.read(COUNTRIES)

    @property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)

    @property
    def models(self) -> DataFrame:
        return self.read(MODELS)

    @property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def fill_from(self, source: Warehouse) -> None:
        """Create all four tables by copying them from another warehouse."""
        run_concurrently(
            self.spark,
            *(
                partial(self.create, table, source.read(table))
                for table in WAREHOUSE_TABLES
            ),
        )


def conform_to_schema(table: str, rows: DataFrame) -> DataFrame:
    """Select a table's declared columns in schema order and cast them to their declared types."""
    return rows.select(
        *(
            F.col(name).cast(data_type)
            for name, data_type in column_types(table).items()
        )
    )


class ParquetWarehouse(Warehouse):
    """A warehouse of plain Parquet tables, ``<root>/<table>.parquet``, that any engine can read.

    Spark publishes output files one at a time, so a crash could leave only some of an entry's
    units in the fact log while the entry appears fully loaded. Each change is therefore staged in
    full under ``_pending`` and marked as committed before any file is moved. From then on reads
    include it, and :meth:`recover` completes the moves. Uncommitted changes are never read.
    """

    moves_at_once = 32
    keeps_books = True

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.books = posixpath.join(root, "_books")
        self._files = FileSystem(spark, root)
        self._pending = posixpath.join(root, "_pending")
        self._first_append: int | None = None

    def read(self, table: str) -> DataFrame:
        return self._read_files(table, self.paths(table))

    def paths(self, table: str) -> list[str]:
        """Return the directories and files that currently make up a table."""
        table_dir = table_path(self.root, table)
        paths = [table_dir]
        for change in self._committed_changes():
            if change.table == table:
                retained_paths = paths if change.kind == _APPEND else []
                if superseded := set(self._superseded(change.folder)):
                    retained_paths = [
                        posixpath.join(table_dir, name)
                        for name in set(self._files.names(table_dir)) - superseded
                    ]
                paths = [*filter(self._files.exists, retained_paths), change.folder]
        return paths

    def read_audit(self, name: str) -> DataFrame:
        """Read an audit table written by :meth:`update`."""
        pending_dirs = (
            posixpath.join(change.folder, _AUDITS_DIR)
            for change in self._committed_changes()
        )
        paths = (table_path(base_dir, name) for base_dir in (self.root, *pending_dirs))
        return self.spark.read.parquet(*filter(self._files.exists, paths))

    def create(self, table: str, rows: DataFrame) -> None:
        conform_to_schema(table, rows).write.parquet(table_path(self.root, table))

    def append(self, table: str, rows: DataFrame) -> int:
        observation = Observation()
        change_dir = self._write_change(
            table, _APPEND, rows.observe(observation, F.count("*").alias("rows"))
        )
        row_count = observation.get["rows"]
        if row_count:
            if table == FACTS:
                written_at = self._files.earliest_change(change_dir)
                self._first_append = min(written_at, self._first_append or written_at)
            self._files.mark_committed(change_dir)
            self.recover()
        else:
            self._retire(change_dir)
        return row_count

    def appended_facts(self) -> DataFrame:
        since = F.timestamp_millis(F.lit(self._first_append).cast("bigint"))
        return self.facts.filter(F.col("_metadata.file_modification_time") >= since)

    def log_parts(self, boundaries: Iterable[int]) -> DataFrame:
        """Return one segment per file, positioned by modification time in microseconds. Renames do not affect it."""
        files_df = self.spark.read.format("binaryFile").load(self.paths(FACTS))
        position = F.unix_micros("modificationTime")
        fingerprint = F.xxhash64("modificationTime", "length")
        return files_df.select(position.alias("position"), fingerprint.alias("hash"))

    def facts_after(self, position: int) -> DataFrame:
        if position == BEFORE_ALL:
            return self.facts
        return self.facts.filter(
            F.col("_metadata.file_modification_time")
            > F.timestamp_micros(F.lit(position))
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table with the given rows. The previous version is kept under ``_replaced``."""
        self._files.mark_committed(self._write_change(table, _REPLACE, rows))
        self.recover()

    def update(
        self, table: str, affected: Transform, changed: Transform, **audits: DataFrame
    ) -> None:
        """Atomically rewrite the files that contain an ``affected`` row by applying ``changed`` to their rows.

        Other files are untouched. Previous versions are kept under ``_applied``. Each DataFrame in ``audits`` is
        appended to the audit table of that name in the same commit.
        """
        self.recover()
        with_file_df = self.read(table).withColumn(
            "_file", F.col("_metadata.file_name")
        )
        file_names = [
            unquote(name)
            for (name,) in affected(with_file_df).select("_file").distinct().collect()
        ]
        if file_names:
            current_df = self._read_files(
                table,
                [
                    posixpath.join(table_path(self.root, table), name)
                    for name in file_names
                ],
            )
            change_dir = self._write_change(table, _APPEND, changed(current_df))
            self._for_each(
                file_names,
                lambda name: self._files.touch(
                    posixpath.join(change_dir, _SUPERSEDED_DIR, name)
                ),
            )
            for name, audit_df in audits.items():
                audit_df.write.parquet(
                    table_path(posixpath.join(change_dir, _AUDITS_DIR), name)
                )
            self._files.mark_committed(change_dir)
            self.recover()

    def recover(self) -> None:
        # Commit an empty append to convert any single-file table into a directory before it is read.
        for table in (CATEGORIES, MODELS, FACTS):
            if self._files.is_file(table_path(self.root, table)):
                self._files.mark_committed(self._change_folder(table, _APPEND))
        for change in self._committed_changes():
            target = table_path(self.root, change.table)
            if change.kind == _REPLACE:
                replace_directory(self._files, change.folder, target)
            else:
                self._finish_append(change.folder, target)

    def _change_folder(self, table: str, kind: str) -> str:
        return posixpath.join(self._pending, unique_name(f"{table}-{kind}"))

    def _write_change(self, table: str, kind: str, rows: DataFrame) -> str:
        change_dir = self._change_folder(table, kind)
        conform_to_schema(table, rows).write.parquet(change_dir)
        return change_dir

    def _committed_changes(self) -> Iterator[_Change]:
        for name in self._files.names(self._pending):
            change_dir = posixpath.join(self._pending, name)
            if self._files.is_committed(change_dir):
                table, kind, _ = name.split("-")
                yield _Change(table, kind, change_dir)

    def _finish_append(self, change_dir: str, target: str) -> None:
        if self._files.is_file(target):
            self._files.move(target, posixpath.join(change_dir, "part-initial.parquet"))
        existing_files = set(self._files.names(target))
        backup_dir = posixpath.join(change_dir, unique_name("_former"))
        superseded = existing_files.intersection(self._superseded(change_dir))
        self._for_each(
            superseded,
            lambda name: self._files.move(
                *(posixpath.join(parent, name) for parent in (target, backup_dir))
            ),
        )
        self._move_all_in(change_dir, target)
        for name in self._files.names(posixpath.join(change_dir, _AUDITS_DIR)):
            self._move_all_in(
                posixpath.join(change_dir, _AUDITS_DIR, name),
                posixpath.join(self.root, name),
            )
        self._retire(change_dir)

    def _move_all_in(self, source_dir: str, target: str) -> None:
        # Object stores implement a move as copy and delete, so a crash can leave a file in both locations.
        existing_files = set(self._files.names(target))
        new_files = [
            name
            for name in self._files.names(source_dir)
            if name.endswith(".parquet") and name not in existing_files
        ]
        self._for_each(
            new_files,
            lambda name: self._move_in(posixpath.join(source_dir, name), target),
        )

    def _superseded(self, change_dir: str) -> list[str]:
        return self._files.names(posixpath.join(change_dir, _SUPERSEDED_DIR))

    def _read_files(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def _for_each(self, names: Iterable[str], action: Callable[[str], None]) -> None:
        names = list(names)
        with ThreadPoolExecutor(self.moves_at_once) as pool:
            for start in range(0, len(names), self.moves_at_once):
                list(pool.map(action, names[start : start + self.moves_at_once]))

    def _move_in(self, file_path: str, target: str) -> None:
        self._files.move(
            file_path, posixpath.join(target, posixpath.basename(file_path))
        )

    def _retire(self, change_dir: str) -> None:
        self._files.move(
            change_dir,
            posixpath.join(self.root, "_applied", posixpath.basename(change_dir)),
        )


class WarehouseCopy(ParquetWarehouse):
    """A copy-on-write scratch copy of a warehouse for dry runs.

    Appended rows are stored separately and read after the original's, so only an update has to copy a table. The
    original's bookkeeping tables are used read-only. With ``keeps_books`` the copy maintains its own instead, which
    pays off over many loads.
    """

    def __init__(self, original: ParquetWarehouse, keeps_books: bool = False) -> None:
        super().__init__(original.spark, Scratch(original.spark, "warehouse").root)
        self.keeps_books = keeps_books
        self.books = self.books if keeps_books else original.books
        self._original = original
        self._replaced: set[str] = set()

    def paths(self, table: str) -> list[str]:
        original_paths = [] if table in self._replaced else self._original.paths(table)
        return original_paths + (
            super().paths(table)
            if self._files.exists(table_path(self.root, table))
            else []
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        super().replace(table, rows)
        self._replaced.add(table)

    def update(
        self, table: str, affected: Transform, changed: Transform, **audits: DataFrame
    ) -> None:
        if table not in self._replaced:
            self.replace(table, self.read(table))
        super().update(table, affected, changed, **audits)


def open_warehouse(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    many_loads: bool = False,
) -> ParquetWarehouse:
    """Open the warehouse at ``location`` for writing, applying any committed pending changes first.

    If ``location`` is omitted, return a scratch copy of the warehouse at ``source`` for a dry run.
    """
    warehouse = ParquetWarehouse(spark, location or source)
    if not location:
        warehouse = WarehouseCopy(warehouse, keeps_books=many_loads)
    warehouse.recover()
    return warehouse
