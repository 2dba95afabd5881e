"""Read directories of raw files into DataFrames, and write reports as CSV files.

Raw files are listed recursively and read on the executors. Every file produces a row, regardless of name or size.
"""

from __future__ import annotations

import codecs
import gzip
import io
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.csv
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossledger.operators.skew import lookup, get_shuffle_partitions
from lossledger.sources.folders import NON_RETRYABLE_ERRORS, Folder, read_bytes
from lossledger.storage import FileSystem, stage

# Larger CSV files are divided into splits of this size and read in parallel.
SPLIT_BYTES = 16 << 20
# Approximate batch size for parsing reports. A batch may span many files or part of one.
REPORT_LOT_BYTES = 2 << 20
_GZIP_SUFFIX = ".gz"

REPORT_SCHEMA = (
    "page_id bigint, row_index bigint, equipment_type string, category string, model string, "
    "action_label string, action string, unit_count int, link_original string, link_final string, "
    "producer string, country string, date_source string, attempt int, recognized_text string, "
    "event_date date"
)
# Escape quotes by doubling and preserve surrounding whitespace. Null is an empty field; an empty string is "".
_REPORT_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``source_path`` and ``html`` (null if unreadable) for each ``<page_id>.html`` file.

    Files are read as bytes, which preserves line endings, surrounding whitespace and byte order marks.
    """

    def read_file(fs: pyarrow.fs.FileSystem, name: str, size: int) -> list[tuple]:
        return [(name, read_bytes(fs, name))]

    source = Folder.at(spark, folder)
    return source.read_files(
        source.list_files(spark, ".html"), read_file, "name string, content binary"
    ).select(
        F.regexp_extract("name", r"(?i)(?:^|/)(-?[0-9]+)\.html$", 1)
        .try_cast("bigint")
        .alias("page_id"),
        F.concat(F.lit(f"{unquote(source.uri)}/"), "name").alias("source_path"),
        F.col("content").cast("string").alias("html"),
    )


def read_csv_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a directory's CSV files as one row per line: ``file_name``, zero-based ``line_no`` and ``line``.

    ``file_name`` is the relative path, so files with the same name in different subdirectories stay distinct. Every
    listed file produces a row: an empty file has one empty line, and an unreadable file has null lines.

    Large files are read in splits. Lines are numbered within each split, then offset by the line counts of the
    preceding splits. A ``.csv.gz`` file is not splittable, so a single task streams it.
    """

    def read_split(
        fs: pyarrow.fs.FileSystem, name: str, size: int, start: int
    ) -> Iterator[tuple]:
        is_gzip = name.lower().endswith(_GZIP_SUFFIX)
        lines = (
            _read_gzip_lines(fs, name)
            if is_gzip
            else _read_split_lines(fs, name, size, start)
        )
        return ((name, start, index, line) for index, line in enumerate(lines))

    source = Folder.at(spark, folder)
    split_size = F.when(
        F.lower("name").endswith(_GZIP_SUFFIX), F.col("size") + 1
    ).otherwise(split_bytes)
    split_starts = F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), split_size
    )
    splits_df = source.list_files(spark, (".csv", f".csv{_GZIP_SUFFIX}")).withColumn(
        "start", F.explode(split_starts)
    )
    splits_df = splits_df.withColumn(
        "size", F.least(F.col("size") - F.col("start"), split_size)
    )
    lines_df = source.read_files(
        splits_df, read_split, "file_name string, split bigint, serial int, line binary"
    )
    lines_df = stage(
        lines_df.withColumn("line", F.make_valid_utf8(F.col("line").cast("string"))),
        "csv-lines",
    )
    line_offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("count")
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .count()
        .select("file_name", "split", line_offset.alias("shift"))
    )
    return lines_df.join(offsets_df, ["file_name", "split"]).select(
        "file_name",
        (F.col("serial") + F.col("shift")).cast("int").alias("line_no"),
        "line",
    )


def write_reports(report: DataFrame, folder: str) -> None:
    """Write one ``;``-separated file per page, ``page_id=<id>/part-*.csv``, sorted by ``row_index``.

    On a mounted file system, Hadoop spawns three ``chmod`` processes per page unless its native library is available,
    then commits the partitions sequentially. To avoid that, Spark only formats the lines and tasks write the files.
    """
    partitioned_df = report.repartition("page_id").sortWithinPartitions(
        "page_id", "row_index"
    )
    fs = FileSystem(report.sparkSession, folder)
    if not fs.is_mounted():
        partitioned_df.write.partitionBy("page_id").options(**_REPORT_CSV_OPTIONS).csv(
            folder
        )
        return
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    data_columns = report.drop("page_id").columns
    partition_value = F.coalesce(
        F.col("page_id").cast("string"), F.lit(_NULL_PARTITION)
    )
    path = F.concat(F.lit("page_id="), partition_value, F.lit("/part-00000.csv"))
    line = F.concat(F.to_csv(F.struct(*data_columns), _REPORT_CSV_OPTIONS), F.lit("\n"))
    header = f"{_REPORT_CSV_OPTIONS['sep'].join(data_columns)}\n".encode()
    fs.make_folder(folder)
    Folder.at(report.sparkSession, folder).write_files(
        partitioned_df.select(path.alias("name"), line.alias("line")), header
    )
    fs.touch(posixpath.join(folder, "_SUCCESS"))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_reports` back into the original rows.

    Spark's reader holds an entry per page on the driver and creates a parser per file. A mounted directory is
    therefore listed on the executors, which parse the reports in batches.
    """
    if FileSystem(spark, folder).is_mounted():
        return _read_mounted_reports(spark, Folder.at(spark, folder))
    # Spark also reads "" as null unless nullValue is set to a string that never appears in a report.
    reader = spark.read.schema(REPORT_SCHEMA).options(
        **_REPORT_CSV_OPTIONS, multiLine="true", lineSep="\n", nullValue="\0"
    )
    report_df = reader.csv(folder)
    return report_df.select(
        "page_id", *(name for name in report_df.columns if name != "page_id")
    )


def write_sheets(records: DataFrame, folder: str) -> None:
    """Write each ``url``'s records as one ``;``-separated file, ordered by ``record_no``.

    Partition directories are named by :func:`sheet_file_name`. Every field is quoted, so it can contain any text.
    """
    quoted_fields = F.transform(
        "fields",
        lambda field: F.format_string(
            '"%s"', F.replace(field, F.lit('"'), F.lit('""'))
        ),
    )
    lines_df = records.select(
        sheet_file_name("url").alias("listing"),
        "record_no",
        F.array_join(quoted_fields, ";").alias("line"),
    )
    partitioned_df = lines_df.repartition(
        get_shuffle_partitions(lines_df), "listing"
    ).sortWithinPartitions("listing", "record_no")
    partitioned_df.drop("record_no").write.partitionBy("listing").text(folder)


def read_sheets(spark: SparkSession, folder: str, num_fields: int) -> DataFrame:
    """Read the output of :func:`write_sheets` as ``listing``, ``record_no`` and ``fields`` of length ``num_fields``."""
    field_names = [f"field_{i}" for i in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in (*field_names, "listing"))
    reader = spark.read.schema(schema).options(
        **_REPORT_CSV_OPTIONS | {"header": "false"}, multiLine="true", lineSep="\n"
    )
    fields = F.array(*(F.coalesce(name, F.lit("")) for name in field_names)).alias(
        "fields"
    )
    # A multiline CSV file is read sequentially by one task. Staging keeps the generated ids stable across retries.
    records_df = stage(
        reader.csv(folder).select(
            "listing", F.monotonically_increasing_id().alias("serial"), fields
        )
    )
    offsets_df = records_df.groupBy("listing").agg(F.min("serial").alias("first"))
    record_no = (F.col("serial") - F.col("first")).alias("record_no")
    return lookup(records_df, offsets_df, "listing").select(
        "listing", record_no, "fields"
    )


def sheet_file_name(url: Column | str) -> Column:
    """Build a unique file name from the sanitized end of a URL and the URL's MD5 hash."""
    return F.concat_ws(
        "-", F.right(F.regexp_replace(url, "[^A-Za-z0-9]+", "-"), F.lit(80)), F.md5(url)
    )


def _read_mounted_reports(spark: SparkSession, source: Folder) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))
    csv_options = {
        "parse_options": pyarrow.csv.ParseOptions(
            delimiter=_REPORT_CSV_OPTIONS["sep"], newlines_in_values=True
        ),
        "convert_options": pyarrow.csv.ConvertOptions(
            column_types=schema,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    }

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report_files = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for buffer in _iter_report_batches(source.open(), report_files):
            read_options = pyarrow.csv.ReadOptions(
                column_names=schema.names, block_size=len(buffer) + 1, use_threads=False
            )
            yield from pyarrow.csv.read_csv(
                pa.BufferReader(buffer), read_options, **csv_options
            ).to_batches()

    partition_value = F.regexp_extract("name", r"^page_id=([^/]+)/[^_./][^/]*$", 1)
    files_df = (
        source.list_files(spark, ".csv")
        .where(partition_value != "")
        .select("name", partition_value.try_cast("bigint").alias("page_id"))
    )
    return files_df.repartition(get_shuffle_partitions(files_df), "name").mapInArrow(
        parse_partition, REPORT_SCHEMA
    )


def _iter_report_batches(
    fs: pyarrow.fs.FileSystem, report_files: Iterable[tuple[str, int | None]]
) -> Iterator[bytearray]:
    """Yield batches of complete CSV records, each prefixed with its page id. Quoted newlines do not end a record."""
    buffer = bytearray()
    for name, page_id in report_files:
        prefix = (
            f"{'' if page_id is None else page_id}{_REPORT_CSV_OPTIONS['sep']}".encode()
        )
        in_quotes = False
        with io.BufferedReader(fs.open_input_file(name)) as file:
            file.readline()
            for line in file:
                buffer += line if in_quotes else prefix + line
                in_quotes ^= line.count(b'"') % 2 == 1
                if not line.endswith(b"\n"):
                    buffer += b"\n"
                if len(buffer) >= REPORT_LOT_BYTES and not in_quotes:
                    yield buffer
                    buffer = bytearray()
        if in_quotes:
            raise ValueError(f"{name} ends within a quoted field")
    if buffer:
        yield buffer


def _read_split_lines(
    fs: pyarrow.fs.FileSystem, name: str, size: int, start: int
) -> list[bytes | None]:
    """Return a split's lines, skipping a partial first line and reading past the end to complete the last one."""
    try:
        with io.BufferedReader(fs.open_input_file(name)) as file:
            if start:
                file.seek(start - 1)
                file.readline(size + 1)
            content = file.read(max(0, start + size - file.tell()))
            if content and not content.endswith(b"\n"):
                content += file.readline()
        return (
            content.splitlines()
            if start
            else content.removeprefix(codecs.BOM_UTF8).splitlines() or [b""]
        )
    except NON_RETRYABLE_ERRORS:
        return [None]


def _read_gzip_lines(fs: pyarrow.fs.FileSystem, name: str) -> Iterator[bytes | None]:
    """Yield a gzip file's lines. The checksum is verified first, as corrupt data can decompress to plausible records."""
    try:
        with fs.open_input_file(name) as compressed, gzip.GzipFile(
            fileobj=compressed, mode="rb"
        ) as file:
            while file.read(SPLIT_BYTES):
                pass
            file.seek(0)
            text_stream = io.TextIOWrapper(file, "utf-8-sig", "surrogateescape")
            for line in chain([text_stream.readline()], text_stream):
                yield line.removesuffix("\n").encode(errors="surrogateescape")
    except (*NON_RETRYABLE_ERRORS, gzip.BadGzipFile, EOFError, zlib.error):
        yield None
