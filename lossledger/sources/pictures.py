"""Transform images in common formats, read from a directory or from a table of binary content.

Plain bitmaps are decoded in the task that reads them. Other formats need the codecs in Spark's image data source,
which holds all file paths on the driver. These files are therefore copied to scratch space in bounded batches and
read one batch at a time. The caller's transform runs in the same pass, so pixels are stored only if it returns them.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossledger.operators.skew import hash_bucket
from lossledger.sources.folders import Folder, read_bytes
from lossledger.storage import Scratch, table_path, unique_name

FILES_PER_BATCH = 100_000

# Magic bytes for each format, as hex patterns. A plain bitmap is uncompressed, with 24 bits per pixel.
_FORMAT_SIGNATURES = {
    "bmp": "424D.{52}180000000000",
    "other_bmp": "424D.{64}",
    "jpeg": "FFD8FF",
    "png": "89504E47",
    "gif": "47494638",
    "tiff": "49492A00|4D4D002A",
}
_UNKNOWN_FORMAT = "unknown"
_HEADER_BYTES = 34
# Stays below the file name length limit of common file systems.
_MAX_NAME_LENGTH = 200
# By default Parquet buffers 100 rows, potentially gigabytes of pixels, before checking the row group size.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Takes an image DataFrame, as described in :mod:`lossledger.operators.images`, and processes each image independently.
ImageTransform = Callable[[DataFrame], DataFrame]


def detect_file_format(content: Column | str) -> Column:
    """Detect a file's format from its magic bytes. Return ``unknown`` for unrecognized or null content."""
    header_hex = F.hex(F.substring(content, 1, _HEADER_BYTES))
    matches = (
        F.when(header_hex.rlike(f"^(?:{signature})"), name)
        for name, signature in _FORMAT_SIGNATURES.items()
    )
    return F.coalesce(*matches, F.lit(_UNKNOWN_FORMAT))


def map_image_folder(
    spark: SparkSession, folder: str, transform: ImageTransform
) -> DataFrame:
    """Apply ``transform`` to all files in a directory. Files that cannot be decoded are passed to it as unreadable.

    A file's ``url`` is its percent-decoded relative path. To keep URLs unique when several paths decode to the same
    value, the last in sort order keeps that value and the others use their full URIs.
    """

    def read_header(
        fs: pyarrow.fs.FileSystem, name: str, size: int, url: str
    ) -> list[tuple]:
        return [(name, size, url, read_bytes(fs, name, _HEADER_BYTES))]

    def read_file(
        fs: pyarrow.fs.FileSystem, name: str, size: int, url: str
    ) -> list[tuple]:
        return [(url, read_bytes(fs, name))]

    source = Folder.at(spark, folder)
    decoded_path = F.coalesce(_percent_decode(F.col("name")), "name")
    use_decoded_path = (
        F.row_number().over(Window.partitionBy(decoded_path).orderBy(F.desc("name")))
        == 1
    )
    url = F.when(use_decoded_path, decoded_path).otherwise(
        F.concat(F.lit(f"{source.uri}/"), "name")
    )
    files_df = source.list_files(spark).withColumn("url", url)
    needs_codec = _needs_codec("head")
    headers_df = source.read_files(
        files_df, read_header, "name string, size bigint, url string, head binary"
    )
    headers_df, counts = Scratch(spark, "pictures").stage_counting(
        headers_df, "heads", others=needs_codec
    )

    def read_contents(condition: Column) -> DataFrame:
        return source.read_files(
            headers_df.filter(condition).drop("head"),
            read_file,
            "url string, content binary",
        )

    bitmap_df = transform(read_contents(~needs_codec))
    return (
        bitmap_df.union(
            _transform_in_batches(
                read_contents(needs_codec), counts["others"], transform
            )
        )
        if counts["others"]
        else bitmap_df
    )


def map_image_table(files_df: DataFrame, transform: ImageTransform) -> DataFrame:
    """Like :func:`map_image_folder`, but for a stored table with a unique ``url`` and the ``content`` of each file."""
    files_df = files_df.select("url", "content")
    needs_codec = _needs_codec("content")
    bitmap_df = transform(files_df.filter(~needs_codec))
    encoded_df = files_df.filter(needs_codec)
    return (
        bitmap_df.union(_transform_in_batches(encoded_df, num_files, transform))
        if (num_files := encoded_df.count())
        else bitmap_df
    )


def _needs_codec(content: str) -> Column:
    return ~detect_file_format(content).isin("bmp", _UNKNOWN_FORMAT)


def _transform_in_batches(
    files_df: DataFrame, num_files: int, transform: ImageTransform
) -> DataFrame:
    spark = files_df.sparkSession
    batch_id = hash_bucket("url", buckets=math.ceil(num_files / FILES_PER_BATCH))
    results_path = table_path(Scratch(spark, "lots").root, "results")
    with Scratch(spark, "copies") as scratch:
        batched_df = files_df.select(
            F.format_string("lot-%d", batch_id).alias("lot"), "url", "content"
        )
        Folder.at(spark, scratch.root).map_rows(
            batched_df, _write_staging_file, "url string"
        ).write.format("noop").mode("append").save()
        for batch_name in scratch.names(scratch.root):
            result_df = transform(
                _decode_batch(spark, posixpath.join(scratch.root, batch_name))
            )
            result_df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
                results_path, mode="append"
            )
    return spark.read.parquet(results_path)


def _write_staging_file(
    copies: pyarrow.fs.FileSystem, lot: str, url: str, content: bytes | None
) -> list[tuple]:
    """Write a file to a path derived from its hex-encoded URL. A temporary file and rename make retries safe."""
    url_hex = f"{url.encode().hex()}x"
    temp_path = posixpath.join(lot, unique_name("_partial"))
    path = posixpath.join(
        lot,
        *(
            url_hex[i : i + _MAX_NAME_LENGTH]
            for i in range(0, len(url_hex), _MAX_NAME_LENGTH)
        ),
    )
    copies.create_dir(posixpath.dirname(path))
    with copies.open_output_stream(temp_path) as stream:
        # Spark skips empty files, so write a placeholder if the source file has just become unreadable.
        stream.write(content or b"?")
    copies.move(temp_path, f"{path}.img")
    return []


def _decode_batch(spark: SparkSession, batch_dir: str) -> DataFrame:
    images_df = (
        spark.read.format("image")
        .load(batch_dir, recursiveFileLookup=True)
        .select("image.*")
    )
    url_hex = F.replace(
        F.regexp_extract("origin", r"/lot-[0-9]+/([0-9a-f/]*)x\.img$", 1), F.lit("/")
    )
    return images_df.select(
        F.unhex(url_hex).cast("string").alias("url"),
        "height",
        "width",
        F.col("nChannels").alias("n_channels"),
        F.when(F.col("height") > 0, F.col("data")).alias("pixels"),
    )


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
