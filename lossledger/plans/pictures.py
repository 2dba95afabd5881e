"""Image jobs: decoding, preprocessing, OCR and duplicate detection.

When ``folder`` is given, a job reads the image files in that folder instead of the ``picture_files`` table. Those
files may be in any common format. From the table, only plain BMP files are read unless ``formats`` is ``all``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow, date_literal
from lossledger.imaging.stamps import read_stamp
from lossledger.operators import dating, images, link_rot, picture_copies
from lossledger.operators.entries import ENTRY_COLUMNS
from lossledger.operators.images import Recognizer
from lossledger.plans.evidence import publish_report
from lossledger.plans.extraction import read_archived_entries
from lossledger.sources.archive import Archive
from lossledger.sources.pictures import (
    ImageTransform,
    detect_file_format,
    map_image_folder,
    map_image_table,
)
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import Output, stage, table_path


def scan_images(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    formats: str = "bmp",
    output: str | None = None,
) -> DataFrame:
    """Decode every image and flag the unreadable ones. Publishes ``pixels``, which includes the pixel data."""
    decoded = Output(spark, output).table(
        "pixels", _transform_images(spark, source, folder, formats, images.scan_images)
    )
    return decoded.drop("byte_sum", "pixels")


def picture_formats(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the archived images by file format, to show what ``formats="all"`` would add.

    Returns each format's number of ``files``, total ``bytes``, number of ``readable`` files and their total ``pixels``.
    """
    files = Archive(spark, source).picture_files()
    file_metadata = files.select(
        "url",
        detect_file_format("content").alias("format"),
        F.length("content").alias("bytes"),
    )
    file_stats = file_metadata.join(
        map_image_table(files, images.picture_sizes), "url", "left"
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("bytes", "pixels")
    )
    return file_stats.groupBy("format").agg(
        F.count("*").alias("files"), F.count("pixels").alias("readable"), *totals
    )


def preprocess_images(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    formats: str = "bmp",
    output: str | None = None,
) -> DataFrame:
    """Generate the five preprocessed variants of each image. Publishes ``treated_pixels``, with the pixel data."""
    preprocessed = _transform_images(
        spark, source, folder, formats, images.preprocess_images
    )
    return Output(spark, output).table("treated_pixels", preprocessed).drop("pixels")


def recognize_cascade(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    formats: str = "bmp",
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    recognizer: Recognizer = read_stamp,
) -> DataFrame:
    """Run OCR on each image's preprocessed variants in order until one yields a date.

    ``recognizer`` is any function that maps an image to its text. If a call fails, the text is null and the job
    continues. Publishes ``recognized_texts`` and reports failures in ``recognition_summary``.
    """
    run_ocr = partial(
        images.recognize_cascade, window=DateWindow(as_of), recognizer=recognizer
    )
    return _publish_ocr_results(
        _transform_images(spark, source, folder, formats, run_ocr),
        Output(spark, output),
    )


def photo_report(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    formats: str = "bmp",
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = dating.DEFAULT_POST_HOST,
    recognizer: Recognizer = read_stamp,
) -> DataFrame:
    """Build the loss report by running OCR on the archived photos instead of using logged OCR results.

    Each referenced photo is processed once, as in ``recognize_cascade``; photos missing from the archive fall back to
    their file date. The job fails if every recogniser call fails, because the report would otherwise appear valid.
    Publishes ``recognized_texts``, ``recognition_summary`` and ``reports``.
    """
    archive = Archive(spark, source)
    job_output = Output(spark, output)
    window = DateWindow(as_of)
    entries = stage(read_archived_entries(archive).select(*ENTRY_COLUMNS), "entries")

    def ocr_referenced_pictures(pictures: DataFrame) -> DataFrame:
        referenced_pictures = pictures.join(
            dating.distinct_links(entries).toDF("url"), "url", "left_semi"
        )
        return images.recognize_cascade(referenced_pictures, window, recognizer)

    texts = _publish_ocr_results(
        _transform_images(spark, source, folder, formats, ocr_referenced_pictures),
        job_output,
        must_work=True,
    )
    evidence = dating.EvidenceLogs(
        texts.withColumn("fetched_at", date_literal(as_of).cast("timestamp_ntz")),
        archive.table("link_headers"),
        archive.table("post_pages"),
    )
    return publish_report(entries, evidence, job_output, window, post_host)


def vanished_evidence(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    placeholder: str = "https://i.picvault.example/static/removed.png",
    post_host: str = dating.DEFAULT_POST_HOST,
) -> DataFrame:
    """Find URLs that used to work and now fail, with the loaded units that reference them and their archive status.

    ``placeholder`` is the URL of the image that the host serves in place of a removed one.
    """
    fetch_logs = map(
        Archive(spark, source).table, ("landing_pages", "post_pages", "ocr_texts")
    )
    fetches = stage(
        link_rot.fetch_outcomes(*fetch_logs, placeholder, post_host), "fetches"
    )
    return link_rot.find_dead_links(
        fetches,
        _read_images(spark, source, folder),
        ParquetWarehouse(spark, source).facts,
    )


def reposted_pictures(spark: SparkSession, source: str) -> DataFrame:
    """Find identical photos archived under multiple URLs, whose losses may be double-counted."""
    pictures = Archive(spark, source).picture_files()
    return picture_copies.find_exact_duplicates(
        pictures, ParquetWarehouse(spark, source).facts
    )


def similar_pictures(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    max_distance: float = 4.0,
) -> DataFrame:
    """Find pairs of near-duplicate photos, such as slightly brighter re-uploads."""
    return picture_copies.find_similar_pictures(
        _read_images(spark, source, folder), max_distance
    )


def _publish_ocr_results(
    texts: DataFrame, job_output: Output, must_work: bool = False
) -> DataFrame:
    """Publish the OCR texts and the summary metrics collected during the write."""
    observation = Observation()
    texts = texts.observe(observation, *images.recognition_counts()).drop("readable")

    def write_results(path: str) -> None:
        texts.write.parquet(path)
        summary = observation.get
        job_output.table(
            "recognition_summary",
            job_output.spark.createDataFrame(pa.Table.from_pylist([summary])),
        )
        if must_work and summary["failed_calls"] == summary["calls"] > 0:
            raise RuntimeError(
                f"the recogniser failed in all {summary['calls']} calls; the executors' logs say why"
            )

    return job_output.spark.read.schema(texts.schema).parquet(
        job_output.folder(table_path("", "recognized_texts"), write_results)
    )


def _transform_images(
    spark: SparkSession,
    source: str,
    folder: str | None,
    formats: str,
    transform: ImageTransform,
) -> DataFrame:
    if formats not in ("bmp", "all"):
        raise ValueError("formats must be 'bmp' or 'all'")
    if folder:
        return map_image_folder(spark, folder, transform)
    files = Archive(spark, source).picture_files()
    return map_image_table(files, transform) if formats == "all" else transform(files)


def _read_images(spark: SparkSession, source: str, folder: str | None) -> DataFrame:
    return (
        map_image_folder(spark, folder, images.scan_images)
        if folder
        else Archive(spark, source).picture_files()
    )
