"""Image decoding, preprocessing and OCR operators. Each runs in a single pass without a shuffle.

An input DataFrame has a ``url`` and either ``content`` (the raw file bytes) or the decoded columns
``height``, ``width``, ``n_channels`` and ``pixels``. Every operator accepts both schemas.
"""

from __future__ import annotations

import hashlib
import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lossledger
from lossledger.functions.dates import DateWindow, parse_stamp_date_local
from lossledger.functions.text import WHITESPACE
from lossledger.imaging.bitmap import decode_bitmap
from lossledger.imaging.stamps import read_stamp
from lossledger.imaging.treatments import OCR_ATTEMPTS, ImagePreprocessor

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(lossledger)

Recognizer = Callable[[np.ndarray], str]

# Preprocessing multiplies an image's size, so flush output rows once they use about this many bytes of memory.
BATCH_BYTES = 2 << 20
_PIXEL_SCHEMA = "height int, width int, n_channels int, byte_sum bigint, pixel_sha256 string, pixels binary"
_DROP_WHITE_SPACE_TABLE = dict.fromkeys(map(ord, WHITESPACE))


def map_pictures(
    pictures: DataFrame,
    func: Callable[[np.ndarray | None], Iterable[Sequence[Any]]],
    result_ddl: str,
    keep_cols: Sequence[str] = ("url",),
) -> DataFrame:
    """Flat-map ``func`` over the images, returning ``keep_cols`` followed by the ``result_ddl`` columns.

    ``func`` receives ``None`` for an unreadable image. Images are copied out of the Arrow batch one at a time.
    """
    image_cols = (
        ["content"]
        if "content" in pictures.columns
        else ["height", "width", "n_channels", "pixels"]
    )
    schema = StructType(
        [*pictures.select(*keep_cols).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for values in zip(*batch.columns):
                row = {
                    name: value.as_py()
                    for name, value in zip((*keep_cols, *image_cols), values)
                }
                for result in func(_row_to_picture(row)):
                    rows.append((*(row[name] for name in keep_cols), *result))
                    buffered_bytes += _deep_sizeof(rows[-1])
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_batch(rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield to_batch(rows)

    return pictures.select(*keep_cols, *image_cols).mapInArrow(process_batches, schema)


def measure_pictures(
    pictures: DataFrame,
    feature_fn: Callable[[np.ndarray], Sequence[Any]] = lambda picture: (),
    feature_fields: Sequence[str] = (),
    keep_cols: Sequence[str] = ("url",),
) -> DataFrame:
    """Return one row per readable image with its ``digest`` and the ``feature_fields`` from ``feature_fn``.

    Identical images have the same digest regardless of file encoding.
    """

    def extract_features(picture: np.ndarray | None) -> Iterator[tuple]:
        if picture is not None:
            yield hashlib.sha256(
                str(picture.shape).encode() + picture.tobytes()
            ).digest(), *feature_fn(picture)

    return map_pictures(
        pictures,
        extract_features,
        ", ".join(["digest binary", *feature_fields]),
        keep_cols,
    )


def scan_images(pictures: DataFrame) -> DataFrame:
    """Decode each image into one row of pixel columns, which are null if it is not ``readable``."""

    def to_rows(picture: np.ndarray | None) -> list[tuple]:
        return [
            (False, *[None] * 6) if picture is None else (True, *_to_pixel_row(picture))
        ]

    return map_pictures(pictures, to_rows, f"readable boolean, {_PIXEL_SCHEMA}")


def picture_sizes(pictures: DataFrame) -> DataFrame:
    """Return the number of ``pixels`` in each readable image."""

    def count_pixels(picture: np.ndarray | None) -> list[tuple]:
        return [] if picture is None else [(picture.shape[0] * picture.shape[1],)]

    return map_pictures(pictures, count_pixels, "pixels bigint")


def preprocess_images(
    pictures: DataFrame, treatments: Mapping[int, ImagePreprocessor] = OCR_ATTEMPTS
) -> DataFrame:
    """Apply each preprocessor to each readable image, returning one row of pixel columns per ``attempt``."""

    def apply_preprocessors(picture: np.ndarray | None) -> Iterator[tuple]:
        if picture is not None:
            for attempt, preprocessor in treatments.items():
                yield attempt, *_to_pixel_row(preprocessor(picture))

    return map_pictures(pictures, apply_preprocessors, f"attempt int, {_PIXEL_SCHEMA}")


def recognize_cascade(
    pictures: DataFrame, window: DateWindow, recognizer: Recognizer = read_stamp
) -> DataFrame:
    """Run the OCR cascade and return one row per ``attempt``, with its ``text`` and ``event_date``.

    The text is null if the image is not ``readable`` or the recogniser raised an exception. The cascade
    stops at the first attempt that yields a date. Preprocessed pixels never leave the task.
    """
    result_ddl = "attempt int, text string, event_date date, readable boolean"
    return map_pictures(
        pictures,
        lambda picture: _run_ocr_cascade(picture, recognizer, window),
        result_ddl,
    )


def recognition_counts() -> tuple[Column, ...]:
    """Return aggregates that count images, dates, OCR calls and failures in :func:`recognize_cascade` output."""
    is_first_attempt = F.col("attempt") == 1
    is_readable = F.col("readable")
    return (
        F.count_if(is_first_attempt).alias("pictures"),
        F.count_if(is_first_attempt & ~is_readable).alias("unreadable"),
        F.count("event_date").alias("dated"),
        F.count_if(is_readable).alias("calls"),
        F.count_if(is_readable & F.isnull("text")).alias("failed_calls"),
    )


def _run_ocr_cascade(
    picture: np.ndarray | None, recognizer: Recognizer, window: DateWindow
) -> Iterator[tuple]:
    for attempt, preprocessor in OCR_ATTEMPTS.items():
        text = (
            None
            if picture is None
            else _try_recognize(recognizer, preprocessor(picture.copy()))
        )
        event_date = parse_stamp_date_local(text, window) if text else None
        yield attempt, text, event_date, picture is not None
        if event_date:
            return


def _try_recognize(recognizer: Recognizer, picture: np.ndarray) -> str | None:
    """Run a user-supplied recogniser, returning ``None`` on any exception so one image cannot fail the job."""
    try:
        return (
            recognizer(picture)
            .translate(_DROP_WHITE_SPACE_TABLE)
            .encode(errors="replace")
            .decode()
        )
    except Exception as error:
        logging.getLogger(__name__).warning("recogniser failed: %r", error)
        return None


def _row_to_picture(row: Mapping[str, Any]) -> np.ndarray | None:
    """Convert a row to a three-channel image, replicating greyscale and dropping any alpha channel."""
    if "content" in row:
        return decode_bitmap(row["content"])
    if row["pixels"] is None:
        return None
    picture = np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], row["n_channels"]
    )
    return picture.repeat(3, axis=2) if row["n_channels"] == 1 else picture[:, :, :3]


def _deep_sizeof(value: Any) -> int:
    """Return the in-memory size of a value in bytes, recursing into lists and tuples."""
    return sys.getsizeof(value) + (
        sum(map(_deep_sizeof, value)) if isinstance(value, (list, tuple)) else 0
    )


def _to_pixel_row(picture: np.ndarray) -> tuple:
    pixels = picture.tobytes()
    return (
        *picture.shape,
        int(picture.sum(dtype=np.int64)),
        hashlib.sha256(pixels).hexdigest(),
        pixels,
    )
