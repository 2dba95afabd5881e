"""Test helpers for building small tables, HTML pages and images. All data is synthetic."""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from lossledger.imaging.stamps import GLYPHS
from lossledger.schemas import SCHEMAS, column_types

RUSSIA, UKRAINE = "Russian Federation", "Ukraine"
COUNTRIES = [(1, RUSSIA), (2, UKRAINE), (3, "USSR"), (9, "USSR")]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2022-06-01 00:00."""
    return datetime(2022, 6, 1) + timedelta(hours=hours)


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types(table).items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""

    def normalise(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            tuple(map(normalise, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalise, rows))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return to_multiset((df.select(*columns) if columns else df).collect())


def run_duckdb_query(query: str, source: str | Path) -> tuple[list[str], Counter]:
    """Run a DuckDB query over a source directory and return its column names and a multiset of its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, to_multiset(result.fetchall())


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and map each input text to its result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.repartition(2).select("text", expression).collect())


def item(model: str, *links: tuple[str, str], flag: str = "Soviet_Union") -> str:
    anchors = " ".join(f'<a href="{url}">({label})</a>' for url, label in links)
    return f'<li><img src="https://flags.example/{flag}.png"> {len(links)} {model}: {anchors}</li>'


def listing(
    *items: str, side: str = "Russia", category: str = "Tanks", total: int = 1
) -> str:
    totals_text = f"{total}, of which destroyed: {total}"
    return f"<h3>{side} - {totals_text}</h3><h3>{category} ({totals_text})</h3><ul>{''.join(items)}</ul>"


def landing(target: str | None) -> str | None:
    return target and f'<img id="main-image" src="{target}">'


def make_fact(**overrides: object) -> tuple:
    """Build a ``daily_losses_log`` row, defaulting to a destroyed unit with side, category and model ID 1."""
    defaults = (1, 1, "Destroyed", 1, 1, "ledger", "a.jpg", "a.jpg", None, at(0))
    return tuple(
        {**dict(zip(column_types("daily_losses_log"), defaults)), **overrides}.values()
    )


def bitmap(image: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = image.shape
    pixel_data = b"".join(
        row.tobytes() + bytes(-3 * width % 4)
        for row in (image if top_down else image[::-1])
    )
    info_header = struct.pack(
        "<IiiHHII16x",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(pixel_data),
    )
    return (
        struct.pack("<2sI4xI", b"BM", 54 + len(pixel_data), 54)
        + info_header
        + pixel_data
    )


def make_photo(
    seed: int,
    stamp: str = "",
    colour: tuple[int, int, int] = (0, 0, 0),
    top_left: tuple[int, int] = (1, 1),
) -> np.ndarray:
    """Generate a noisy mid-grey image with the ``stamp`` text drawn from the ``top_left`` (x, y) pixel."""
    image = np.random.default_rng(seed).integers(96, 160, (16, 50, 3), np.uint8)
    for char_index, character in enumerate(stamp):
        for pixel, bit in enumerate(f"{GLYPHS[character]:015b}"):
            if bit == "1":
                image[
                    top_left[1] + pixel // 3, top_left[0] + 4 * char_index + pixel % 3
                ] = colour
    return image


IMAGE_URL = "https://img.example/a.jpg"
LANDING = "https://host.example/AbCdEfGh"
BEHIND_LANDING = "https://img.example/b.png"
POST_URL = "https://twitter.example/u/status/1234567"

# One listing page covering every link type, each dated from a different source (OCR, HTTP header or post timestamp).
SAMPLE_TABLES = {
    "listing_pages": [
        (
            1,
            "https://ledger.example/east.html",
            at(0),
            f"""<h3>Russia - 6, of which: destroyed: 4, abandoned: 1, captured: 1</h3>
            <h3>Tanks (5, of which destroyed: 4, abandoned: 1)</h3>
            <ul>{item("T-64BV", (IMAGE_URL, "1, destroyed"), (LANDING, "2, 3 and 4, destroyed"))}
            {item("T-90A", (POST_URL, "1, captured and later abandoned"), flag="Russia")}</ul>
            <div><h3>Radars (1, of which captured: 1)</h3>
            <ul>{item("XR-1 'owl'", (IMAGE_URL, "1, captured"), flag="France")}</ul></div>
            <ul><li><a href="/about">About</a></li></ul>""",
        )
    ],
    "landing_pages": [(LANDING, at(0), landing(BEHIND_LANDING))],
    "ocr_texts": [
        (IMAGE_URL, 1, at(0), "noise"),
        (IMAGE_URL, 2, at(0), "x 03.04.2022"),
        *((BEHIND_LANDING, attempt, at(0), "noise") for attempt in range(1, 6)),
    ],
    "link_headers": [(BEHIND_LANDING, at(0), "Tue, 15 Mar 2022 23:30:00 GMT")],
    "post_pages": [
        (POST_URL, 1, at(0), "<div></div>"),
        (
            POST_URL,
            2,
            at(0),
            '<a href="/u/status/1234567"><span>9:15 PM · Mar 8, 2022</span></a>',
        ),
    ],
    "countries_orgs": COUNTRIES,
}
