"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren tu sa vel or é din pa shu ne gra ist on".split()
# Column names the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = (
    "row key group size first copies draw identity repeat nth bucket spans satisfies counts shares words token tokens "
    "items best doc gram position block _key_hash a.b c`d"
).split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_clashing_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def clashing_columns_preserved(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    sentences = [
        " ".join(generate_word() for _ in range(min(10, words - start))).capitalize()
        for start in range(0, words, 10)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text: symbol spam, a navigation menu, all caps or a repeated phrase, depending on the seed."""
    tokens = prose(seed, words).split()
    return [
        " ".join(f"{token}###" for token in tokens),
        " | ".join(tokens),
        " ".join(f"{token.upper()}!!" for token in tokens),
        " ".join(tokens[:6] * (words // 6)),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "two words",
    "É é İ ß 😀 \u00a0\u2003\x85\x1c nul\x00byte",
    "x" * 30_000,
    prose(-1, 60_000),
]
