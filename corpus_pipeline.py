"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage is a function ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
Every stage except the last preserves the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.llm.batches import configure_arrow_batch_size
from lossledger.llm.jobs import read_table, read_vocabulary
from lossledger.llm.mixing import mix_sources
from lossledger.llm.pieces import encode_pieces
from lossledger.llm.quality_rules import drop_low_quality, fit_on_documents
from lossledger.llm.rows import stash_columns, restore_columns
from lossledger.llm.secret_scan import redact_secrets
from lossledger.llm.simhash import drop_near_duplicates
from lossledger.storage import RollingCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are not truncated, and duplicate rows get the same result. Extra columns pass through unchanged
    regardless of name. Empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    return drop_low_quality(
        docs, fit_on_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row per cluster: the document with the smallest id.

    Null and empty texts form a single cluster, and long texts are not truncated. Extra columns pass through
    unchanged regardless of name. Empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped, and null text stays null.

    Long texts are scanned in full, and duplicate rows are redacted identically. Extra columns pass through
    unchanged regardless of name. Empty input produces empty output.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size, then shuffle the rows.

    Upsampled copies keep their id, and a null source is treated as a separate source. Null, empty and long texts
    are sampled like any other, and duplicate rows are sampled identically. Extra columns pass through unchanged
    regardless of name. Empty input produces empty output.
    """
    return restore_columns(
        mix_sources(
            stash_columns(
                docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
            )
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``. Null text yields null ids and 0 tokens.

    Empty text yields no ids, long texts are not truncated, and duplicate rows are encoded identically. Extra
    columns pass through, but existing ``token_ids`` and ``n_tokens`` columns are overwritten. Empty input
    produces empty output.
    """
    configure_arrow_batch_size(spark)
    encoded_df = encode_pieces(docs, read_vocabulary()).drop("text")
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("mix_sources", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory and reading it back.

    Each stage's checkpoint is deleted as soon as the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint("pipeline")
    for _, stage_fn in STAGES:
        docs = checkpoint.stage(stage_fn(spark, docs, sf_dir))
    return docs
