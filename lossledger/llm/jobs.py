"""Corpus jobs that apply operators to stored tables. Each has the signature ``job(spark, source, **options)``.

``source`` is a directory containing whichever of these Parquet tables the job needs:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns
- ``labels``: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
- ``embeddings``: ``vec_id``, ``embedding``, ``label``
- ``pages``: ``page_id``, ``url``, ``html``

Jobs that send text to Python workers first call :func:`configure_arrow_batch_size` on the session.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.llm.batches import configure_arrow_batch_size
from lossledger.llm.collocations import find_collocations, select_top_collocations
from lossledger.llm.hard_negatives import mine_hard_negatives
from lossledger.llm.license_templates import BASE_PHRASES
from lossledger.llm.licenses import scan_licenses
from lossledger.llm.main_text import extract_main_text, build_host_templates
from lossledger.llm.mixing import mix_sources
from lossledger.llm.pieces import encode_pieces
from lossledger.llm.quality_classifier import fit_knn_model, score_quality
from lossledger.llm.quality_rules import (
    fit_quality_rules,
    apply_quality_rules,
    add_text_statistics,
)
from lossledger.llm.secret_scan import GENERIC_RULES, find_secrets
from lossledger.llm.sharding import assign_shards, write_shards
from lossledger.llm.simhash import near_duplicate_groups
from lossledger.llm.top_k import top_k_search
from lossledger.llm.url_filters import (
    SiteRule,
    classify_urls,
    mine_url_rules,
    with_site_rule,
)
from lossledger.llm.vector_blocks import quantise
from lossledger.llm.vocabulary import Vocabulary, load_vocabulary
from lossledger.operators.skew import broadcast_or_salt
from lossledger.storage import Output, stage, table_path

DEFAULT_TOKENIZER = "piece_bpe_32k.model"
SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# Independent DuckDB reference query for :func:`nearest_vectors` with default options.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
# Independent DuckDB reference query for :func:`top_collocations` with default options.
TOP_COLLOCATIONS_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^ \t]+') AS words
    FROM texts
), phrases AS (
    SELECT lang, size, unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS words
    FROM pieces, range(1, 4) AS sizes(size)
), counts AS (
    SELECT lang, size, words, count(*) AS f FROM phrases GROUP BY ALL
), candidates AS (
    FROM counts WHERE size > 1 AND f >= 10
), held AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE size = 3
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
        (1000000 * c.f::HUGEINT * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM candidates) AS c
    JOIN counts AS head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts AS tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    ANTI JOIN held ON held.lang = c.lang AND held.words = c.words AND 100 * held.f >= 50 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
# Independent DuckDB reference query for :func:`hard_negatives` with default options.
HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON other.vec_id <> anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
"""


def source_mix(
    spark: SparkSession,
    source: str,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents so each source's share is proportional to its size to the ``exponent``."""
    return mix_sources(
        read_table(spark, source, "documents"),
        exponent=exponent,
        epochs=epochs,
        seed=seed,
    )


def simhash_groups(
    spark: SparkSession, source: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and the smallest id in its near-duplicate group."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, source, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_manifest(
    spark: SparkSession, source: str, *, shards: int = 24, output: str | None = None
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shard sizes in bytes.

    If ``output`` is set, the manifest and shard files are published there. ``law`` names the balancing metric.
    Bin packing does not guarantee where rows go when a shard is added, so ``grown_shard`` is null.
    """
    docs = read_table(spark, source, "documents")
    manifest = assign_shards(docs, shards=shards)
    if output:
        job_output = Output(spark, output)
        manifest = job_output.table("manifest", manifest)
        job_output.folder("shards", lambda path: write_shards(docs, manifest, path))
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans, with per-kind counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, source, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession,
    source: str,
    *,
    max_training_rows: int = 4096,
    neighbours: int = 5,
) -> DataFrame:
    """Score how likely each document is to be labelled good. A third of the labels are held out as a test set."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, source, "documents", "doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_table(spark, source, "labels").filter(~is_held_out)
    scored = score_quality(
        docs,
        fit_knn_model(docs, train_labels, max_training_rows=max_training_rows),
        neighbours,
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(
    spark: SparkSession, source: str, *, max_good_rejected: float = 0.01
) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the isolation forest."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, source, "documents", "doc_id", "text")
    statistics = stage(add_text_statistics(docs).drop("text"), "statistics")
    rules = fit_quality_rules(
        statistics,
        read_table(spark, source, "labels"),
        max_good_rejected=max_good_rejected,
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly"
    )


def piece_ids(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    configure_arrow_batch_size(spark)
    encoded = encode_pieces(
        read_table(spark, source, "documents"), read_vocabulary(model), verify=True
    )
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    return encoded.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip"
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses that each document names or quotes, and the word positions of base phrase matches."""
    configure_arrow_batch_size(spark)

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    scanned = scan_licenses(read_table(spark, source, "documents"))
    base_spans = F.col("base")
    return scanned.withColumn(
        "base", F.filter("licenses", lambda span: span["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).cast("long").alias("first_word"),
        F.array_max(base_spans["start"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(
    spark: SparkSession, source: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def url_verdicts(
    spark: SparkSession,
    source: str,
    *,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from labelled pages.

    A page inherits the labels of the document whose id is the last number in its URL path, and is bad if that
    document is low quality or toxic. The site rules are not used for mining.
    """
    pages = read_table(spark, source, "pages", "page_id", "url")
    is_flagged = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_flags = (
        read_table(spark, source, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_flagged).alias("flagged"))
    )
    doc_id = F.try_element_at(
        F.regexp_extract_all("path", F.lit("[0-9]+"), 0), F.lit(-1)
    ).try_cast("long")
    page_flags = broadcast_or_salt(
        with_site_rule(pages, []).withColumn("doc_id", doc_id), doc_flags, "doc_id"
    )
    labelled_urls = page_flags.select("url", F.col("flagged").alias("bad"))
    rules = mine_url_rules(
        labelled_urls, min_support=min_support, min_confidence=min_confidence
    )
    return classify_urls(pages, SITE_RULES, rules).drop("url")


def main_texts(
    spark: SparkSession, source: str, *, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Extract each page's main content as plain text, using the template shared by pages on the same host."""
    configure_arrow_batch_size(spark)
    pages = read_table(spark, source, "pages", "page_id", "url", "html")
    extracted = extract_main_text(
        pages, build_host_templates(pages, min_pages=min_pages, min_share=min_share)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def top_collocations(
    spark: SparkSession,
    source: str,
    *,
    k: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
) -> DataFrame:
    """Return the ``k`` most cohesive phrases per language, ranked by score, then count, then phrase.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its lowest-scoring
    split, and ``n`` is the language's total word count.
    """
    configure_arrow_batch_size(spark)
    collocations = find_collocations(
        read_table(spark, source, "documents"), max_words=max_words, min_count=min_count
    )
    return select_top_collocations(collocations, k).toDF(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def hard_negatives(
    spark: SparkSession, source: str, *, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets for each vector whose id is a multiple of ``anchor_every``."""
    return build_triplets(read_table(spark, source, "embeddings"), anchor_every)


def build_triplets(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Build the :func:`hard_negatives` triplets from a DataFrame of ``vec_id``, ``embedding`` and ``label``."""
    vectors = embeddings.select(
        "vec_id", quantise("embedding").alias("vector"), "label"
    )
    return mine_hard_negatives(
        vectors.filter(F.col("vec_id") % anchor_every == 0), vectors
    )


def read_table(
    spark: SparkSession, source: str, table: str, *columns: str
) -> DataFrame:
    """Read ``<source>/<table>.parquet``, selecting only ``columns`` if any are given."""
    return spark.read.parquet(table_path(source, table)).select(*columns or "*")


def read_vocabulary(model: str | None = None) -> Vocabulary:
    """Load a SentencePiece model from a local path, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if not model and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a SentencePiece model, or set TOKENIZER_DIR to a folder with {DEFAULT_TOKENIZER}"
        )
    return load_vocabulary(
        Path(model or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes()
    )
