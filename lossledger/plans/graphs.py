"""Graph jobs that resolve link chains and cluster transitively connected URLs or model names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.operators import graphs
from lossledger.operators.entries import extract_landing_images
from lossledger.plans.extraction import read_archived_links, read_archived_targets
from lossledger.sources.archive import Archive
from lossledger.sources.warehouse import ParquetWarehouse


def follow_landing_chains(spark: SparkSession, source: str) -> DataFrame:
    """Follow each landing page through its mirrors until reaching an image, a dead end or a cycle."""
    return graphs.follow_landing_chains(read_archived_targets(Archive(spark, source)))


def evidence_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster all URLs that have ever referred to the same evidence."""
    landing_images = extract_landing_images(
        Archive(spark, source).table("landing_pages")
    )
    return graphs.cluster_evidence(
        landing_images, ParquetWarehouse(spark, source).facts
    )


def model_name_families(spark: SparkSession, source: str) -> DataFrame:
    """Cluster model names from the pages and the warehouse that differ only by typos."""
    return graphs.cluster_model_names(
        read_archived_links(Archive(spark, source)),
        ParquetWarehouse(spark, source).models,
    )
