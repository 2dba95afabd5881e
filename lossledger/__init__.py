"""Spark pipelines that build a dated ledger from stored listings of photo-documented equipment losses."""

__version__ = "0.1.0"
