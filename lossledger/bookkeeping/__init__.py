"""Derived tables for incremental loads, so that cost scales with new data rather than warehouse size.

The tables are stored as plain Parquet in the warehouse's ``_books`` directory and are never the source of truth.
Each is validated against the warehouse before use and rebuilt if stale or missing.
"""
