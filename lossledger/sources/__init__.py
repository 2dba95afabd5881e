"""Readers and writers for the archive, raw files, job outputs and the warehouse."""
