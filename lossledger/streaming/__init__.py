"""Structured Streaming versions of the jobs. They share their operators with the batch versions."""
