"""Structured Streaming jobs: continuous ingest, maintained aggregates and streaming upserts.

Every micro-batch writes its output under ``<table>/batch_id=<n>`` with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it; together with the
query checkpoint this gives exactly-once tables on plain Parquet.
"""
