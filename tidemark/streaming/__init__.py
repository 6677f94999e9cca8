"""Structured Streaming forms of ingest, upsert and consolidation.

Each builder takes a streaming DataFrame from any source (files, Kafka, a table)
and writes to a sink whose progress lives in a checkpoint folder, so a stopped
query restarts where it left off without losing or doubling rows.
"""
