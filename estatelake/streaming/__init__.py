"""Structured Streaming jobs: incremental bronze ingest and continuously maintained KPIs.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off; sinks are exactly-once (the file sink's
commit log, or idempotent per-batch overwrites), so a replayed
micro-batch never writes twice.
"""
