"""Structured Streaming jobs: file ingestion, append-only table streams and
incremental gold and rental tables, each resumable from its checkpoint."""
