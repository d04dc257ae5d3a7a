"""Structured Streaming jobs: running totals, published boards, streaming ingest."""
