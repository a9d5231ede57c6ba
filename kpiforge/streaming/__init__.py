"""Structured Streaming jobs: extract ingestion, live cube and live scorecard."""
