"""Structured Streaming ingest of unit deliveries into the current-record table."""
