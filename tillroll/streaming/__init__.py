"""Streaming: ingestion of daily drop files and running daily totals."""
