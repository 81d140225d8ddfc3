"""Structured Streaming jobs that ingest pages, transcriptions and call documents as they arrive."""
