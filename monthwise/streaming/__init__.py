"""Structured Streaming jobs: live headcount and continuous extract ingest."""
