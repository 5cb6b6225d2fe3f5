"""Structured Streaming jobs: ingest, labelling, running counts and centre updates as lines arrive."""
