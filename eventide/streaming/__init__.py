"""Structured Streaming jobs: windowed counts and bursts, ingestion, live tables
and the exact correction log, all restartable from their checkpoints."""
