"""Structured Streaming jobs: ingest to the archive, live views, stateful runs and the text demo."""
