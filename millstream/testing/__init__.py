"""Helpers for checking jobs: compare a Spark result with expected-result SQL run by DuckDB."""
