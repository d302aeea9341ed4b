"""Ingest delivered archives into persisted snapshots and string-typed raw tables."""
