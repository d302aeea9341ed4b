"""Readers for feeds and archives, and the storage that jobs write to."""
