"""Readers, writers, table schemas and raw-log parsing."""
