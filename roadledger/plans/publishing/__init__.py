"""Persisted tables, extracts and queries for a crash viewer."""
