"""Ingest, clean, join and analyse road-crash records with Spark."""

__version__ = "0.1.0"
