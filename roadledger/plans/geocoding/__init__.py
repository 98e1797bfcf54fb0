"""Backfill missing crash coordinates and boroughs."""
