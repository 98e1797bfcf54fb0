"""Data quality reports for the raw tables and their join results."""
