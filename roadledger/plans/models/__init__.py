"""Models trained on the crash data."""
