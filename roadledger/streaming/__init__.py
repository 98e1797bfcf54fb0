"""Structured Streaming jobs.

Corrections can arrive years late and must still be applied, so no job sets a watermark or evicts state. Every output is
committed under its micro-batch ID, which makes replaying a batch after a failure idempotent.
"""
