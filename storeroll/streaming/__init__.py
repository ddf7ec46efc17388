"""Structured Streaming versions of the per-fileset and per-day counters."""
