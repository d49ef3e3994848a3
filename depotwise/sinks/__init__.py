"""Sinks with atomic writes: stored tables, CSV stages and database tables."""
