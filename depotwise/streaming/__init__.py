"""Structured Streaming jobs that maintain tables incrementally.

Rows can arrive weeks late or have event times years in the future, so no job uses a watermark.
No data is dropped, and results are independent of arrival order and micro-batch boundaries.
"""
