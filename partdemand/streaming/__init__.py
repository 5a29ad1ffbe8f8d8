"""Structured Streaming jobs. Results are independent of arrival order and batch boundaries."""
