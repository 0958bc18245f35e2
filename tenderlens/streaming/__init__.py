"""Structured Streaming jobs. Their results are independent of arrival order, batching and restarts."""
