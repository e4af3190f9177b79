"""Incremental versions of the study summaries on Structured Streaming."""
