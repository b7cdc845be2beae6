"""Incremental versions of the legs and repurchase tables on Structured Streaming."""
