"""Continuous activity, metrics and API-merge jobs on Structured Streaming."""
