"""Scans of the stored tables (batch and streaming), sinks and catalog tables."""
