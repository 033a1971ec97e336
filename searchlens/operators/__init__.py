"""Reusable DataFrame operators: candidate explode and extractors, dedupe, null-spreading joins."""
