"""Column expressions: event classification, rank-info and profile JSON, labels, dates."""
