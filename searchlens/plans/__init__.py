"""The jobs: activity, metrics, labels, ranker, profiles, API log, reports and writing jobs."""
