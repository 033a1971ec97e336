"""searchlens: search-interaction log analytics on Spark.

The package turns the click stream of a recruiting search product into
analysis tables: classified user activity, search-quality metrics, graded
learning-to-rank labels, result-page extracts, paired API calls and profile
store snapshots.  Every job is a function from DataFrames (or a table root
path) to a lazy DataFrame, built from native Spark expressions so that
Catalyst can prune, push down and plan it for the data size at hand.
"""

__version__ = "0.1.0"
