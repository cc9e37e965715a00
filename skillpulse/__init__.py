"""skillpulse: job-posting demand analytics on Spark.

Reads landed job-board feed pages, normalizes and deduplicates postings, labels each
with a role and the skills it mentions, maintains daily skill counts, ranks and trends
them, and accounts API keys and their usage. Every operator is a DataFrame
transformation built from native Spark expressions.
"""

__version__ = "0.1.0"
