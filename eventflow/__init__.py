"""eventflow: cleaning and combining keyed event streams on Spark.

De-duplication with expiring memory (sliding, shared and fixed time to live),
occurrence counts, count-based windows and joins, click and impression fan-out,
windowed word counts, and resumable ingestion of broker records and text files.
Every operator is a DataFrame function; the streaming forms run the same rules
as checkpointed Structured Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
