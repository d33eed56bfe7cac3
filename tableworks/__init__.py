"""tableworks: sales ETL, keyed-table maintenance, order streams, text, date, matrix
and mining jobs written as Spark DataFrame / Structured Streaming / Spark ML code.

Every job takes and returns DataFrames; the core work runs on executors.  Only
scalars (marks, counts, model summaries) ever reach the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
