"""Register analytics on Spark.

Turns repeatedly collected register data (agents, their agencies and the
property transactions they report) into a star schema and a wide reporting
table, and re-expresses the crawl-side work (paged JSON, incremental appends,
resume cursors) as distributed Spark jobs over landed tables.
"""

__all__ = ["session", "schemas"]
