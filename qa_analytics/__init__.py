"""Spark-native jobs that turn fetched Q&A board pages, landed envelope files and
registry API responses into analysis-ready tables.

Modules:

- ``sources``: readers and writers (Parquet tables, envelope JSON, registry CSV,
  warehouse tables over JDBC or files, latest-usable-response selection).
- ``functions``: Column-level building blocks (text cleaning, Unicode folding,
  HTML extraction UDFs, dates and dated paths, terms).
- ``operators``: DataFrame -> DataFrame operators (departments, deduplication,
  doctors, registry, sketches, near duplicates, models).
- ``plans``: end-to-end jobs that read named tables from a folder and return
  the result DataFrame.
- ``streaming``: Structured Streaming jobs over landed files and responses.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
