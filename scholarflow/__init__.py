"""scholarflow: Spark jobs for bibliographic and flight-record analytics.

The package is a library of plain functions over Spark DataFrames and Columns:

- ``sources``   read and write the tables (Parquet, JSON lines, headered CSV, raw dumps)
- ``functions`` column expressions (citation parsing, text tokens, cosine, ...)
- ``operators`` DataFrame -> DataFrame building blocks (cleaning, authorships,
  h-index, statistics, graphs and PageRank, lookups and fuzzy joins,
  classifiers, word vectors, clustering, search)
- ``streaming`` keyed tables kept current from a change stream (type 1 upsert,
  type 2 history)
- ``plans``     named jobs that compose the above over a folder of tables

Nothing here changes session settings; sizing and adaptive execution are left
to the deployment.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
