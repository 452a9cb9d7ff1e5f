"""sparkmining: Spark jobs for inverted indexes, recommendations and triangle counts.

Every operator is a function over DataFrames built from Spark SQL expressions and
Spark ML, so Catalyst plans, prunes and pushes down the work. Subpackages:

- ``sources``: readers and writers for the raw line tables, the keyed cell table
  and the text layouts jobs exchange.
- ``functions``: reusable column expressions (parsing, number formatting).
- ``operators``: the relational building blocks (text, item-CF, ALS, matrices,
  graphs, ranking, skew handling).
- ``plans``: whole jobs that read the tables of a folder and return a result.
- ``streaming``: Structured Streaming versions of ingestion and incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
