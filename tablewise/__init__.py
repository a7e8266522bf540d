"""Relational analytics on Spark.

Typed loading, rule audits and parameterised questions over three normalised
schemas (a restaurant menu, an electronics marketplace and a film rental shop),
written as Spark DataFrame plans that scale with the input.

Subpackages:

* ``sources``   -- declared schemas and readers (parquet, strict CSV, ragged CSV)
* ``functions`` -- column expressions: strict date parsing, exact means, money text
* ``operators`` -- relational building blocks Spark lacks as one call
                   (``>= ALL`` filters, per-group extremes, top-k with ties,
                   latest versions, rule audits)
* ``plans``     -- the dining, market and film questions and whole-script runs
* ``streaming`` -- incremental ingest and running totals with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
