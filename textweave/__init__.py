"""textweave: text, web-page and interaction-network analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers that turn stored tables, raw files, saved API responses and
  crawled HTML into typed DataFrames.
- ``functions``: column expressions (cleaners, normalizers, patterns) that stay inside
  Spark's code-generated stages.
- ``operators``: DataFrame-to-DataFrame building blocks (table ops, graphs, sentiment,
  topics, summaries, prompts, HTML selection).
- ``plans``: the named jobs, each a function ``(spark, root) -> DataFrame`` reading the
  tables stored under ``root``.
- ``streaming``: Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
