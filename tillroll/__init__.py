"""tillroll: retail analytics, data-quality checks, validated loading and test-data
generation for a small online shop's tables, written as Spark DataFrame jobs.

Layout:
  schema      table definitions: declared columns, keys, foreign keys and row rules
  sources     reading and writing tables (Parquet, CSV, published snapshots)
  functions   column expressions shared by the jobs (rounding, months, hashing, ranking)
  operators   DataFrame -> DataFrame operators (analytics, checks, sampling, generation)
  plans       runnable jobs of (spark, tables_dir) that read the shop tables and call operators
  streaming   Structured Streaming jobs over the order and status feeds

Run ``python -m tillroll list`` to see the jobs and ``python -m tillroll run JOB TABLES_DIR``
to run one; ``tillroll.sources.layout`` writes partitioned, sorted or bucketed tables.
"""

__version__ = "0.1.0"
