"""dimloom: dimensional ETL and analytics on Spark.

Builds star schemas, query-first lookup tables and cleaned statistical
tables from raw JSON, CSV and Parquet feeds, with keyed merges, incremental
loads, partitioned output and data-quality checks, all as Spark DataFrame
and SQL jobs.

Subpackages:

* ``sources``   readers for the raw feeds (JSON, CSV, Parquet, SAS, staging).
* ``functions`` column expressions (time, text, numbers) used by every job.
* ``operators`` reusable table operators: keyed merges, sequence ids,
  profiling, quality checks, sinks.
* ``plans``     the jobs themselves: music star variants, lookup tables,
  immigration model, reports.
* ``streaming`` file-driven incremental loads built on Structured Streaming.
"""

__version__ = "0.1.0"
