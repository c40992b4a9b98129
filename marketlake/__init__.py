"""marketlake: Spark jobs that ingest, maintain and query financial market and economic tables.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``datasets``   declared schemas, keys and storage layout of every dataset (data only)
* ``functions``  column expressions: guarded casts, text checks, date helpers
* ``operators``  table operations: conform and deduplicate, merges, point-in-time joins,
                 return arithmetic, series page handling, audits
* ``sources``    scans and writers: Parquet upserts (single or year-partitioned), JDBC pulls,
                 landed API pages, the run log
* ``plans``      named jobs over the raw tables, one function per report or ingest job
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["datasets", "functions", "operators", "sources", "plans", "streaming"]
