"""Retail analytics on Apache Spark.

Loads the raw feeds of a multi-store grocery chain (store list, product
catalog, point-of-sale lines, daily stock snapshots), cleans them, audits keys
and row counts across tables, and publishes checked daily sales and inventory
marts. Every step is a DataFrame -> DataFrame function, so Catalyst plans the
whole chain and the work is partitioned and shuffled by Spark.

Layout:

- ``functions``  column expressions (parsing, text, money, null counting)
- ``sources``    feed readers, lineage columns, table writers and views
- ``operators``  general table operators (deduplication, integrity checks,
                 profiling, runs and gaps, estimates)
- ``plans``      the retail layers built from those operators
                 (bronze typing, silver cleaning, summary, marts, reports)
- ``jobs``       runnable jobs of (spark, data folder): refreshes, audits,
                 incremental merges
- ``streaming``  Structured Streaming jobs over landed files
"""

__version__ = "0.1.0"
