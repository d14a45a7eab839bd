"""quiltline: retail order and clickstream data engineering on Apache Spark.

The package is a set of plain DataFrame-in, DataFrame-out operators plus the
jobs that compose them:

* ``sources``   -- readers: order batch lines (fixed width, tab, comma), the XML
  catalogue, JSON order files, message-queue envelopes, generic file formats.
* ``sinks``     -- table writers: overwrite, append, partition replacement,
  delimited export, compaction-safe table swaps.
* ``operators`` -- cleaning, joins, merges, change history, layout and
  data-quality checks.
* ``functions`` -- column helpers and user-defined functions (SQL, Python,
  pandas).
* ``plans``     -- the jobs: the order star schema, sales reports, clickstream,
  purchases and user-table maintenance.
* ``streaming`` -- Structured Streaming loaders for the order files and the
  event feed.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file per input table, and returns a DataFrame.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
