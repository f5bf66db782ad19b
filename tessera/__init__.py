"""tessera: Spark-native analytics for web access logs, battle records and a weather feed.

The package is organised the way a Spark job is built:

* ``sources``   -- readers for Parquet tables, plain-text logs, CSV files and message feeds
* ``sinks``     -- table writers, including replay-safe per-batch writes for streams
* ``functions`` -- column expressions (log parsing, reading parsing, formatting)
* ``operators`` -- reusable DataFrame -> DataFrame steps (top-n, latest-per-key, merges)
* ``plans``     -- the jobs themselves, each a function of ``(spark, tables_folder)``
* ``streaming`` -- Structured Streaming jobs over the message feed and log lines
"""

__version__ = "0.1.0"
