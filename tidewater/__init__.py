"""tidewater: batch and streaming analytics over text, event and sensor data on Spark.

Every job is a plain function from DataFrame to DataFrame (composable with
``df.transform``) built on Spark SQL and Structured Streaming:

* ``tidewater.sources``   typed ingest of lines, delimited files, JSON and message topics
* ``tidewater.functions`` column expressions (tokenising, number parsing, record formats, fingerprints)
* ``tidewater.operators`` word counts, keyed folds, windows, running totals, changelogs, sketches
* ``tidewater.streaming`` stream runners and stateful processors
* ``tidewater.sinks``     files, CSV tables, JDBC, document indexes, topics, chunked delivery
* ``tidewater.plans``     ready-made jobs over the landed tables, each with its reference SQL
"""

__version__ = "0.1.0"
