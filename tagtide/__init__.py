"""tagtide: hashtag ingestion and trend analytics on Apache Spark.

Raw posts land as JSON lines, hashtag records travel through a message
topic, consumers archive them, and trends are computed and stored per
event-time window.  Every step is a DataFrame transformation, so the same
operators serve batch jobs and Structured Streaming queries.

Subpackages:

* ``functions``  column expressions (JSON decoding, time, tags, Avro datums)
* ``sources``    readers for feed lines, the topic, the archive and tables
* ``operators``  DataFrame -> DataFrame transforms (posts, messages, trends,
                 analytics, graphs, topic health, quality checks)
* ``sinks``      writers for the topic, archive, document and trend stores
* ``plans``      batch jobs composed from the operators
* ``streaming``  Structured Streaming jobs
* ``queries``    named jobs over a folder of tables, ``fn(spark, tables_dir)``
"""

__version__ = "0.1.0"
