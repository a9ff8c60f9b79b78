"""farebox: trip-record analytics on Apache Spark.

Batch models, reports, repeatable monthly loads and message-stream jobs for
taxi trip data, written as plain functions from DataFrames to DataFrames.

Layout:
    sources/    readers and writers at the edges (tables, landed CSV lines,
                JSON feeds, JDBC, Avro, topic folders)
    functions/  Column expressions (ids, fingerprints, calendar parts, codes)
    operators/  reusable relational building blocks (dedup, role joins,
                percentiles, quality checks, physical layouts)
    plans/      the warehouse models, reports and loads composed from them
    streaming/  message codecs and Structured Streaming jobs and sinks
    jobs/       runnable entry points taking (spark, tables_dir)
"""

__version__ = "0.1.0"
