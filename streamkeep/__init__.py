"""streamkeep: keyed user-profile ingestion on Spark.

The package turns landed API responses into topic messages, decodes topic
messages into a table keyed by user id, and reports on rejected input, topic
activity and scrape-target health. Everything is a DataFrame transformation,
usable in batch and in Structured Streaming alike.

Layout:
    contract    schemas, required paths and field order, defined once
    session     session settings the JSON operators rely on; shared folders
    functions   Column -> Column helpers (JSON text, street line, keys, time)
    operators   DataFrame -> DataFrame operators
    sources     table, topic and HTTP readers and writers
    plans       jobs of (spark, folder) that read the tables and run a query
    streaming   Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
